"""Readers for the five raw feeds, always with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import SOURCE_SCHEMAS


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The five raw feeds of one load, as lazy DataFrames."""

    artists: DataFrame
    tracks: DataFrame
    listeners: DataFrame
    region_changes: DataFrame
    plays: DataFrame

    def replace(self, **changes: DataFrame) -> "Sources":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return Sources(**values)


def read_sources(spark: SparkSession, root: str) -> Sources:
    """Read all five feeds found under ``root``."""
    return Sources(**{name: read_source(spark, root, name) for name in SOURCE_SCHEMAS})
