"""The warehouse as tables of Spark's own catalog, for anyone who writes SQL.

Tables are created from their declared schemas, with defaults for columns that an
insert leaves out. Facts and listeners are stored in the same number of buckets by
``user_sk``, so they join without moving a fact. Parquet tables know no keys or
required columns; those are declared as table properties, and :func:`append` holds
every load against them before anything is stored.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadenza.operators import checks
from cadenza.plans.model import build_model
from cadenza.plans.refresh import enforce, source_violations
from cadenza.schemas import DIM_USER_REQUIRED, TABLE_DEFAULTS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from cadenza.sources.raw import Sources

TABLES = ("dim_date", "dim_artist", "dim_track", "dim_user", "fact_streams")
BUCKET_COLUMN = "user_sk"
BUCKETED = ("dim_user", "fact_streams")
#: Facts in a bucket, about.
BUCKET_ROWS = 20_000_000
LEAST_BUCKETS = 8


def qualified(spark: SparkSession, name: str) -> str:
    """The table's name with its database, which no view of the session can hide."""
    return f"{spark.catalog.currentDatabase()}.{name}"


def buckets_for(facts: int) -> int:
    return max(LEAST_BUCKETS, math.ceil(facts / BUCKET_ROWS))


def create_table(spark: SparkSession, name: str, root: str, buckets: int) -> None:
    """Create the table ``name`` of the current database empty, in a new folder under ``root``, in place of one of that name."""
    defaults = TABLE_DEFAULTS.get(name, {})
    columns = [f"{f.name} {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "") for f in WAREHOUSE_SCHEMAS[name]]
    dealt = f"CLUSTERED BY ({BUCKET_COLUMN}) SORTED BY ({BUCKET_COLUMN}) INTO {buckets} BUCKETS" if name in BUCKETED else ""
    key = WAREHOUSE_KEYS[name]
    required = ",".join([key, *(DIM_USER_REQUIRED if name == "dim_user" else ())])
    location = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified(spark, name)}")
    spark.sql(
        f"CREATE TABLE {qualified(spark, name)} ({', '.join(columns)}) USING parquet {dealt} LOCATION '{location}'"
        f" TBLPROPERTIES ('warehouse.key' = '{key}', 'warehouse.required' = '{required}')"
    )


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(spark, name)}").collect()}


def violations(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """What keeps ``rows`` from being added to the table: missing and repeated keys, also of stored rows, and missing required values."""
    spark = rows.sparkSession
    declared = _properties(spark, name)
    key, required = declared["warehouse.key"], declared["warehouse.required"].split(",")
    added = rows.select(key)
    stored = spark.table(qualified(spark, name)).select(key).join(added.distinct(), key, "left_semi")
    return checks.key_violations(added.unionByName(stored), key, name), checks.not_null_violations(rows, [c for c in required if c in rows.columns])


def append(rows: DataFrame, name: str, *, checked: bool = False) -> None:
    """Add ``rows`` to the table by column name; columns that they lack take their defaults.

    Raises :class:`cadenza.operators.checks.LoadCheckError` and stores nothing if a key
    is missing or repeated or a required value is missing.
    """
    spark = rows.sparkSession
    if not checked:
        enforce(*violations(rows, name))
    if name in BUCKETED:
        # Each task then writes one bucket.
        rows = rows.repartition(_buckets(spark, name), BUCKET_COLUMN)
    spark.sql(f"INSERT INTO {qualified(spark, name)} ({', '.join(rows.columns)}) SELECT * FROM {{rows}}", rows=rows)


def _buckets(spark: SparkSession, name: str) -> int:
    return int(next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {qualified(spark, name)}").collect() if r["col_name"] == "Num Buckets"))


def load_catalog(spark: SparkSession, sources: Sources, root: str) -> None:
    """Create the five tables anew and fill them from the feeds. All checks come before the first table is replaced."""
    enforce(source_violations(sources))
    model = build_model(spark, sources)
    try:
        tables = {name: getattr(model, name).select(*WAREHOUSE_SCHEMAS[name].names) for name in TABLES}
        keys = checks.all_key_violations({name: (rows, WAREHOUSE_KEYS[name]) for name, rows in tables.items()})
        enforce(keys, checks.not_null_violations(model.dim_user, DIM_USER_REQUIRED))
        buckets = buckets_for(model.fact_streams.count())
        for name, rows in tables.items():
            create_table(spark, name, root, buckets)
            append(rows, name, checked=True)
    finally:
        model.release()


def data_dictionary(spark: SparkSession, names: tuple[str, ...] = TABLES) -> DataFrame:
    """One row per column of the stored tables: what is declared, and how many rows lack it."""
    parts = []
    for name in names:
        table, declared = spark.table(qualified(spark, name)), _properties(spark, name)
        counts = table.agg(F.count("*").alias("row_count"), *(F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in table.columns))
        rows = []
        for position, column in enumerate(table.schema, 1):
            default = column.metadata.get("CURRENT_DEFAULT")
            of = {
                "table_name": F.lit(name),
                "column_name": F.lit(column.name),
                "position": F.lit(position),
                "data_type": F.lit(column.dataType.simpleString().upper()),
                "is_key": F.lit(column.name == declared["warehouse.key"]),
                "required": F.lit(column.name in declared["warehouse.required"].split(",")),
                "default_value": F.expr(default).cast("string") if default else F.lit(None).cast("string"),
                "row_count": F.col("row_count"),
                "null_rows": F.col(f"null_{column.name}"),
            }
            rows.append(F.struct(*(value.alias(key) for key, value in of.items())))
        parts.append(counts.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)
