"""Command line: ``python -m cadenza <command> ...`` (or the same module under spark-submit).

Commands:

* ``refresh --sources DIR --warehouse DIR [--partition-facts]``
  full checked rebuild; prints the load summary.
* ``load-plays --plays PATH --warehouse DIR [--tag ID]``
  append newly arrived plays (a Parquet file or folder) to the stored facts.
* ``merge-changes --changes PATH --warehouse DIR [--tag ID]``
  merge a batch of region changes into the stored user dimension.
* ``report --warehouse DIR [--as-of YYYY-MM-DD] [--k N] [--play-region] [--output DIR]``
  the weekly top-artists report, printed or written as Parquet.
* ``stream-plays --feed PATH --warehouse DIR --checkpoint DIR [--report-as-of DATE] [--continuous]``
  load a plays feed as a stream (stops when caught up unless ``--continuous``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from cadenza.operators import reports
from cadenza.plans import incremental, refresh
from cadenza.schemas import SOURCE_SCHEMAS
from cadenza.session import build_session
from cadenza.sources.raw import read_sources
from cadenza.sources.warehouse import Warehouse
from cadenza.streaming import feeds
from cadenza.streaming import plays as stream_plays


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cadenza", description="Song-listening warehouse jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("refresh", help="full checked rebuild of the warehouse")
    p.add_argument("--sources", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--partition-facts", action="store_true")

    p = sub.add_parser("load-plays", help="append newly arrived plays")
    p.add_argument("--plays", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--tag")

    p = sub.add_parser("merge-changes", help="merge a batch of region changes")
    p.add_argument("--changes", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--tag")

    p = sub.add_parser("report", help="weekly top artists per region")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--as-of", type=_date)
    p.add_argument("--k", type=int, default=reports.DEFAULT_K)
    p.add_argument("--play-region", action="store_true", help="count plays where the listener lived then")
    p.add_argument("--output")

    p = sub.add_parser("stream-plays", help="load a plays feed as a stream")
    p.add_argument("--feed", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--report-as-of", type=_date)
    p.add_argument("--continuous", action="store_true")
    return parser


def run(spark: SparkSession, argv: list[str]) -> None:
    args = _parser().parse_args(argv)
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        summary = refresh.refresh_warehouse(
            spark, read_sources(spark, args.sources), warehouse, partition_facts=args.partition_facts
        )
        summary.show(truncate=False)
    elif args.command == "load-plays":
        batch = spark.read.schema(SOURCE_SCHEMAS["plays"]).parquet(args.plays)
        incremental.load_plays(warehouse, batch, tag=args.tag)
    elif args.command == "merge-changes":
        batch = spark.read.schema(SOURCE_SCHEMAS["region_changes"]).parquet(args.changes)
        incremental.merge_region_changes(warehouse, batch, tag=args.tag)
    elif args.command == "report":
        report = reports.top_artists_by_hours(
            warehouse.read("fact_streams"),
            warehouse.read("dim_date"),
            warehouse.read("dim_track"),
            warehouse.read("dim_artist"),
            warehouse.read("dim_user"),
            args.as_of,
            args.k,
            current_only=not args.play_region,
        )
        if args.output:
            report.write.mode("errorifexists").parquet(args.output)
        else:
            report.show(1000, truncate=False)
    elif args.command == "stream-plays":
        query = stream_plays.start_plays_to_facts(
            feeds.feed(spark, args.feed, "plays"),
            warehouse,
            args.checkpoint,
            report_as_of=args.report_as_of,
            available_now=not args.continuous,
        )
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    spark = build_session(app_name="cadenza")
    try:
        run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
