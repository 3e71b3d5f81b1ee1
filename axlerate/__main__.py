"""Command line: ``python -m axlerate <command> ...`` runs a job with the active Spark configuration.

Commands:

* ``report LANDING`` - batch report over a landing folder of CSV recordings, printed untruncated.
* ``ingest LANDING OUT`` - typed sample table and rejects as Parquet under OUT.
* ``classify FOLDER OUT`` - classified per-second table of a folder of tables, partitioned by day.
* ``stream LANDING TABLE CHECKPOINT`` - keep the per-second table current from a watched folder.
* ``classify-stream TABLE OUT`` - the classification of that table as of now, partitioned by day.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="axlerate")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report")
    r.add_argument("landing")
    i = sub.add_parser("ingest")
    i.add_argument("landing")
    i.add_argument("out")
    c = sub.add_parser("classify")
    c.add_argument("folder")
    c.add_argument("out")
    s = sub.add_parser("stream")
    s.add_argument("landing")
    s.add_argument("table")
    s.add_argument("checkpoint")
    s.add_argument("--files-per-trigger", type=int, default=1)
    s.add_argument("--trigger", default="10 seconds")
    s.add_argument("--skipped", help="folder for the report of landed files that aren't loaded")
    s.add_argument("--until-drained", action="store_true", help="process what has landed, then stop")
    t = sub.add_parser("classify-stream")
    t.add_argument("table")
    t.add_argument("out")
    return p


def main(argv: Sequence[str]) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"axlerate-{args.command}").getOrCreate()
    if args.command == "report":
        from axlerate.plans.batch import batch_report

        batch_report(spark, args.landing, show=True)
    elif args.command == "ingest":
        from axlerate.plans.batch import ingest_recordings

        ingest_recordings(spark, args.landing, args.out)
    elif args.command == "classify":
        from axlerate.plans.stores import write_classified_by_day

        write_classified_by_day(spark, args.folder, args.out)
    elif args.command == "classify-stream":
        from axlerate.session import use_utc
        from axlerate.sinks.store import write_by_day
        from axlerate.streaming.jobs import read_classified

        use_utc(spark)
        write_by_day(read_classified(spark, args.table), args.out)
    else:
        from axlerate.session import use_utc
        from axlerate.streaming import jobs
        from axlerate.streaming.source import stream_recordings, stream_skipped_files

        use_utc(spark)
        lines = stream_recordings(spark, args.landing, max_files_per_trigger=args.files_per_trigger)
        query = jobs.classify_stream(lines, args.table, args.checkpoint, processing_time=args.trigger, available_now=args.until_drained)
        if args.skipped:
            skipped = stream_skipped_files(spark, args.landing)
            jobs.lines_to_table(skipped, args.skipped, f"{args.checkpoint.rstrip('/')}-skipped", args.trigger, args.until_drained)
        query.awaitTermination()
        if args.skipped and args.until_drained:
            for other in spark.streams.active:
                other.awaitTermination()
    spark.stop()


def cli() -> None:
    """Console entry point."""
    main(sys.argv[1:])


if __name__ == "__main__":
    cli()
