"""Command-line front end: refresh or rebuild either report as a Spark application.

    python -m belated feature update 2024-03-01 [2024-03-07] --events E --store S --published P
    python -m belated user init --events E --store S --published P

``update`` ingests the arrival days START..END (END defaults to START) and
restates the published report for the days they can change; ``init`` rebuilds
the store and the whole report from every arrival day.  Dates must be
YYYY-MM-DD and START may not be after END; both are checked before Spark starts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def _day(text: str) -> dt.date:
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"invalid date {text!r}, expected YYYY-MM-DD") from exc


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="belated", description="Refresh or rebuild the app-event reports.")
    parser.add_argument("report", choices=["feature", "user"])
    sub = parser.add_subparsers(dest="operation", required=True)
    update = sub.add_parser("update", help="ingest arrival days START..END and restate what they change")
    update.add_argument("start", type=_day)
    update.add_argument("end", type=_day, nargs="?")
    sub.add_parser("init", help="rebuild the store and the whole report from every arrival day")
    for p in sub.choices.values():
        p.add_argument("--events", required=True, help="raw events table (received_date column or folders)")
        p.add_argument("--store", required=True, help="store of partial results, partitioned by arrival day")
        p.add_argument("--published", required=True, help="published report table")
        p.add_argument("--day-folders", action="store_true", help="events are one plain YYYY-MM-DD folder per arrival day")
    args = parser.parse_args(argv)
    if args.operation == "update":
        args.end = args.end or args.start
        if args.start > args.end:
            parser.error(f"start {args.start} is after end {args.end}")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    from belated.plans import refresh as rf
    spark = SparkSession.builder.appName(f"belated-{args.report}-{args.operation}").getOrCreate()
    if args.operation == "update":
        run = rf.refresh_features if args.report == "feature" else rf.refresh_users
        run(spark, args.events, args.store, args.published, args.start, args.end, day_folders=args.day_folders)
    else:
        run = rf.rebuild_features if args.report == "feature" else rf.rebuild_users
        run(spark, args.events, args.store, args.published, day_folders=args.day_folders)
    return 0
