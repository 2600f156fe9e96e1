"""Command-line entry points, for ``spark-submit`` or ``python -m sensorlake.cli``.

Streaming jobs (run until stopped, or until the input is drained with
``--trigger availableNow``)::

    bronze-ingest    --landing DIR --bronze DIR --checkpoint DIR [--quarantine DIR]
    silver-ingest    --source SERVERS_OR_DIR --silver DIR --checkpoint DIR [--source-format kafka|parquet]
    narrow-ingest    --landing DIR --table DIR --checkpoint DIR
    topic-inspect    --source SERVERS_OR_DIR --checkpoint DIR [--topic NAME] [--sink DIR]
    replay           --source SERVERS_OR_DIR --starts DIR --target DIR --checkpoint DIR
    rekey            --source SERVERS_OR_DIR --target SERVERS_OR_DIR --checkpoint DIR
    bronze-stream    --bronze DIR --target DIR --checkpoint DIR
    hourly-counts    --bronze DIR --target DIR --checkpoint DIR
    window-counts    --bronze DIR --target DIR --checkpoint DIR [--delay "10 minutes"]
    silence-alerts   --bronze DIR --target DIR --checkpoint DIR

Batch jobs::

    preview          --table DIR                     schema and 20 earliest events
    report NAME      --lake DIR --out DIR            any report, written as a new table
    backfill         --bronze DIR --target DIR --first-day D --last-day D
    reprocess        --source SERVERS_OR_DIR --starts DIR --target DIR
    compact          --bronze DIR --target DIR
    dedup            --bronze DIR --target DIR
    latest-state     --bronze DIR --state DIR
    round-trip       --source DIR --table DIR        copy a few rows and read them back
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from sensorlake.session import build_session


def _reports() -> dict:
    from sensorlake.plans import (
        bronze_models, bronze_reports, bronze_sequences, bronze_tables, landing_reports, narrow_reports,
        quantile_store, rebuilds, shift_points, similar_sensors, topic_reports, training_sets,
    )
    found = {}
    for module in (bronze_reports, bronze_sequences, bronze_models, bronze_tables, landing_reports, narrow_reports,
                   quantile_store, rebuilds, shift_points, similar_sensors, topic_reports, training_sets):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (code and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
                    and code.co_varnames[:2] == ("spark", "root")):
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sensorlake", description="IoT sensor ingestion and analytics on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    def job(name, *args):
        s = sub.add_parser(name)
        for a in args:
            s.add_argument(f"--{a}", required=True)
        s.add_argument("--format", default="parquet", help="table format: parquet or delta")
        s.add_argument("--trigger", default=None, help="availableNow, once, or an interval like '10 seconds'")
        s.add_argument("--max-files-per-trigger", type=int, default=1)
        return s

    s = job("bronze-ingest", "landing", "bronze", "checkpoint")
    s.add_argument("--quarantine")
    s.add_argument("--partition-by", nargs="*", help="columns of the table's folders, such as day")
    for name, target in [("silver-ingest", "silver")]:
        s = job(name, "source", target, "checkpoint")
        s.add_argument("--source-format", default="kafka")
        s.add_argument("--topic", default="sensor_feed")
        s.add_argument("--max-offsets-per-trigger", type=int)
        s.add_argument("--partition-by", nargs="*", help="columns of the table's folders, such as day")
    job("narrow-ingest", "landing", "table", "checkpoint")
    s = job("topic-inspect", "source", "checkpoint")
    s.add_argument("--source-format", default="kafka")
    s.add_argument("--topic", help="one topic; all by default")
    s.add_argument("--max-offsets-per-trigger", type=int)
    s.add_argument("--sink")
    job("replay", "source", "starts", "target", "checkpoint").add_argument("--source-format", default="kafka")
    s = job("rekey", "source", "target", "checkpoint")
    s.add_argument("--source-format", default="kafka")
    s.add_argument("--target-format", default="kafka")
    s.add_argument("--topic", default="sensor_feed")
    s.add_argument("--target-topic", default="sensor_feed_by_sensor")
    s.add_argument("--partitions", type=int, default=3)
    s.add_argument("--max-offsets-per-trigger", type=int)
    job("reprocess", "source", "starts", "target").add_argument("--source-format", default="kafka")
    job("bronze-stream", "bronze", "target", "checkpoint")
    job("hourly-counts", "bronze", "target", "checkpoint")
    job("window-counts", "bronze", "target", "checkpoint").add_argument("--delay", default="10 minutes")
    job("silence-alerts", "bronze", "target", "checkpoint")
    job("preview", "table")
    s = job("report", "lake", "out")
    s.add_argument("name")
    s = job("backfill", "bronze", "target", "first-day", "last-day")
    job("compact", "bronze", "target")
    job("dedup", "bronze", "target")
    job("latest-state", "bronze", "state")
    job("round-trip", "source", "table")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"sensorlake-{args.command}")
    from sensorlake.plans import bronze_tables as BT
    from sensorlake.plans.rebuilds import reprocess_silver
    from sensorlake.sinks import tables as sink
    from sensorlake.sources.tables import table_scan
    from sensorlake.streaming import downstream, ingest
    from sensorlake.streaming.alerts import run_silence_alerts
    from sensorlake.streaming.control import finish

    fmt, trigger, per = args.format, args.trigger, args.max_files_per_trigger
    queries = []
    if args.command == "bronze-ingest":
        queries = ingest.run_bronze_ingest(spark, args.landing, args.bronze, args.checkpoint, fmt, trigger, per,
                                           args.quarantine, partition_by=args.partition_by)
    elif args.command == "silver-ingest":
        queries = [ingest.run_silver_ingest(spark, args.source, args.silver, args.checkpoint, args.topic,
                                            args.source_format, fmt, trigger, args.max_offsets_per_trigger,
                                            partition_by=args.partition_by)]
    elif args.command == "narrow-ingest":
        queries = [ingest.run_narrow_ingest(spark, args.landing, args.table, args.checkpoint, fmt, trigger, per)]
    elif args.command == "topic-inspect":
        queries = [ingest.run_topic_inspect(spark, args.source, args.checkpoint, args.topic, args.source_format,
                                            trigger, args.sink, fmt,
                                            max_offsets_per_trigger=args.max_offsets_per_trigger)]
    elif args.command == "replay":
        queries = [ingest.run_replay(spark, args.source, table_scan(spark, args.starts), args.target, args.checkpoint,
                                     args.source_format, fmt, trigger)]
    elif args.command == "rekey":
        queries = [ingest.run_rekey(spark, args.source, args.target, args.checkpoint, args.topic, args.target_topic,
                                    args.partitions, args.source_format, args.target_format, trigger,
                                    args.max_offsets_per_trigger)]
    elif args.command == "reprocess":
        reprocess_silver(spark, args.source, table_scan(spark, args.starts), args.target, args.source_format, fmt)
    elif args.command == "bronze-stream":
        queries = [downstream.run_bronze_as_stream(spark, args.bronze, args.target, args.checkpoint, fmt, trigger)]
    elif args.command == "hourly-counts":
        queries = [downstream.run_stream_hourly_counts(spark, args.bronze, args.target, args.checkpoint, fmt,
                                                       trigger)]
    elif args.command == "window-counts":
        queries = [downstream.run_stream_window_watermark(spark, args.bronze, args.target, args.checkpoint, fmt,
                                                          trigger, delay=args.delay)]
    elif args.command == "silence-alerts":
        queries = [run_silence_alerts(spark, args.bronze, args.target, args.checkpoint, fmt, trigger)]
    elif args.command == "preview":
        BT.preview_table(spark, args.table, fmt)
    elif args.command == "report":
        reports = _reports()
        if args.name not in reports:
            sys.exit(f"unknown report {args.name}; known: {', '.join(sorted(reports))}")
        sink.create(reports[args.name](spark, args.lake), args.out, fmt)
    elif args.command == "backfill":
        BT.backfill(spark, table_scan(spark, args.bronze, fmt), dt.date.fromisoformat(args.first_day),
                    dt.date.fromisoformat(args.last_day), args.target, fmt)
    elif args.command == "compact":
        BT.compact(spark, table_scan(spark, args.bronze, fmt), args.target, fmt)
    elif args.command == "dedup":
        BT.dedup_bronze_table(spark, args.bronze, args.target, fmt)
    elif args.command == "latest-state":
        BT.merge_latest_state(spark, table_scan(spark, args.bronze, fmt), args.state, fmt)
    elif args.command == "round-trip":
        BT.table_round_trip(spark, args.source, args.table, fmt)
    for q in queries:
        finish(q)


if __name__ == "__main__":
    main()
