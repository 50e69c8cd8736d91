"""Command line: ``spark-submit -m trendlens <command> ...`` or ``python -m trendlens <command> ...``.

Commands:

* ``report``   -- type the landed snapshots and write the eight insight documents.
* ``ingest-spool`` -- stream new export and category files from a spool folder into the lake.
* ``ingest-topic`` -- land stored topic messages (Parquet files) into the lake.
* ``publish``  -- load written documents into the store keyed by document id.
* ``refresh``  -- all of it: land new spool files, rerun the report on the lake and publish.
"""

from __future__ import annotations

import argparse

from trendlens.session import build_session


def main(argv: list | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlens")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="write the insight documents")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with trend_snapshots and trend_categories")
    source.add_argument("--lake", help="lake that the ingest commands land in")
    rep.add_argument("--out", required=True, help="output root; one folder per document")
    rep.add_argument("--work", required=True, help="work folder for the typed table and rejects")
    rep.add_argument("--mode", default="documented", choices=["documented", "as_coded"])
    rep.add_argument("--save-mode", default="errorifexists")

    sp = sub.add_parser("ingest-spool", help="stream CSV exports into the lake")
    sp.add_argument("--spool", required=True)
    sp.add_argument("--lake", required=True)
    sp.add_argument("--checkpoint", required=True)
    sp.add_argument("--archive")

    tp = sub.add_parser("ingest-topic", help="land stored topic messages into the lake")
    tp.add_argument("--messages", required=True, help="folder of message Parquet files")
    tp.add_argument("--glob", default="*.parquet")
    tp.add_argument("--lake", required=True)
    tp.add_argument("--checkpoint", required=True)

    pub = sub.add_parser("publish", help="publish written documents into the store")
    pub.add_argument("--out", required=True, help="output root of a report")
    pub.add_argument("--store", required=True)

    ref = sub.add_parser("refresh", help="from new spool files to published documents")
    ref.add_argument("--spool", required=True)
    ref.add_argument("--root", required=True, help="folder of the lake, the streams' state, the archive and the store")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        from trendlens.plans.report import run_report
        from trendlens.sources import lake, tables

        read = (lake.read_lake_snapshots, lake.read_lake_categories) if args.lake else (tables.read_snapshots, tables.read_categories)
        run_report(
            *[r(spark, args.lake or args.data) for r in read],
            args.out,
            args.work,
            mode=args.mode,
            save_mode=args.save_mode,
        ).show(truncate=80)
    elif args.command == "ingest-spool":
        from trendlens.sources.csv_exports import CATEGORIES, EXPORTS
        from trendlens.streaming.spool import ingest_spool

        for feed in (EXPORTS, CATEGORIES):
            ingest_spool(spark, args.spool, args.lake, f"{args.checkpoint}/{feed.dataset}", feed, args.archive)
    elif args.command == "ingest-topic":
        from trendlens.sources.topics import stream_topic_table
        from trendlens.streaming.topic import start_topic_ingest

        start_topic_ingest(stream_topic_table(spark, args.messages, args.glob), args.lake, args.checkpoint).awaitTermination()
    elif args.command == "publish":
        from trendlens.plans.report import read_documents
        from trendlens.plans.store import publish

        publish(read_documents(spark, args.out).select("id", "name", "body"), args.store)
    elif args.command == "refresh":
        from trendlens.plans.chain import refresh_insights

        refresh_insights(spark, args.spool, args.root).show(truncate=80)


if __name__ == "__main__":
    main()
