"""Command line for the store jobs, for ``spark-submit`` or ``python -m fxlake.cli``.

::

    fxlake.cli land      --tables DIR --store ROOT     responses -> envelope files (+ rejected pairs)
    fxlake.cli audit     --tables DIR --store ROOT     envelope files -> audit + quarantine list
    fxlake.cli stream    --store ROOT [--available-now] envelope files -> history + latest
    fxlake.cli live      --responses DIR --store ROOT  response files -> envelope files -> history + latest
    fxlake.cli backfill  --tables DIR --store ROOT     range answers -> history/backfill
    fxlake.cli refresh   --tables DIR --store ROOT     refresh answers -> history/refresh + latest
    fxlake.cli train     --store ROOT                  history -> model + predictions

The session comes from ``spark-submit`` (or local defaults); the store root
and ``spark.checkpoint.dir`` should be shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from fxlake.plans import ingest, loads, training
from fxlake.session import build_session
from fxlake.sources.store import HistoryStore, read_history
from fxlake.sources.tables import read_table
from fxlake.streaming import ingest as envelope_stream
from fxlake.streaming import responses as response_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fxlake")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("land", "audit", "backfill", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of landed tables")
        p.add_argument("--store", required=True, help="store root")
    p = sub.add_parser("stream")
    p.add_argument("--store", required=True)
    p.add_argument("--landing", help="landing folder (default: <store>/landing)")
    p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    p.add_argument("--files-per-trigger", type=int, default=envelope_stream.MAX_FILES_PER_TRIGGER)
    p.add_argument("--interval", default=envelope_stream.TRIGGER_INTERVAL)
    p = sub.add_parser("live")
    p.add_argument("--responses", required=True, help="folder of landed response files (Parquet)")
    p.add_argument("--store", required=True)
    p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    p.add_argument("--files-per-trigger", type=int, default=envelope_stream.MAX_FILES_PER_TRIGGER)
    p = sub.add_parser("train")
    p.add_argument("--store", required=True)
    p.add_argument("--split", choices=["hash", "random"], default="hash")
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"fxlake-{args.job}")
    store = HistoryStore(args.store)
    if args.job == "land":
        files, size = ingest.envelope_landing_job(
            spark, args.tables, store.landing, rejects_dir=f"{args.store}/pair_rejects"
        )
        print(f"[land] {files} envelope files, {size} bytes")
    elif args.job == "audit":
        counts = ingest.envelope_audit_job(
            read_table(spark, args.tables, "quote_files"), f"{args.store}/file_audit", f"{args.store}/quarantine"
        )
        print(f"[audit] {counts}")
    elif args.job == "stream":
        queries = envelope_stream.start_envelope_ingest(
            spark,
            args.landing or store.landing,
            store.stream_root,
            available_now=args.available_now,
            max_files_per_trigger=args.files_per_trigger,
            interval=args.interval,
        )
        if args.available_now:
            for query in queries:
                query.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    elif args.job == "live":
        responses = response_stream.response_stream(spark, args.responses)
        run = response_stream.run_live_rates if args.available_now else response_stream.start_live_rates
        run(responses, store.stream_root, max_files_per_trigger=args.files_per_trigger)
        if not args.available_now:
            spark.streams.awaitAnyTermination()
    elif args.job == "backfill":
        loads.run_backfill(spark, read_table(spark, args.tables, "range_responses"), store)
    elif args.job == "refresh":
        loads.run_refresh(spark, read_table(spark, args.tables, "landed_responses"), store)
    elif args.job == "train":
        training.run_training(spark, read_history(spark, store), store, split=args.split)


if __name__ == "__main__":
    main()
