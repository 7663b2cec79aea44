"""Backfill and refresh: queries over the landed tables and the jobs that write the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators import envelopes as env
from fxlake.operators import loads
from fxlake.sources.store import PARTITION, HistoryStore, replace_loads, with_quote_day
from fxlake.sources.tables import read_table, stored_scan, table_path


def ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_responses")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_responses")


def range_response_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.range_response_rows(ranges(spark, tables_dir))


def backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.backfill_summary(ranges(spark, tables_dir))


def backfill_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill area after every run of the range table, in history columns."""
    return loads.last_loaded_run(ranges(spark, tables_dir))


def refresh_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.refresh_rows(responses(spark, tables_dir))


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.refresh_snapshot(responses(spark, tables_dir))


def unified_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history plus what the stream, the backfill and the refresh loads add.

    Every row is kept, tagged with the area it came from; nothing is
    deduplicated. The stream's part is the batch equivalent of its output.
    """
    files = read_table(spark, tables_dir, "quote_files").select("file_name", "content")
    parts = {
        "stored": stored_scan(spark, table_path(tables_dir, "quote_history"), schemas.HISTORY),
        "stream": env.envelope_rows(files, keep=()),
        "backfill": loads.last_loaded_run(ranges(spark, tables_dir)),
        "refresh": loads.refresh_rows(responses(spark, tables_dir)),
    }
    tagged = [df.select(F.lit(name).alias("source"), *schemas.HISTORY_COLUMNS) for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def run_backfill(spark: SparkSession, ranges_df: DataFrame, store: HistoryStore) -> DataFrame:
    """Load backfill runs into the store and return the per-run summary.

    Runs are applied in ``fetched_at`` order; each run with rows replaces the
    whole backfill area, so only the last such run's rows are written. Runs
    without rows write nothing; stream and refresh areas are never touched.
    Ranges shorter than 3 or longer than 90 days are reported and loaded.
    """
    summary = loads.backfill_summary(ranges_df)
    flagged = summary.where(F.col("range_warning")).count()
    if flagged:
        print(f"[backfill] warning: {flagged} runs cover fewer than 3 or more than 90 days; loading them anyway")
    final = loads.last_loaded_run(ranges_df)
    if not final.isEmpty():
        with_quote_day(final).write.mode("overwrite").partitionBy(PARTITION).parquet(store.history("backfill"))
    return summary


def run_refresh(spark: SparkSession, responses_df: DataFrame, store: HistoryStore) -> None:
    """Write refresh loads into history by ``load_id`` and replace the snapshot.

    Replaying a load adds no rows and other loads stay. A load without rows writes
    nothing; an empty run leaves the snapshot as it was.
    """
    replace_loads(spark, loads.refresh_rows(responses_df), store.history("refresh"))
    snapshot = loads.refresh_snapshot(responses_df)
    if not snapshot.isEmpty():
        snapshot.write.mode("overwrite").parquet(store.latest)
