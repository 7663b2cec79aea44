"""Queries that compare rates over time, between providers and with a provider's range answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import comparison
from fxlake.operators.envelopes import envelope_rows, parse_envelopes
from fxlake.operators.loads import range_response_rows
from fxlake.plans.ingest import quote_files
from fxlake.plans.loads import ranges
from fxlake.plans.monitoring import history


def exchange_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Was a day's rate good, compared with the 30 days before?"""
    return comparison.exchange_timing(history(spark, tables_dir))


EXCHANGE_TIMING_SQL = """
WITH days AS (
  SELECT base, currency, CAST(ingestion_time AS DATE) AS day, quantile_disc(rate, 0.5) AS day_rate
  FROM quote_history
  WHERE base IS NOT NULL AND ingestion_time IS NOT NULL AND rate > 0 AND isfinite(rate)
  GROUP BY ALL
)
SELECT d.base, d.currency, d.day, d.day_rate, count(b.day) AS days_before, avg(b.day_rate) AS avg_before,
       min(b.day_rate) AS low_before, max(b.day_rate) AS high_before,
       avg(CASE WHEN b.day_rate < d.day_rate THEN 1.0 WHEN b.day_rate IS NOT NULL THEN 0.0 END) AS share_lower
FROM days d LEFT JOIN days b
  ON b.base = d.base AND b.currency = d.currency AND b.day BETWEEN d.day - 30 AND d.day - 1
GROUP BY d.base, d.currency, d.day, d.day_rate
"""


def provider_rate_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the daily provider's rates lie from the live provider's at the same moment."""
    files = parse_envelopes(quote_files(spark, tables_dir)).select("content", F.col("env.source").alias("source"))
    return comparison.provider_gap(envelope_rows(files, keep=("source",)))


def history_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored daily quotes are missing or differ from the provider's range answers?"""
    official = range_response_rows(ranges(spark, tables_dir), keep=("fetched_at",))
    return comparison.history_differences(history(spark, tables_dir), official)


def write_backfill_days(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the missing and differing days to a new folder, as the list for the next backfill."""
    found = history_differences(spark, tables_dir).where(F.col("status") != "matches")
    found.select("base", "currency", "event_date", "status").write.parquet(path)
