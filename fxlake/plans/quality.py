"""Summaries and data-quality reports over stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import quality
from fxlake.plans.monitoring import history


def daily_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_summary(history(spark, tables_dir))


DAILY_RATE_SUMMARY_SQL = """
SELECT base, currency, CAST(ingestion_time AS DATE) AS day, count(*) AS quotes,
       arg_min(rate, (ingestion_time, rate)) AS first_rate, arg_max(rate, (ingestion_time, rate)) AS last_rate,
       min(rate) AS low, max(rate) AS high, avg(rate) AS mean
FROM quote_history
WHERE ingestion_time IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
GROUP BY base, currency, CAST(ingestion_time AS DATE)
"""


def newest_rate_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.newest_per_pair(history(spark, tables_dir))


NEWEST_RATE_PER_PAIR_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY base, currency
                               ORDER BY ingestion_time DESC, rate DESC NULLS LAST, event_date DESC NULLS LAST) AS rn
  FROM quote_history WHERE ingestion_time IS NOT NULL
)
SELECT base, currency, rate, event_date, ingestion_time,
       CAST(floor((epoch_us((SELECT max(ingestion_time) FROM quote_history)) - epoch_us(ingestion_time)) / 1000000) AS BIGINT)
         AS age_seconds
FROM ranked WHERE rn = 1
"""


def quote_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quote_quality(history(spark, tables_dir))
