"""Queries and jobs over one rate per pair and day, and over cleaned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import cleaning, day_rates
from fxlake.plans.monitoring import history


def daily_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What will each pair's next daily rate be, and are such forecasts better than the last rate?"""
    return day_rates.daily_forecast(history(spark, tables_dir))


def publish_forecasts(quotes: DataFrame, path: str) -> bool:
    """Replace the stored forecasts; the earlier ones stay if no pair has enough days. Returns whether any were written."""
    forecasts = day_rates.daily_forecast(quotes)
    if forecasts.isEmpty():
        return False
    forecasts.write.mode("overwrite").parquet(path)
    return True


def exchange_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Would waiting for a good day have paid off?"""
    return day_rates.exchange_rule_backtest(history(spark, tables_dir))


def cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rates between any two currencies, by way of the dollar."""
    return day_rates.cross_rates(history(spark, tables_dir))


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quote once, with its copies and whether it can be used."""
    return cleaning.clean_history(history(spark, tables_dir))


def write_clean_history(quotes: DataFrame, path: str) -> str:
    """Write cleaned history to a new folder and return the path of its sound quotes, a history table by itself.

    Quotes with a fault lie beside it by status. Files follow the size of the data, however small those of
    the old history are, which stays as it is.
    """
    cleaned = cleaning.clean_history(quotes).hint("rebalance", "status")
    cleaned.write.partitionBy("status").parquet(path)
    return f"{path}/status={cleaning.OK}"


_DAY_RATES_SQL = """
days AS (
  SELECT base, currency, CAST(ingestion_time AS DATE) AS day, quantile_disc(rate, 0.5) AS day_rate
  FROM quote_history
  WHERE base IS NOT NULL AND ingestion_time IS NOT NULL AND rate > 0 AND isfinite(rate)
  GROUP BY ALL
)"""

DAILY_FORECAST_SQL = "WITH " + _DAY_RATES_SQL + """,
lagged AS (
  SELECT *, lag(day_rate) OVER pair AS lag1, lag(day_rate, 2) OVER pair AS lag2
  FROM days WINDOW pair AS (PARTITION BY base, currency ORDER BY day)
),
split AS (
  SELECT *, row_number() OVER (PARTITION BY base, currency ORDER BY day DESC) <= count(*) OVER (PARTITION BY base, currency) // 5 AS held_out
  FROM lagged WHERE lag2 IS NOT NULL
)
SELECT base, currency, max(day) AS last_day, arg_max(day_rate, day) AS last_rate, count(*) FILTER (NOT held_out) AS train_rows,
       count(*) FILTER (held_out) AS test_rows, sqrt(avg((day_rate - lag1) * (day_rate - lag1)) FILTER (held_out)) AS naive_rmse
FROM split GROUP BY base, currency HAVING count(*) >= 10
"""

EXCHANGE_RULE_BACKTEST_SQL = "WITH " + _DAY_RATES_SQL + """,
timed AS (
  SELECT d.base, d.currency, d.day, d.day_rate, coalesce(avg(CASE WHEN b.day_rate < d.day_rate THEN 1.0 WHEN b.day_rate IS NOT NULL THEN 0.0 END) >= 0.8, false) AS good
  FROM days d LEFT JOIN days b ON b.base = d.base AND b.currency = d.currency AND b.day BETWEEN d.day - 30 AND d.day - 1
  GROUP BY ALL
),
starts AS (SELECT *, max(day) OVER (PARTITION BY base, currency) AS newest FROM timed QUALIFY day + 30 <= newest),
tried AS (
  SELECT s.base, s.currency, s.day, s.day_rate, bool_or(w.good) AS signalled, max(w.day_rate) AS best,
         coalesce(min(w.day) FILTER (w.good), max(w.day)) AS chosen,
         coalesce(arg_min(w.day_rate, w.day) FILTER (w.good), arg_max(w.day_rate, w.day)) AS chosen_rate
  FROM starts s JOIN timed w ON w.base = s.base AND w.currency = s.currency AND w.day BETWEEN s.day AND s.day + 30
  GROUP BY ALL
)
SELECT base, currency, count(*) AS starts, count(*) FILTER (signalled) AS signalled, avg(chosen_rate / day_rate - 1) AS mean_gain,
       min(chosen_rate / day_rate - 1) AS worst_gain, avg(CASE WHEN chosen_rate / day_rate - 1 > 0 THEN 1.0 ELSE 0.0 END) AS better_share,
       avg(chosen - day) AS mean_wait_days, avg(best / day_rate - 1) AS mean_best_gain
FROM tried GROUP BY base, currency
"""

CROSS_RATES_SQL = "WITH " + _DAY_RATES_SQL + """,
dollar AS (
  SELECT day, currency, day_rate FROM days WHERE base = 'USD' AND currency <> 'USD'
  UNION ALL SELECT DISTINCT day, 'USD', 1.0::DOUBLE FROM days WHERE base = 'USD' AND currency <> 'USD'
)
SELECT b.currency AS base, c.currency, c.day, c.day_rate / b.day_rate AS rate, d.day_rate AS direct_rate
FROM dollar c JOIN dollar b ON b.day = c.day AND b.currency <> c.currency
LEFT JOIN days d ON d.base = b.currency AND d.currency = c.currency AND d.day = c.day
"""

CLEAN_HISTORY_SQL = """
WITH quotes AS (SELECT base, currency, rate, event_date, ingestion_time, count(*) AS copies FROM quote_history GROUP BY ALL),
tagged AS (
  SELECT *, CASE WHEN base IS NULL THEN 'no_base' WHEN ingestion_time IS NULL THEN 'no_time'
                 WHEN rate IS NULL OR NOT isfinite(rate) OR rate <= 0 THEN 'bad_rate' END AS fault
  FROM quotes
),
medians AS (SELECT base, currency, quantile_disc(rate, 0.5) AS median FROM tagged WHERE fault IS NULL GROUP BY ALL)
SELECT base, currency, rate, event_date, ingestion_time, copies,
       coalesce(fault, CASE WHEN rate > median * 100 OR rate < median / 100 THEN 'outlier' END, 'ok') AS status
FROM tagged LEFT JOIN medians USING (base, currency)
"""
