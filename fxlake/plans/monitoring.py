"""Monitoring queries over a folder of landed tables.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fxlake import schemas
from fxlake.operators import views
from fxlake.sources.store import HistoryStore, trailing_history
from fxlake.sources.tables import read_table, table_path, tolerant_scan


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history; a missing or empty table reads as no rows."""
    return tolerant_scan(spark, table_path(tables_dir, "quote_history"), schemas.HISTORY)


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "currency_names")


def pair_slice(
    spark: SparkSession,
    tables_dir: str,
    base: str = views.DEFAULT_BASE,
    targets: Sequence[str] = views.DEFAULT_TARGETS,
) -> DataFrame:
    return views.pair_slice(history(spark, tables_dir), base, targets)


PAIR_SLICE_SQL = """
SELECT base, currency, rate, event_date, ingestion_time
FROM quote_history
WHERE base = 'USD' AND currency IN ('EUR', 'GBP', 'JPY', 'IDR', 'AUD')
"""


def trailing_range_rows(spark: SparkSession, tables_dir: str, range_option: str = "all") -> DataFrame:
    return views.trailing_range(history(spark, tables_dir), range_option)


# Rows of the last 7 days; the query's default range, 'all', keeps every row.
TRAILING_7D_ROWS_SQL = """
SELECT base, currency, rate, event_date, ingestion_time
FROM quote_history
WHERE ingestion_time >= (SELECT max(ingestion_time) FROM quote_history) - INTERVAL 168 HOURS
"""

TRAILING_RANGE_ROWS_SQL = """
SELECT base, currency, rate, event_date, ingestion_time
FROM quote_history
"""


def newest_quote_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.newest_time(history(spark, tables_dir))


NEWEST_QUOTE_TIME_SQL = """
SELECT max(ingestion_time) AS newest, count(*) AS rows, count(ingestion_time) AS timed_rows
FROM quote_history
"""


def trend_series(
    spark: SparkSession, tables_dir: str, currency: str = views.PREFERRED_CURRENCY, range_option: str = "all"
) -> DataFrame:
    return views.trend_series(history(spark, tables_dir), currency, range_option)


TREND_SERIES_SQL = """
WITH kept AS (
  SELECT * FROM quote_history
  WHERE currency = 'IDR'
)
SELECT row_number() OVER (ORDER BY ingestion_time ASC NULLS LAST, base ASC NULLS FIRST,
                                   rate ASC NULLS FIRST, event_date ASC NULLS FIRST) AS pos,
       base, currency, rate, event_date, ingestion_time
FROM kept
"""


def currency_picker(spark: SparkSession, tables_dir: str, preferred: str = views.PREFERRED_CURRENCY) -> DataFrame:
    return views.currency_picker(history(spark, tables_dir), names(spark, tables_dir), preferred)


CURRENCY_PICKER_SQL = """
WITH codes AS (SELECT DISTINCT currency FROM quote_history)
SELECT CAST(row_number() OVER (ORDER BY c.currency <> 'IDR', c.currency) AS INTEGER) AS pos,
       c.currency,
       coalesce(n.name, 'Unknown') AS name,
       c.currency || ' — ' || coalesce(n.name, 'Unknown') AS label
FROM codes c LEFT JOIN currency_names n ON n.currency = c.currency
"""


def recent_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return views.recent_rows(history(spark, tables_dir), n)


RECENT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_time DESC NULLS LAST, currency ASC NULLS FIRST,
            base ASC NULLS FIRST, rate ASC NULLS FIRST, event_date ASC NULLS FIRST) AS INTEGER) AS pos,
       base, currency, rate, event_date, ingestion_time
FROM quote_history
ORDER BY pos
LIMIT 100
"""


def series_titles(spark: SparkSession, tables_dir: str, range_option: str = "all") -> DataFrame:
    return views.series_titles(history(spark, tables_dir), range_option)


SERIES_TITLES_SQL = """
WITH ranked AS (
  SELECT currency, base,
         row_number() OVER (PARTITION BY currency ORDER BY ingestion_time ASC NULLS LAST, base ASC NULLS FIRST,
                                                         rate ASC NULLS FIRST, event_date ASC NULLS FIRST) AS rn
  FROM quote_history
)
SELECT currency,
       base AS first_base,
       base || ' → ' || currency || ' (all data)' AS trend_title,
       'Predicted vs actual - ' || currency || ' (all data)' AS prediction_title
FROM ranked
WHERE rn = 1
"""


def store_trailing_rows(spark: SparkSession, store_root: str, range_option: str = "7d") -> DataFrame:
    """Trailing-range history of a store: only the day partitions in range are read."""
    return trailing_history(spark, HistoryStore(store_root), range_option)
