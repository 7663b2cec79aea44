"""Monitoring views over history, the latest snapshot and predictions.

These answer the dashboard's questions: which currencies exist, how one moved
over a trailing range, the newest rows, the display cards and chart titles.
Each is a plain ``DataFrame -> DataFrame`` transform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions import labels
from fxlake.operators.ordered import hour_bucket, ordered_positions
from fxlake.schemas import HISTORY_COLUMNS

# Trailing ranges offered by the dashboard, in hours, and their display labels.
RANGE_HOURS = {"24h": 24, "7d": 168, "30d": 720}
RANGE_LABELS = {"24h": "last 24 hours", "7d": "last 7 days", "30d": "last 30 days"}
ALL_DATA_LABEL = "all data"

# The code listed first in the currency picker, and the default currency of the charts.
PREFERRED_CURRENCY = "IDR"

# Default pair slice: the base and target currencies the collector asks for.
DEFAULT_BASE = "USD"
DEFAULT_TARGETS = ("EUR", "GBP", "JPY", "IDR", "AUD")


def range_label(option: str) -> str:
    return RANGE_LABELS.get(option, ALL_DATA_LABEL)


def newest_time(df: DataFrame, time_col: str = "ingestion_time") -> DataFrame:
    """One row: the newest non-null time, the row count and the timed-row count."""
    return df.agg(
        F.max(time_col).alias("newest"),
        F.count(F.lit(1)).alias("rows"),
        F.count(time_col).alias("timed_rows"),
    )


def trailing_range(df: DataFrame, option: str = "all", time_col: str = "ingestion_time") -> DataFrame:
    """Keep rows at or after the table's own newest time minus 24 h, 7 d or 30 d.

    The anchor is an uncorrelated scalar subquery over the time column only,
    so it costs one pruned scan and no round trip through the Spark driver.
    Any other option keeps every row.
    """
    hours = RANGE_HOURS.get(option)
    if hours is None:
        return df
    anchor = df.select((F.max(time_col) - F.make_dt_interval(hours=F.lit(hours))).alias("cutoff")).scalar()
    return df.where(F.col(time_col) >= anchor)


def pair_slice(df: DataFrame, base: str = DEFAULT_BASE, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Rows of one base and a list of quote currencies, matched exactly."""
    return df.where((F.col("base") == F.lit(base)) & F.col("currency").isin(list(targets)))


def currency_filter(df: DataFrame, currency: str) -> DataFrame:
    return df.where(F.col("currency") == F.lit(currency))


def series_order():
    """Chart order: oldest first with unknown times last, then the other columns."""
    return [
        F.col("ingestion_time").asc_nulls_last(),
        F.col("base").asc_nulls_first(),
        F.col("rate").asc_nulls_first(),
        F.col("event_date").asc_nulls_first(),
    ]


def trend_series(history: DataFrame, currency: str = PREFERRED_CURRENCY, option: str = "all") -> DataFrame:
    """One currency over a trailing range (anchored over all currencies), numbered oldest first."""
    rows = currency_filter(trailing_range(history, option), currency).select(*HISTORY_COLUMNS)
    numbered = ordered_positions(rows, series_order(), hour_bucket("ingestion_time", nulls_first=False))
    return numbered.select(F.col("pos").cast("long"), *HISTORY_COLUMNS)


def recent_rows(history: DataFrame, n: int = 100) -> DataFrame:
    """The n newest rows, numbered from 1. The top-n is planned as a bounded
    take-ordered, so only n rows per partition move."""
    order = [
        F.col("ingestion_time").desc_nulls_last(),
        F.col("currency").asc_nulls_first(),
        F.col("base").asc_nulls_first(),
        F.col("rate").asc_nulls_first(),
        F.col("event_date").asc_nulls_first(),
    ]
    top = history.select(*HISTORY_COLUMNS).orderBy(*order).limit(n)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col("pos").cast("int"), *HISTORY_COLUMNS)


def _with_names(df: DataFrame, names: DataFrame) -> DataFrame:
    # The names table is a fixed dimension of one row per code, so it is
    # broadcast; the history side never moves for this join.
    return df.join(F.broadcast(names.select("currency", F.col("name").alias("_name"))), "currency", "left")


def currency_picker(history: DataFrame, names: DataFrame, preferred: str = PREFERRED_CURRENCY) -> DataFrame:
    """Distinct currencies of all history, the preferred one first, then by code."""
    codes = history.select("currency").distinct()
    order = [(F.col("currency") != F.lit(preferred)).asc_nulls_last(), F.col("currency").asc_nulls_last()]
    # One row per currency code, so a single window can number them.
    numbered = codes.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    named = _with_names(numbered, names).withColumn("name", F.coalesce(F.col("_name"), F.lit(labels.UNKNOWN_NAME)))
    return named.select(
        F.col("pos").cast("int"),
        "currency",
        "name",
        labels.picker_label(F.col("currency"), F.col("name")).alias("label"),
    )


def quote_cards(latest: DataFrame, names: DataFrame) -> DataFrame:
    """One display card per snapshot row: pair label with the currency's name, and the rate to 4 decimals."""
    named = _with_names(latest, names).withColumn("name", F.coalesce(F.col("_name"), F.col("currency")))
    return named.select(
        "base",
        "currency",
        "rate",
        labels.card_label(F.col("base"), F.col("currency"), F.col("name")).alias("label"),
        labels.four_decimals(F.col("rate")).alias("value_text"),
    )


def series_titles(history: DataFrame, option: str = "all") -> DataFrame:
    """Trend and prediction chart titles per currency, naming the base of its first quote."""
    label = range_label(option)
    first_key = F.struct(
        F.col("ingestion_time").isNull(), F.col("ingestion_time"), F.col("base"), F.col("rate"), F.col("event_date")
    )
    firsts = (
        trailing_range(history, option)
        .groupBy("currency")
        .agg(F.min_by("base", first_key).alias("first_base"))
    )
    return firsts.select(
        "currency",
        "first_base",
        labels.trend_title(F.col("first_base"), F.col("currency"), label).alias("trend_title"),
        labels.prediction_title(F.col("currency"), label).alias("prediction_title"),
    )


def actual_vs_predicted(predictions: DataFrame, currency: str = PREFERRED_CURRENCY, option: str = "all") -> DataFrame:
    """Actual and predicted held-out rates of one currency as two series, oldest first.

    The range is anchored at the predictions' own newest time and applied
    before the currency filter.
    """
    chosen = currency_filter(trailing_range(predictions, option), currency)
    long = chosen.unpivot(
        ["currency", "ingestion_time"], ["rate", "prediction"], "variable", "value"
    )
    return long.orderBy(F.col("ingestion_time").asc_nulls_last(), F.col("variable"))


def monitoring_page(
    latest: DataFrame,
    history: DataFrame,
    predictions: DataFrame,
    names: DataFrame,
    currency: str = PREFERRED_CURRENCY,
    option: str = "all",
) -> DataFrame:
    """All items of the monitoring page for one currency and range, one row each; ``panel`` says where it belongs.

    ``card`` has the latest snapshot, ``trend`` the currency's rates, ``rate`` and ``prediction``
    the held-out rates beside their predictions, and ``recent`` the newest quotes of all currencies.
    """
    c, none = F.lit(currency), F.lit(None).cast("string")
    card_name = F.coalesce("_name", "currency")
    columns = lambda panel, label, value="rate", pos=F.lit(None): [
        panel.alias("panel"), pos.cast("bigint").alias("pos"), F.col("currency"), F.col("ingestion_time"), label.alias("label"), F.col(value).alias("value")
    ]
    cards = _with_names(latest, names).select(*columns(F.lit("card"), labels.card_label(F.col("base"), F.col("currency"), card_name)))
    # A currency has one title, that of its first quote in the range.
    title = series_titles(history, option).where(F.col("currency") == c).select(F.max("trend_title")).scalar()
    trend = trend_series(history, currency, option).select(*columns(F.lit("trend"), title, pos=F.col("pos")))
    compared = actual_vs_predicted(predictions, currency, option)
    compared = compared.select(*columns(F.col("variable"), labels.prediction_title(c, range_label(option)), "value"))
    recent = recent_rows(history).select(*columns(F.lit("recent"), none, pos=F.col("pos")))
    return cards.unionByName(trend).unionByName(compared).unionByName(recent)
