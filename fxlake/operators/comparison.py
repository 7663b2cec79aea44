"""Compare rates: with the days before, between providers, and with a provider's own past rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.quality import lower_medians

DAYS_COMPARED = 30
DAILY_SOURCE, LIVE_SOURCE = "frankfurter", "twelvedata"


def _utc_day() -> Column:
    return F.to_date(F.to_utc_timestamp("ingestion_time", F.current_timezone()))


def _comparable(quotes: DataFrame) -> DataFrame:
    """Quotes with a base, a time and a positive, finite rate."""
    rate = F.col("rate")
    known = F.col("base").isNotNull() & F.col("ingestion_time").isNotNull()
    return quotes.where(known & (rate > 0) & ~F.isnan(rate) & (rate < float("inf")))


def day_rates(history: DataFrame) -> DataFrame:
    """The median rate of each base, currency and UTC day, the lower middle one of an even number."""
    medians = lower_medians(_comparable(history).withColumn("day", _utc_day()), ["base", "currency", "day"])
    return medians.withColumnRenamed("median", "day_rate")


def exchange_timing(history: DataFrame, days: int = DAYS_COMPARED) -> DataFrame:
    """Each day's rate beside the same pair's day rates on the calendar days before it.

    The window runs over one row per pair and day, so a pair quoted very often
    is no larger than any other.
    """
    before = Window.partitionBy("base", "currency").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    earlier = day_rates(history).withColumn("earlier", F.collect_list("day_rate").over(before))
    number = F.size("earlier")
    total = F.aggregate("earlier", F.lit(0.0), lambda a, x: a + x)
    lower = F.size(F.filter("earlier", lambda x: x < F.col("day_rate")))
    return earlier.select(
        "base",
        "currency",
        "day",
        "day_rate",
        number.cast("bigint").alias("days_before"),
        F.when(number > 0, total / number).alias("avg_before"),
        F.array_min("earlier").alias("low_before"),
        F.array_max("earlier").alias("high_before"),
        F.when(number > 0, lower / number).alias("share_lower"),
    )


def provider_gap(quotes: DataFrame) -> DataFrame:
    """How far live rates lie from the newest daily rate known at their time, per base and currency.

    ``quotes`` has source, base, currency, rate and ingestion_time; repeated rows
    count once. Each pair is worked on day by day, so a pair quoted very often is
    spread over tasks: every day starts with the last daily quote from before it.
    """
    columns = ["source", "base", "currency", "rate", "ingestion_time"]
    used = _comparable(quotes.where(F.col("source").isin(DAILY_SOURCE, LIVE_SOURCE)).select(*columns)).distinct()
    used = used.withColumn("day", _utc_day())
    is_live = F.col("source") == LIVE_SOURCE
    daily = F.when(~is_live, F.struct("ingestion_time", "rate"))
    last = used.groupBy("base", "currency", "day").agg(F.max(daily).alias("last"))
    earlier = Window.partitionBy("base", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("last", F.last("last", ignorenulls=True).over(earlier)).where(F.col("last").isNotNull())
    carried = carried.select(F.lit(DAILY_SOURCE).alias("source"), "base", "currency", "last.rate", "last.ingestion_time", "day")

    # At one instant the daily quotes come first, the greatest last.
    so_far = Window.partitionBy("base", "currency", "day").orderBy("ingestion_time", is_live, "rate")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live = used.unionByName(carried).withColumn("daily", F.last(daily, ignorenulls=True).over(so_far)).where(is_live)
    gap = F.abs(F.col("rate") / F.col("daily.rate") - 1)
    age = (F.unix_micros("ingestion_time") - F.unix_micros("daily.ingestion_time")) / 3.6e9
    return live.groupBy("base", "currency").agg(
        F.count("*").alias("live_quotes"),
        F.count("daily").alias("matched"),
        F.avg(gap).alias("mean_abs_gap"),
        F.max(gap).alias("max_abs_gap"),
        F.avg(age).alias("mean_age_hours"),
    )


def history_differences(history: DataFrame, official: DataFrame) -> DataFrame:
    """Every official daily rate with the number of stored quotes for it and of those that differ.

    ``official`` has request_id, fetched_at and the history columns; the newest
    answer for a day counts. Stored quotes are counted by rate before the join,
    so a day stored many times is a few rows there.
    """
    keys = ["base", "currency", "event_date"]
    newest = F.max_by("rate", F.struct("fetched_at", "request_id")).alias("official_rate")
    rates = official.where(F.col("ingestion_time").isNotNull()).groupBy(*keys).agg(newest)
    stored = history.groupBy(*keys, "rate").agg(F.count("*").alias("copies"))
    number = F.when(~F.isnan("rate"), F.col("rate"))
    differs = ~number.eqNullSafe(F.col("official_rate"))
    found = rates.join(stored, keys, "left").groupBy(*keys, "official_rate").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum(F.when(differs, F.col("copies"))), F.lit(0)).alias("differing_rows"),
        F.max(F.abs(number - F.col("official_rate"))).alias("max_diff"),
    )
    status = F.when(F.col("stored_rows") == 0, "missing").when(F.col("differing_rows") > 0, "differs").otherwise("matches")
    return found.withColumn("status", status)
