"""Per-currency summaries and data-quality checks over history.

All three are grouped aggregations whose partial states merge map-side, so a
currency holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.schemas import HISTORY_COLUMNS

# A positive rate this many times above or below its currency's median is
# reported as mis-scaled (for example quoted per 1,000 units).
SCALE_FACTOR = 100.0

# Relative accuracy of the approximate median used as each currency's level.
MEDIAN_ACCURACY = 10000


def _usable(rate: Column) -> Column:
    return rate.isNotNull() & ~F.isnan(rate)


def daily_summary(history: DataFrame) -> DataFrame:
    """Per base, currency and UTC day: quotes, first and last rate, low, high and mean.

    Only rows with a time and a usable rate (not null, not NaN) count. First
    and last follow time, then rate.
    """
    rate = F.col("rate")
    usable = history.where(F.col("ingestion_time").isNotNull() & _usable(rate))
    day = F.to_date(F.to_utc_timestamp(F.col("ingestion_time"), F.current_timezone())).alias("day")
    key = F.struct(F.col("ingestion_time"), rate)
    return usable.groupBy("base", "currency", day).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min_by(rate, key).alias("first_rate"),
        F.max_by(rate, key).alias("last_rate"),
        F.min(rate).alias("low"),
        F.max(rate).alias("high"),
        F.avg(rate).alias("mean"),
    )


def newest_per_pair(history: DataFrame) -> DataFrame:
    """The newest quote of every base and currency, and how old it is relative
    to the newest quote of the whole table (seconds, truncated).

    Unlike the snapshot, which is the last batch, this keeps every pair ever
    quoted. Ties on time are broken by rate, then date.
    """
    timed = history.where(F.col("ingestion_time").isNotNull())
    newest = timed.groupBy("base", "currency").agg(
        F.max_by(F.struct(*HISTORY_COLUMNS), F.struct("ingestion_time", "rate", "event_date")).alias("q")
    )
    anchor = timed.select(F.unix_micros(F.max("ingestion_time"))).scalar()
    age = F.floor((anchor - F.unix_micros(F.col("ingestion_time"))) / F.lit(1_000_000)).cast("long")
    return newest.select("q.*").withColumn("age_seconds", age)


def distinct_quotes(history: DataFrame, copies: str = "copies", in_order: bool = False) -> DataFrame:
    """Every distinct quote once, with how many copies it has.

    Quotes are dealt out before they are counted. Counting where they are read would keep nearly
    all quotes of a part of a file in memory, since few are copies. ``in_order`` sorts quotes to count copies side by
    side, instead of by hash: that holds much less where few quotes are copies, and more where one has very many.
    """
    dealt = history.select(*HISTORY_COLUMNS).repartition("currency", "ingestion_time")
    if not in_order:
        return dealt.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias(copies))
    same = Window.partitionBy("ingestion_time", "currency", "rate", "base", "event_date").orderBy("event_date")
    so_far = F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = dealt.withColumns({copies: so_far, "_last": F.lead(F.lit(1)).over(same).isNull()}).where("_last")
    return counted.drop("_last").withColumn("rate", F.col("rate") + 0.0)  # -0.0 becomes 0.0, as in a group


def lower_medians(quotes: DataFrame, by: Sequence[str], usable: str = "true") -> DataFrame:
    """The exact median of the usable rates of each group, the lower middle one of an even number.

    ``usable`` is a condition on quotes. Equal rates are counted first and the counts summed along the rates in
    sorted order, which can spill to disk; an exact percentile would keep all rates of a group in memory.
    """
    group = Window.partitionBy(*by)
    rates = quotes.groupBy(*by, "rate").agg(F.count_if(F.expr(usable)).alias("n")).where("n > 0")
    counted = rates.withColumns({"up_to": F.sum("n").over(group.orderBy("rate")), "quotes": F.sum("n").over(group)})
    upper = counted.where(F.col("up_to") * 2 >= F.col("quotes"))
    return upper.groupBy(*by).agg(F.min("rate").alias("median"))


def quote_quality(history: DataFrame, scale_factor: float = SCALE_FACTOR) -> DataFrame:
    """Per currency: rows, and how many have a null, NaN or zero rate, a rate
    ``scale_factor`` times off the currency's median, no time, or are exact
    copies of another row.

    The median is approximate (``percentile_approx``), which bounds memory per
    currency; copies are counted from one distinct pass.
    """
    rate = F.col("rate")
    positive = F.when(_usable(rate) & (rate > 0), rate)
    levels = history.groupBy("currency").agg(F.percentile_approx(positive, 0.5, MEDIAN_ACCURACY).alias("_median"))
    copies = (
        distinct_quotes(history, "_n")
        .groupBy("currency")
        .agg(F.sum(F.col("_n") - 1).alias("copies"))
    )
    # Rows are counted by rate first, so the join with the medians sees each rate of a currency once.
    rates = history.groupBy("currency", "rate").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("ingestion_time").isNull()).alias("_untimed")
    )
    off = positive.isNotNull() & (
        (positive > F.col("_median") * scale_factor) | (positive < F.col("_median") / scale_factor)
    )
    rows_where = lambda condition: F.sum(F.when(condition, F.col("_n")).otherwise(0))
    counts = rates.join(levels, "currency", "left").groupBy("currency").agg(
        F.sum("_n").alias("rows"),
        rows_where(rate.isNull()).alias("null_rates"),
        rows_where(rate.isNotNull() & F.isnan(rate)).alias("nan_rates"),
        rows_where(_usable(rate) & (rate == 0)).alias("zero_rates"),
        rows_where(off).alias("scaled_rates"),
        F.sum("_untimed").alias("untimed_rows"),
        F.first("_median").alias("median_rate"),
    )
    return counts.join(copies, "currency", "left").select(
        "currency",
        "rows",
        "null_rates",
        "nan_rates",
        "zero_rates",
        "scaled_rates",
        "untimed_rows",
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
        "median_rate",
    )
