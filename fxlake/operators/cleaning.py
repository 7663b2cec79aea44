"""Sound quotes: stored history without copies and faults, and amounts converted at them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.quality import SCALE_FACTOR, distinct_quotes, lower_medians
from fxlake.schemas import HISTORY_COLUMNS

OK = "ok"


def pair_medians(quotes: DataFrame, usable: str = "true") -> DataFrame:
    """The exact lower median of each pair's usable rates (see ``lower_medians``)."""
    return lower_medians(quotes, ["base", "currency"], usable)


def clean_history(history: DataFrame, scale_factor: float = SCALE_FACTOR) -> DataFrame:
    """Every distinct quote once, with how many copies it had and whether it can be used.

    ``status`` is the first that applies: ``no_base``, ``no_time``, ``bad_rate`` (null, NaN, infinite, zero or
    negative), ``outlier`` (``scale_factor`` times above or below the median of its pair's usable quotes), else ``ok``.
    """
    rate = F.col("rate")
    quotes = distinct_quotes(history, in_order=True)
    fault = (
        F.when(F.col("base").isNull(), "no_base")
        .when(F.col("ingestion_time").isNull(), "no_time")
        .when(rate.isNull() | F.isnan(rate) | (rate <= 0) | (rate == float("inf")), "bad_rate")
    )
    quotes = quotes.withColumn("fault", fault)
    # Pairs are few, however many quotes they have. Joined by a struct, which is never null, and counted
    # without a filter, the medians can read the same shuffled quotes as the result.
    pair = F.struct("base", "currency").alias("pair")
    medians = F.broadcast(pair_medians(quotes, "fault is null").select(pair, "median"))
    outlier = (rate > F.col("median") * scale_factor) | (rate < F.col("median") / scale_factor)
    status = F.coalesce("fault", F.when(outlier, "outlier"), F.lit(OK))
    return quotes.select("*", pair).join(medians, "pair", "left").select(*HISTORY_COLUMNS, "copies", status.alias("status"))


def convert_amounts(invoices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each invoice's amount in its currency, at the newest quote known when it falls due.

    ``invoices`` has an id, currency, amount and due_at; ``quotes`` has currency, rate and
    ingestion_time, all of the base that amounts are in. Of several quotes at one instant the greatest rate
    counts. Adds quote_time, rate and value, null where no quote is known. A currency is worked on day by day, and every
    day starts with the last quote from before it, so no task gets a whole currency.
    """
    day = lambda time: F.floor(F.unix_seconds(time) / 86400)
    quote = F.struct("ingestion_time", "rate")
    dated = quotes.select("currency", day("ingestion_time").alias("day"), quote.alias("quote"))
    asked = invoices.select(F.struct(*invoices.columns).alias("invoice"), "currency", day("due_at").alias("day"), "due_at")
    days = dated.select("currency", "day", "quote").unionByName(asked.select("currency", "day").distinct(), allowMissingColumns=True)
    last = days.groupBy("currency", "day").agg(F.max("quote").alias("quote"))
    earlier = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("quote", F.last("quote", ignorenulls=True).over(earlier)).where(F.col("quote").isNotNull())

    known = dated.unionByName(carried).withColumn("at", F.col("quote.ingestion_time"))
    both = known.unionByName(asked.withColumnRenamed("due_at", "at"), allowMissingColumns=True)
    so_far = Window.partitionBy("currency", "day").orderBy("at", F.col("invoice").isNotNull(), "quote")
    newest = F.last("quote", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = both.withColumn("newest", newest).where(F.col("invoice").isNotNull())
    return priced.select(
        "invoice.*",
        F.col("newest.ingestion_time").alias("quote_time"),
        F.col("newest.rate").alias("rate"),
        (F.col("invoice.amount") * F.col("newest.rate")).alias("value"),
    )
