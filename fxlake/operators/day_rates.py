"""What follows from one rate per pair and day: forecasts, a test of an exchange rule, and cross rates.

All windows here run over day rates, so a pair quoted very often is no larger than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.comparison import DAYS_COMPARED, day_rates, exchange_timing
from fxlake.operators.features import MIN_FEATURE_ROWS
from fxlake.operators.regression import moment_aggs, solve
from fxlake.session import ensure_checkpoint_dir

PAIR = ["base", "currency"]
# One in so many of a pair's days, the newest ones, tests its forecasts.
HELD_OUT_PART = 5
# A day is good if its rate is above so large a share of those on the days before.
GOOD_SHARE = 0.8
DOLLAR = "USD"


def daily_forecast(history: DataFrame, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Each pair's next daily rate from its last two, and how well such forecasts did on its newest days.

    A line through the two day rates before is fitted on the older days of each pair by least
    squares. The newest fifth of its days tell its error, beside that of repeating the last rate.
    Pairs with fewer than ``min_rows`` days that have two others before them are left out.
    """
    along = Window.partitionBy(*PAIR).orderBy("day")
    rows = day_rates(history).withColumnRenamed("day_rate", "rate")
    rows = rows.withColumn("rate_lag1", F.lag("rate", 1).over(along)).withColumn("rate_lag2", F.lag("rate", 2).over(along))
    usable = F.col("rate_lag2").isNotNull()
    number = F.count("rate_lag2").over(Window.partitionBy(*PAIR))
    age = F.row_number().over(Window.partitionBy(*PAIR).orderBy(F.col("day").desc()))
    rows = rows.withColumn("held_out", usable & (age <= F.floor(number / HELD_OUT_PART)))

    tested = F.struct("rate", "rate_lag1", "rate_lag2")
    fitted = rows.groupBy(*PAIR).agg(
        F.max("day").alias("last_day"),
        F.max_by(F.struct("rate", "rate_lag1"), "day").alias("last"),
        F.count("rate_lag2").alias("n"),
        F.collect_list(F.when(F.col("held_out"), tested)).alias("tested"),
        *moment_aggs("t_", usable & ~F.col("held_out")),
    )
    intercept, one, two = solve("t_")
    fitted = fitted.where(F.col("n") >= min_rows).withColumns({"b0": intercept, "b1": one, "b2": two})

    def rmse(forecast):
        squares = F.transform("tested", lambda r: (r["rate"] - forecast(r)) * (r["rate"] - forecast(r)))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x) / F.size("tested"))

    return fitted.select(
        *PAIR,
        "last_day",
        F.col("last.rate").alias("last_rate"),
        (F.col("b0") + F.col("b1") * F.col("last.rate") + F.col("b2") * F.col("last.rate_lag1")).alias("forecast"),
        F.col("t_n").alias("train_rows"),
        F.size("tested").cast("bigint").alias("test_rows"),
        rmse(lambda r: F.col("b0") + F.col("b1") * r["rate_lag1"] + F.col("b2") * r["rate_lag2"]).alias("model_rmse"),
        rmse(lambda r: r["rate_lag1"]).alias("naive_rmse"),
    )


def exchange_rule_backtest(history: DataFrame, days: int = DAYS_COMPARED, good_share: float = GOOD_SHARE) -> DataFrame:
    """Would waiting for a good day have paid off, compared with exchanging at once?

    From every day of a pair with as many days of history after it, the rule exchanges on the
    first good day (see ``exchange_timing``) within ``days``, else on the last day there is.
    One row per pair with the number of such starts, how often a good day came, the gains over
    exchanging at once, the wait, and the gain of the best day in hindsight.
    """
    good = F.coalesce(F.col("share_lower") >= good_share, F.lit(False))
    ahead = Window.partitionBy(*PAIR).orderBy(F.unix_date("day")).rangeBetween(0, days)
    timed = exchange_timing(history, days).select(*PAIR, "day", "day_rate", good.alias("good"))
    newest = F.max("day").over(Window.partitionBy(*PAIR))
    starts = timed.withColumn("newest", newest).withColumn("window", F.collect_list(F.struct("day", "day_rate", "good")).over(ahead))
    starts = starts.where(F.date_add("day", days) <= F.col("newest"))
    signals = F.filter("window", lambda d: d["good"])
    # Days of a window are in no certain order, so its ends are found by their dates.
    chosen = F.when(F.size(signals) > 0, F.array_min(signals)).otherwise(F.array_max("window"))
    best = F.array_max(F.transform("window", lambda d: d["day_rate"]))
    tried = starts.withColumn("chosen", chosen).select(
        *PAIR,
        (F.size(signals) > 0).alias("signalled"),
        (F.col("chosen.day_rate") / F.col("day_rate") - 1).alias("gain"),
        F.date_diff("chosen.day", "day").alias("wait"),
        (best / F.col("day_rate") - 1).alias("best_gain"),
    )
    return tried.groupBy(*PAIR).agg(
        F.count("*").alias("starts"),
        F.count_if("signalled").alias("signalled"),
        F.avg("gain").alias("mean_gain"),
        F.min("gain").alias("worst_gain"),
        F.avg((F.col("gain") > 0).cast("int")).alias("better_share"),
        F.avg("wait").alias("mean_wait_days"),
        F.avg("best_gain").alias("mean_best_gain"),
    )


def cross_rates(history: DataFrame) -> DataFrame:
    """Each day's rate between any two currencies that have a dollar rate that day.

    ``direct_rate`` is the rate that was quoted for the pair itself, if any. A day has
    one rate for each currency code, so the pairs of a day are few.

    Day rates are stored at once, under the session's checkpoint folder: the joins read them several
    times, and they are far fewer than the quotes.
    """
    ensure_checkpoint_dir(history.sparkSession)
    rates = day_rates(history).checkpoint()
    dollar = rates.where((F.col("base") == DOLLAR) & (F.col("currency") != DOLLAR)).select("day", "currency", "day_rate")
    own = dollar.select("day").distinct().select("day", F.lit(DOLLAR).alias("currency"), F.lit(1.0).alias("day_rate"))
    known = dollar.unionByName(own)
    base = known.select("day", F.col("currency").alias("base"), F.col("day_rate").alias("base_rate"))
    crossed = known.join(base, "day").where("currency != base")
    crossed = crossed.select("base", "currency", "day", (F.col("day_rate") / F.col("base_rate")).alias("rate"))
    return crossed.join(rates.withColumnRenamed("day_rate", "direct_rate"), [*PAIR, "day"], "left")
