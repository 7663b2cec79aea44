"""Lagged-rate features and the reproducible hold-out split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.operators.ordered import hour_bucket, instant, ordered_positions
from fxlake.schemas import HISTORY_COLUMNS

# Fewer feature rows than this, over all currencies together, and the model is not trained.
MIN_FEATURE_ROWS = 10

# Hold-out split: seed text, number of buckets, and the first held-out bucket (20 percent).
SPLIT_SEED = "42"
SPLIT_BUCKETS = 100
HELD_OUT_FROM = 80

FEATURE_COLUMNS = [*HISTORY_COLUMNS, "rate_lag1", "rate_lag2", "row_num"]


def series_order() -> list[Column]:
    """Order within a currency series: time, then base, rate and date; nulls first, NaN last."""
    return [
        F.col("ingestion_time").asc_nulls_first(),
        F.col("base").asc_nulls_first(),
        F.col("rate").asc_nulls_first(),
        F.col("event_date").asc_nulls_first(),
    ]


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def lag_features(history: DataFrame, series: str = "currency") -> DataFrame:
    """Each quote with the previous two rates of its series, by position.

    ``row_num`` counts positions before anything is dropped; rows whose rate
    or either lag is null or NaN are then dropped, so ``row_num`` starts at 3.
    Duplicates, zeros and outliers stay and take positions. The positions are
    computed without gathering a series into one task (see ``ordered``).
    """
    numbered = ordered_positions(
        history.select(*HISTORY_COLUMNS),
        series_order(),
        hour_bucket("ingestion_time"),
        partition_by=[series],
        position="row_num",
        value="rate",
        lags=["rate_lag1", "rate_lag2"],
        within=instant("ingestion_time"),
    )
    usable = _usable(F.col("rate")) & _usable(F.col("rate_lag1")) & _usable(F.col("rate_lag2"))
    return numbered.where(usable).select(
        *HISTORY_COLUMNS, "rate_lag1", "rate_lag2", F.col("row_num").cast("int")
    )


def split_bucket() -> Column:
    """Bucket 0-99 from the MD5 of ``'42:base:currency:micros'`` (null parts left out).

    It depends only on the row's values, so the split is the same on every
    run and for any partitioning of the data.
    """
    micros = F.unix_micros(F.col("ingestion_time")).cast("string")
    text = F.concat_ws(":", F.lit(SPLIT_SEED), F.col("base"), F.col("currency"), micros)
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(SPLIT_BUCKETS)).cast("int")


def with_split(features: DataFrame) -> DataFrame:
    """Feature rows with their split; rows that were stored with it keep it."""
    if "held_out" in features.columns:
        return features
    return features.withColumn("bucket", split_bucket()).withColumn("held_out", F.col("bucket") >= HELD_OUT_FROM)


def holdout_split(features: DataFrame) -> DataFrame:
    return with_split(features).select("currency", "row_num", "bucket", "held_out")


def training_gate(features: DataFrame, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """One row: feature rows over all currencies, the threshold and whether training may run."""
    return features.agg(F.count(F.lit(1)).alias("feature_rows")).select(
        "feature_rows",
        F.lit(min_rows).cast("int").alias("min_rows"),
        (F.col("feature_rows") >= min_rows).alias("passes"),
    )
