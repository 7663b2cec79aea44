"""Least squares of the rate on its two lagged rates, from aggregated moments.

With two features the normal equations have a closed form in the means,
variances and covariances of ``rate``, ``rate_lag1`` and ``rate_lag2``. Those
are ordinary aggregates: Spark computes them partially on every partition and
merges the partial states, so a fit is one pass over the data whatever its
size or skew, and a per-currency fit is one grouped aggregation. Population
moments from Spark's merge-friendly (centred) aggregates keep precision at
realistic rate levels.

Held-out error per currency uses the same moments: for a fixed line the mean
squared residual is ``mean_residual^2 + var(residual)``, and ``var(residual)``
expands into the held-out rows' variances and covariances, so no join of rows
with coefficients is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.operators.features import MIN_FEATURE_ROWS, with_split

# Relative size below which the 2x2 normal matrix counts as singular.
SINGULAR = 1e-12

_Y, _A, _B = "rate", "rate_lag1", "rate_lag2"


def moment_aggs(prefix: str, keep: Column) -> list[Column]:
    y, a, b = (F.when(keep, F.col(c)) for c in (_Y, _A, _B))
    return [
        F.count(y).alias(f"{prefix}n"),
        F.avg(y).alias(f"{prefix}my"),
        F.avg(a).alias(f"{prefix}ma"),
        F.avg(b).alias(f"{prefix}mb"),
        F.var_pop(y).alias(f"{prefix}vy"),
        F.var_pop(a).alias(f"{prefix}va"),
        F.var_pop(b).alias(f"{prefix}vb"),
        F.covar_pop(a, y).alias(f"{prefix}cay"),
        F.covar_pop(b, y).alias(f"{prefix}cby"),
        F.covar_pop(a, b).alias(f"{prefix}cab"),
    ]


def solve(p: str) -> tuple[Column, Column, Column]:
    """Intercept and slopes from the training moments with prefix ``p``.

    When the lags are collinear the fit is not unique; then the slope of the
    lag that varies is used (or none), which still minimises the squared error.
    """
    m = {k: F.col(f"{p}{k}") for k in ("my", "ma", "mb", "va", "vb", "cay", "cby", "cab")}
    det = m["va"] * m["vb"] - m["cab"] * m["cab"]
    full = det > F.lit(SINGULAR) * m["va"] * m["vb"]
    b1 = (
        F.when(full, (m["cay"] * m["vb"] - m["cby"] * m["cab"]) / det)
        .when(m["va"] > 0, m["cay"] / m["va"])
        .otherwise(F.lit(0.0))
    )
    b2 = (
        F.when(full, (m["cby"] * m["va"] - m["cay"] * m["cab"]) / det)
        .when(m["va"] > 0, F.lit(0.0))
        .when(m["vb"] > 0, m["cby"] / m["vb"])
        .otherwise(F.lit(0.0))
    )
    b0 = m["my"] - b1 * m["ma"] - b2 * m["mb"]
    return b0, b1, b2


def _holdout_rmse(p: str, b0: Column, b1: Column, b2: Column) -> Column:
    """RMSE of ``b0 + b1*lag1 + b2*lag2`` over held-out rows, from their moments."""
    m = {k: F.col(f"{p}{k}") for k in ("n", "my", "ma", "mb", "vy", "va", "vb", "cay", "cby", "cab")}
    mean_res = m["my"] - b0 - b1 * m["ma"] - b2 * m["mb"]
    var_res = (
        m["vy"] + b1 * b1 * m["va"] + b2 * b2 * m["vb"]
        - 2 * b1 * m["cay"] - 2 * b2 * m["cby"] + 2 * b1 * b2 * m["cab"]
    )
    return F.when(m["n"] > 0, F.sqrt(F.greatest(mean_res * mean_res + var_res, F.lit(0.0))))


def fit_pooled(features: DataFrame, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """One pooled fit over all currencies' training rows; no row when the gate fails."""
    split = with_split(features)
    moments = split.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(F.col("held_out")).alias("test_rows"),
        *moment_aggs("t_", ~F.col("held_out")),
    )
    b0, b1, b2 = solve("t_")
    return moments.where(F.col("feature_rows") >= min_rows).select(
        b0.alias("intercept"),
        b1.alias("coef_lag1"),
        b2.alias("coef_lag2"),
        F.col("t_n").cast("long").alias("train_rows"),
        F.col("test_rows").cast("long"),
    )


def predict_holdout(features: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Held-out rows with the pooled model's prediction.

    The coefficients enter as one scalar subquery, so the rows never move;
    with no coefficients (gate failed) no rows are produced.
    """
    c = coefficients.select(F.struct("intercept", "coef_lag1", "coef_lag2")).scalar()
    held = with_split(features).where(F.col("held_out") & c.isNotNull())
    prediction = c["intercept"] + c["coef_lag1"] * F.col(_A) + c["coef_lag2"] * F.col(_B)
    return held.withColumn("prediction", prediction)


def predictions_table(held_out_predictions: DataFrame) -> DataFrame:
    return held_out_predictions.select("currency", "ingestion_time", "rate", "prediction")


def holdout_rmse(held_out_predictions: DataFrame, gate: DataFrame) -> DataFrame:
    """One row: held-out rows and their RMSE over all currencies; no row when the gate fails."""
    err = F.col("rate") - F.col("prediction")
    passes = gate.select("passes").scalar()
    return held_out_predictions.agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    ).where(passes)


def error_by_currency(held_out_predictions: DataFrame) -> DataFrame:
    """Per currency: held-out rows, the pooled model's RMSE and that of repeating the last rate."""
    model_err = F.col("rate") - F.col("prediction")
    naive_err = F.col("rate") - F.col(_A)
    return held_out_predictions.groupBy("currency").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(naive_err * naive_err)).alias("naive_rmse"),
    )


def fit_per_currency(features: DataFrame, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """A separate fit per currency with at least ``min_rows`` feature rows, and its own held-out RMSE.

    One grouped aggregation gives each currency's training and held-out
    moments; coefficients and RMSE follow in closed form.
    """
    split = with_split(features)
    moments = split.groupBy("currency").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        *moment_aggs("t_", ~F.col("held_out")),
        *moment_aggs("h_", F.col("held_out")),
    )
    b0, b1, b2 = solve("t_")
    fitted = moments.where(F.col("feature_rows") >= min_rows).select(
        "currency",
        F.col("t_n").cast("long").alias("train_rows"),
        F.col("h_n").cast("long").alias("test_rows"),
        b0.alias("intercept"),
        b1.alias("coef_lag1"),
        b2.alias("coef_lag2"),
        *[F.col(c) for c in moments.columns if c.startswith("h_")],
    )
    rmse = _holdout_rmse("h_", F.col("intercept"), F.col("coef_lag1"), F.col("coef_lag2"))
    return fitted.select(
        "currency", "train_rows", "test_rows", "intercept", "coef_lag1", "coef_lag2", rmse.alias("rmse")
    )
