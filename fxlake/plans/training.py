"""Training and evaluation of the lagged-rate model over stored history.

The query functions return lazy DataFrames over a folder of tables; the
``*_SQL`` constants state the same results in SQL for the tests.
``run_training`` is the job: it retrains from all history and publishes the
model and its held-out predictions.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators import features as feat
from fxlake.operators import regression as reg
from fxlake.operators import views
from fxlake.session import ensure_checkpoint_dir, scratch_path
from fxlake.sources import fs
from fxlake.sources.store import HistoryStore
from fxlake.sources.tables import history_scan, table_path, tolerant_scan


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training reads strictly: a missing table or corrupt file fails the job."""
    return history_scan(spark, table_path(tables_dir, "quote_history"))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.lag_features(history(spark, tables_dir))


LAG_FEATURES_SQL = """
WITH numbered AS (
  SELECT *,
         row_number() OVER w AS row_num,
         lag(rate, 1) OVER w AS rate_lag1,
         lag(rate, 2) OVER w AS rate_lag2
  FROM quote_history
  WINDOW w AS (PARTITION BY currency ORDER BY ingestion_time ASC NULLS FIRST, base ASC NULLS FIRST,
                                           rate ASC NULLS FIRST, event_date ASC NULLS FIRST)
)
SELECT base, currency, rate, event_date, ingestion_time, rate_lag1, rate_lag2, CAST(row_num AS INTEGER) AS row_num
FROM numbered
WHERE rate IS NOT NULL AND NOT isnan(rate)
  AND rate_lag1 IS NOT NULL AND NOT isnan(rate_lag1)
  AND rate_lag2 IS NOT NULL AND NOT isnan(rate_lag2)
"""

_SPLIT_SQL = """
split AS (
  SELECT *,
         CAST(CAST('0x' || substr(md5(concat_ws(':', '42', base, currency, CAST(epoch_us(ingestion_time) AS VARCHAR))), 1, 8)
              AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM features
)"""

_FIT_SQL = """
moments AS (
  SELECT count(*) AS feature_rows,
         count(*) FILTER (WHERE bucket >= 80) AS test_rows,
         count(*) FILTER (WHERE bucket < 80) AS train_rows,
         avg(rate) FILTER (WHERE bucket < 80) AS my, avg(rate_lag1) FILTER (WHERE bucket < 80) AS ma,
         avg(rate_lag2) FILTER (WHERE bucket < 80) AS mb,
         var_pop(rate_lag1) FILTER (WHERE bucket < 80) AS va, var_pop(rate_lag2) FILTER (WHERE bucket < 80) AS vb,
         covar_pop(rate_lag1, rate) FILTER (WHERE bucket < 80) AS cay,
         covar_pop(rate_lag2, rate) FILTER (WHERE bucket < 80) AS cby,
         covar_pop(rate_lag1, rate_lag2) FILTER (WHERE bucket < 80) AS cab
  FROM split
),
coef AS (
  SELECT (cay * vb - cby * cab) / (va * vb - cab * cab) AS coef_lag1,
         (cby * va - cay * cab) / (va * vb - cab * cab) AS coef_lag2,
         my, ma, mb, train_rows, test_rows
  FROM moments WHERE feature_rows >= 10
),
model AS (
  SELECT my - coef_lag1 * ma - coef_lag2 * mb AS intercept, coef_lag1, coef_lag2, train_rows, test_rows FROM coef
)"""


def training_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.training_gate(lag_features(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.holdout_split(lag_features(spark, tables_dir))


def fit_rate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.fit_pooled(lag_features(spark, tables_dir))


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows and their split, computed once and stored under the session's shared folder for the steps that each read them."""
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "features")
    features = feat.with_split(lag_features(spark, tables_dir)).select("currency", "rate", "ingestion_time", "rate_lag1", "rate_lag2", "held_out")
    # Rates and times hardly repeat: looking each up in a dictionary takes longer than writing it.
    plain = {f"parquet.enable.dictionary#{name}": "false" for name in ("rate", "ingestion_time", "rate_lag1", "rate_lag2")}
    features.write.options(**plain).parquet(path)
    return spark.read.schema(features.schema).parquet(path)


def _held_out_predictions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features = stored_features(spark, tables_dir)
    return features, reg.predict_holdout(features, reg.fit_pooled(features))


def training_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predictions table a training run publishes: held-out rows and the pooled model's prediction."""
    _, held = _held_out_predictions(spark, tables_dir)
    return reg.predictions_table(held)


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, held = _held_out_predictions(spark, tables_dir)
    return reg.holdout_rmse(held, feat.training_gate(features))


def holdout_error_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, held = _held_out_predictions(spark, tables_dir)
    return reg.error_by_currency(held)


def per_currency_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.fit_per_currency(lag_features(spark, tables_dir))


def stored_actual_vs_predicted(
    spark: SparkSession, store: HistoryStore | None, currency: str = views.PREFERRED_CURRENCY, range_option: str = "all"
) -> DataFrame:
    """The same two series from the predictions that a training run has stored; none without such a table."""
    schema = schemas.PREDICTIONS
    stored = tolerant_scan(spark, store.predictions, schema) if store else spark.createDataFrame([], schema)
    return views.actual_vs_predicted(stored, currency, range_option)


def actual_vs_predicted(
    spark: SparkSession, tables_dir: str, currency: str = views.PREFERRED_CURRENCY, range_option: str = "all"
) -> DataFrame:
    """One currency's actual and predicted held-out rates from a fresh training run's predictions.

    Without any history there are no predictions, and so no rows.
    """
    if not fs.has_data_files(spark, table_path(tables_dir, "quote_history")):
        return stored_actual_vs_predicted(spark, None, currency, range_option)
    return views.actual_vs_predicted(training_predictions(spark, tables_dir), currency, range_option)


TRAINING_GATE_SQL = (
    "WITH features AS (" + LAG_FEATURES_SQL + ")\n"
    "SELECT count(*) AS feature_rows, 10 AS min_rows, count(*) >= 10 AS passes FROM features"
)

HOLDOUT_SPLIT_SQL = (
    "WITH features AS (" + LAG_FEATURES_SQL + ")," + _SPLIT_SQL + "\n"
    "SELECT currency, row_num, bucket, bucket >= 80 AS held_out FROM split"
)

FIT_RATE_REGRESSION_SQL = (
    "WITH features AS (" + LAG_FEATURES_SQL + ")," + _SPLIT_SQL + "," + _FIT_SQL + "\n"
    "SELECT intercept, coef_lag1, coef_lag2, train_rows, test_rows FROM model"
)

_PREDICTIONS_SQL = (
    "WITH features AS (" + LAG_FEATURES_SQL + ")," + _SPLIT_SQL + "," + _FIT_SQL + ",\n"
    "predictions AS (SELECT s.currency, s.ingestion_time, s.rate, s.rate_lag1,\n"
    "  m.intercept + m.coef_lag1 * s.rate_lag1 + m.coef_lag2 * s.rate_lag2 AS prediction\n"
    "  FROM split s, model m WHERE s.bucket >= 80)\n"
)

TRAINING_JOB_SQL = _PREDICTIONS_SQL + "SELECT currency, ingestion_time, rate, prediction FROM predictions"

HOLDOUT_RMSE_SQL = (
    _PREDICTIONS_SQL + "SELECT count(p.rate) AS test_rows, sqrt(avg((p.rate - p.prediction) ^ 2)) AS rmse\n"
    "FROM model m LEFT JOIN predictions p ON TRUE GROUP BY m.intercept"
)

HOLDOUT_ERROR_BY_CURRENCY_SQL = (
    _PREDICTIONS_SQL + "SELECT currency, count(*) AS test_rows,\n"
    "  sqrt(avg((rate - prediction) ^ 2)) AS model_rmse, sqrt(avg((rate - rate_lag1) ^ 2)) AS naive_rmse\n"
    "FROM predictions GROUP BY currency"
)

PER_CURRENCY_REGRESSION_SQL = (
    "WITH features AS (" + LAG_FEATURES_SQL + ")," + _SPLIT_SQL + """,
moments AS (
  SELECT currency, count(*) AS feature_rows,
         count(*) FILTER (WHERE bucket < 80) AS train_rows, count(*) FILTER (WHERE bucket >= 80) AS test_rows,
         avg(rate) FILTER (WHERE bucket < 80) AS my, avg(rate_lag1) FILTER (WHERE bucket < 80) AS ma,
         avg(rate_lag2) FILTER (WHERE bucket < 80) AS mb,
         var_pop(rate_lag1) FILTER (WHERE bucket < 80) AS va, var_pop(rate_lag2) FILTER (WHERE bucket < 80) AS vb,
         covar_pop(rate_lag1, rate) FILTER (WHERE bucket < 80) AS cay,
         covar_pop(rate_lag2, rate) FILTER (WHERE bucket < 80) AS cby,
         covar_pop(rate_lag1, rate_lag2) FILTER (WHERE bucket < 80) AS cab
  FROM split GROUP BY currency HAVING count(*) >= 10
),
coef AS (
  SELECT *, (cay * vb - cby * cab) / (va * vb - cab * cab) AS coef_lag1,
            (cby * va - cay * cab) / (va * vb - cab * cab) AS coef_lag2
  FROM moments
),
model AS (SELECT *, my - coef_lag1 * ma - coef_lag2 * mb AS intercept FROM coef),
errors AS (
  SELECT m.currency, sqrt(avg((s.rate - m.intercept - m.coef_lag1 * s.rate_lag1 - m.coef_lag2 * s.rate_lag2) ^ 2)) AS rmse
  FROM model m JOIN split s ON s.currency = m.currency AND s.bucket >= 80
  GROUP BY m.currency
)
SELECT m.currency, m.train_rows, m.test_rows, m.intercept, m.coef_lag1, m.coef_lag2, e.rmse
FROM model m LEFT JOIN errors e ON e.currency = m.currency
"""
)


def run_training(
    spark: SparkSession, history_df: DataFrame, store: HistoryStore, split: str = "hash", seed: int = 42
) -> float | None:
    """Retrain from all history; publish the model and the held-out predictions.

    Below the feature-row threshold nothing is trained and earlier outputs
    stay. Otherwise the pooled regression is fitted with MLlib on the
    training rows of the hash split, saved over the previous model, and the
    held-out rows with their predictions replace the predictions table.
    Returns the held-out RMSE (None when skipped or nothing is held out).

    ``split="random"`` holds out 20 percent with ``randomSplit`` and ``seed``
    instead; that split depends on how the rows are partitioned.
    """
    features = feat.lag_features(history_df)
    gate = feat.training_gate(features).first()
    if not gate["passes"]:
        print(f"[training] skipped: {gate['feature_rows']} feature rows, need {gate['min_rows']}")
        return None
    assembled = VectorAssembler(inputCols=["rate_lag1", "rate_lag2"], outputCol="features").transform(features)
    if split == "hash":
        tagged = feat.with_split(assembled)
        train, test = tagged.where(~F.col("held_out")), tagged.where(F.col("held_out"))
    elif split == "random":
        train, test = assembled.randomSplit([0.8, 0.2], seed=seed)
    else:
        raise ValueError(f"unknown split: {split}")
    model = LinearRegression(featuresCol="features", labelCol="rate", solver="normal").fit(train)
    model.write().overwrite().save(store.model)
    predictions = model.transform(test).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.PREDICTIONS.fields]
    )
    predictions.write.mode("overwrite").parquet(store.predictions)
    stored = spark.read.schema(schemas.PREDICTIONS).parquet(store.predictions)
    err = F.col("rate") - F.col("prediction")
    rmse = stored.agg(F.sqrt(F.avg(err * err))).first()[0]
    print(f"[training] held-out RMSE: {rmse}")
    return rmse


def load_model(store: HistoryStore) -> LinearRegressionModel:
    return LinearRegressionModel.load(store.model)
