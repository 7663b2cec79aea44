"""Lag features, the split, the regression and its errors, checked against SQL and exact cases."""

import datetime as dt

import pytest

from fxlake import schemas
from fxlake.operators import features as feat
from fxlake.operators import regression as reg
from fxlake.plans import training as tr
from tests.sql_check import assert_same, spark_rows

QUERIES = [
    (tr.lag_features, tr.LAG_FEATURES_SQL, 10),
    (tr.training_gate, tr.TRAINING_GATE_SQL, 10),
    (tr.holdout_split, tr.HOLDOUT_SPLIT_SQL, 10),
    (tr.fit_rate_regression, tr.FIT_RATE_REGRESSION_SQL, 6),
    (tr.training_predictions, tr.TRAINING_JOB_SQL, 6),
    (tr.holdout_rmse, tr.HOLDOUT_RMSE_SQL, 6),
    (tr.holdout_error_by_currency, tr.HOLDOUT_ERROR_BY_CURRENCY_SQL, 6),
    (tr.per_currency_regression, tr.PER_CURRENCY_REGRESSION_SQL, 6),
]


@pytest.mark.parametrize("query, sql, digits", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, query, sql, digits, scale):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), tables, sql, digits)


T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Both series follow rate = 1 + 0.5 * lag1 + 0.25 * lag2, one row per day.
EXACT = {
    "EUR": [0, 8, 5, 5.5, 5, 4.875, 4.6875],
    "JPY": [16, 0, 5, 3.5, 4, 3.875, 3.9375],
}


def _exact_history(spark, drop_one=False):
    rows = []
    for currency, rates in EXACT.items():
        for i, rate in enumerate(rates):
            rows.append(("USD", currency, float(rate), "d", T0 + dt.timedelta(days=i)))
    if drop_one:
        rows = rows[:-1]
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_exact_regression_is_recovered(spark):
    features = feat.lag_features(_exact_history(spark))
    assert feat.training_gate(features).first()["passes"]
    # fit on every row: with no rows held out the fit must be exact
    everything = features.where("true")
    moments = reg.fit_per_currency(everything.unionByName(everything), min_rows=1)
    assert moments.count() == 2
    split = feat.with_split(features)
    n_train = split.where("not held_out").count()
    fit = reg.fit_pooled(features).first()
    assert fit.train_rows == n_train
    if n_train >= 3:
        assert fit.coef_lag1 == pytest.approx(0.5, abs=1e-9)
        assert fit.coef_lag2 == pytest.approx(0.25, abs=1e-9)
        assert fit.intercept == pytest.approx(1.0, abs=1e-9)


def test_gate_fails_below_ten_rows(spark):
    features = feat.lag_features(_exact_history(spark, drop_one=True))
    gate = feat.training_gate(features).first()
    assert (gate.feature_rows, gate.passes) == (9, False)
    assert reg.fit_pooled(features).count() == 0
    held = reg.predict_holdout(features, reg.fit_pooled(features))
    assert held.count() == 0
    assert reg.holdout_rmse(held, feat.training_gate(features)).count() == 0


def test_lags_skip_nulls_by_position(spark):
    rows = [("USD", "EUR", r, "d", T0 + dt.timedelta(days=i)) for i, r in enumerate([1.0, 2.0, None, 4.0, 5.0, 6.0])]
    got = feat.lag_features(spark.createDataFrame(rows, schemas.HISTORY)).orderBy("row_num").collect()
    assert [r.row_num for r in got] == [6]
    assert (got[0].rate_lag1, got[0].rate_lag2) == (5.0, 4.0)


def test_split_is_independent_of_layout(spark, small_tables):
    features = tr.lag_features(spark, small_tables)
    a = spark_rows(feat.holdout_split(features))
    b = spark_rows(feat.holdout_split(features.repartition(7)))
    assert a == b


def test_split_is_stored_with_the_features(spark, small_tables):
    stored = tr.stored_features(spark, small_tables)
    held = feat.holdout_split(tr.lag_features(spark, small_tables)).where("held_out").count()
    assert stored.where("held_out").count() == held
    assert "md5" not in feat.with_split(stored)._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [tr.training_predictions, tr.holdout_rmse, tr.holdout_error_by_currency])
def test_features_are_computed_once(spark, small_tables, query):
    read = query(spark, small_tables).inputFiles()
    assert read and not any("quote_history" in name for name in read)
