"""Forecasts, the exchange rule, cross rates, cleaned history and the monitoring page."""

import datetime as dt

import numpy as np
import pytest

from fxlake import schemas
from fxlake.operators import cleaning, comparison
from fxlake.plans import monitoring
from fxlake.plans import day_rates as plans
from fxlake.sources.tables import history_scan
from tests.sql_check import assert_same, duck, spark_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query, sql",
    [
        (plans.exchange_rule_backtest, plans.EXCHANGE_RULE_BACKTEST_SQL),
        (plans.cross_rates, plans.CROSS_RATES_SQL),
        (plans.clean_history, plans.CLEAN_HISTORY_SQL),
    ],
)
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), tables, sql, 9)


@pytest.mark.parametrize("scale", SCALES)
def test_forecasts(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = plans.daily_forecast(spark, tables)
    told = got.drop("forecast", "model_rmse")
    assert_same(told, tables, plans.DAILY_FORECAST_SQL, 9)
    pairs = {}
    for base, currency, _, rate in duck(tables).execute("WITH " + plans._DAY_RATES_SQL + " SELECT * FROM days ORDER BY day").fetchall():
        pairs.setdefault((base, currency), []).append(rate)
    fitted = 0
    for row in got.collect():
        y = np.array(pairs[row.base, row.currency])
        x = np.column_stack([np.ones(len(y) - 2), y[1:-1], y[:-2]])
        held = len(x) // 5
        line, _, rank, _ = np.linalg.lstsq(x[:-held], y[2:-held], rcond=1e-12)
        if rank == 3:
            fitted += 1
            assert row.forecast == pytest.approx(line @ [1, y[-1], y[-2]], rel=1e-6)
            error = np.sqrt(np.mean((y[-held:] - x[-held:] @ line) ** 2))
            assert row.model_rmse == pytest.approx(error, rel=1e-5)
    assert fitted


def test_forecasts_stay_when_no_pair_has_enough_days(spark, small_tables, scratch_dir):
    path = f"{scratch_dir}/forecasts"
    quotes = monitoring.history(spark, small_tables)
    assert plans.publish_forecasts(quotes, path)
    before = spark.read.parquet(path).count()
    assert not plans.publish_forecasts(quotes.where("false"), path)
    assert spark.read.parquet(path).count() == before > 0


def test_clean_history_is_a_history_table(spark, small_tables, scratch_dir):
    quotes = monitoring.history(spark, small_tables)
    path = plans.write_clean_history(quotes, f"{scratch_dir}/clean")
    sound = plans.clean_history(spark, small_tables).where("status = 'ok'")
    assert spark_rows(history_scan(spark, path)) == spark_rows(sound.select(*schemas.HISTORY_COLUMNS))


def test_medians_keep_no_pair_in_memory(spark):
    rates = {"EUR": [4.0, 1.0, 1.0, 3.0], "JPY": [9.0, 5.0, 7.0]}
    quotes = spark.createDataFrame([("USD", c, r) for c, of in rates.items() for r in of], "base string, currency string, rate double")
    medians = cleaning.pair_medians(quotes)
    assert sorted((r.currency, r["median"]) for r in medians.collect()) == [("EUR", 1.0), ("JPY", 7.0)]
    # Percentiles and collected lists are aggregated as objects, which can't spill.
    cleaned = cleaning.clean_history(spark.createDataFrame([], schemas.HISTORY))
    assert "ObjectHashAggregate" not in cleaned._jdf.queryExecution().sparkPlan().toString()


def test_quotes_stay_in_place_when_medians_join_them(spark, small_tables):
    """However large the table, its quotes are not dealt out by pair: one pair can have most of them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plans.clean_history(spark, small_tables)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cleaning_shuffles_quotes_once(spark, small_tables):
    cleaned = plans.clean_history(spark, small_tables)
    assert cleaned.collect()
    final = cleaned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_pairs_without_a_usable_quote_have_no_median(spark):
    t = dt.datetime(2025, 3, 1, 9)
    rows = [("USD", "EUR", 0.9, None, t), ("USD", "EUR", 500.0, None, t), ("USD", "EUR", 0.8, None, t), ("USD", "EUR", 0.001, None, None)]
    rows += [("USD", "JPY", r, None, t) for r in (None, float("nan"), -1.0, 0.0, -0.0)] + [(None, "JPY", 150.0, None, t)] * 2
    got = cleaning.clean_history(spark.createDataFrame(rows, schemas.HISTORY)).collect()
    assert sorted((r.currency, str(r.rate), r.copies, r.status) for r in got) == [
        ("EUR", "0.001", 1, "no_time"),
        ("EUR", "0.8", 1, "ok"),
        ("EUR", "0.9", 1, "ok"),
        ("EUR", "500.0", 1, "outlier"),
        ("JPY", "-1.0", 1, "bad_rate"),
        ("JPY", "0.0", 2, "bad_rate"),
        ("JPY", "150.0", 2, "no_base"),
        ("JPY", "None", 1, "bad_rate"),
        ("JPY", "nan", 1, "bad_rate"),
    ]


def test_day_rates_keep_no_day_in_memory(spark):
    t = dt.datetime(2025, 3, 1, 9)
    rates = {"EUR": [4.0, 1.0, 1.0, 3.0], "JPY": [9.0, 5.0, 7.0, None, float("nan"), -1.0]}
    quotes = spark.createDataFrame([("USD", c, r, None, t) for c, of in rates.items() for r in of], schemas.HISTORY)
    days = comparison.day_rates(quotes)
    assert sorted((r.currency, r.day, r.day_rate) for r in days.collect()) == [("EUR", t.date(), 1.0), ("JPY", t.date(), 7.0)]
    assert "ObjectHashAggregate" not in days._jdf.queryExecution().sparkPlan().toString()


def test_cross_rates_read_quotes_once(spark, small_tables):
    crossed = plans.cross_rates(spark, small_tables)
    assert "FileScan" not in crossed._jdf.queryExecution().sparkPlan().toString()  # day rates are stored by now
    assert plans.cross_rates(spark, small_tables).count() == crossed.count() > 0


def test_amounts_are_converted_at_the_newest_quote(spark):
    """Made-up invoices and quotes."""
    t = dt.datetime(2025, 3, 1, 9)
    quotes = [("EUR", 0.9, t), ("EUR", 0.8, t), ("EUR", 0.7, t + dt.timedelta(hours=1)), ("JPY", 150.0, t)]
    due = [(1, "EUR", 10.0, t), (2, "EUR", 10.0, t - dt.timedelta(seconds=1)), (3, "EUR", 10.0, t + dt.timedelta(days=40)), (4, "JPY", None, t + dt.timedelta(minutes=5)), (5, "IDR", 1.0, t), (3, "EUR", 10.0, t + dt.timedelta(days=40))]
    invoices = spark.createDataFrame(due, "id int, currency string, amount double, due_at timestamp")
    got = cleaning.convert_amounts(invoices, spark.createDataFrame(quotes, "currency string, rate double, ingestion_time timestamp"))
    found = {r.id: (r.rate, r.value) for r in got.collect()}
    assert found == {1: (0.9, 9.0), 2: (None, None), 3: (0.7, pytest.approx(7.0)), 4: (150.0, None), 5: (None, None)}
    assert got.count() == len(due)
