"""Daily summary, newest quote per pair and the quality report."""

import datetime as dt
import math

import pytest

from fxlake import schemas
from fxlake.operators import quality
from fxlake.plans import quality as plans
from tests.sql_check import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [(plans.daily_rate_summary, plans.DAILY_RATE_SUMMARY_SQL), (plans.newest_rate_per_pair, plans.NEWEST_RATE_PER_PAIR_SQL)],
    ids=["daily", "newest"],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), tables, sql, 9)


T = dt.datetime(2024, 3, 1, 10, 0, 0)


def test_quality_counts(spark):
    # made-up quotes: one currency at a normal level with each kind of fault
    rows = [("USD", "EUR", 0.9, "d", T + dt.timedelta(minutes=i)) for i in range(20)]
    rows += [
        ("USD", "EUR", None, "d", T),
        ("USD", "EUR", float("nan"), "d", T),
        ("USD", "EUR", 0.0, "d", T),
        ("USD", "EUR", 900.0, "d", T),
        ("USD", "EUR", 0.9, "d", None),
        ("USD", "EUR", 0.9, "d", T),
    ]
    got = quality.quote_quality(spark.createDataFrame(rows, schemas.HISTORY)).collect()[0]
    assert (got.rows, got.null_rates, got.nan_rates, got.zero_rates, got.scaled_rates, got.untimed_rows) == (
        26, 1, 1, 1, 1, 1,
    )
    assert got.copies == 1
    assert math.isclose(got.median_rate, 0.9)


def test_quotes_are_dealt_out_before_they_are_counted(spark):
    quote = ("USD", "EUR", 0.9, "d", T)
    got = quality.distinct_quotes(spark.createDataFrame([quote, quote, ("USD", "EUR", 0.9, None, None)], schemas.HISTORY))
    assert sorted(r.copies for r in got.collect()) == [1, 2]
    steps = got._jdf.queryExecution().sparkPlan().toString(), got._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in steps[0]
    # In the final plan no aggregate is below the only exchange.
    assert steps[1].count("Exchange hashpartitioning") >= 1
    assert "HashAggregate" not in steps[1].split("== Initial Plan ==")[0].split("Exchange hashpartitioning")[-1]


def test_quality_on_tables(spark, data_root):
    report = plans.quote_quality(spark, f"{data_root}/odd")
    total = sum(r.rows for r in report.collect())
    assert total == spark.read.parquet(f"{data_root}/odd/quote_history.parquet").count()


def test_copies_are_counted_in_sorted_order(spark):
    """Null equals null, NaN equals NaN and -0.0 equals 0.0; other columns tell quotes apart."""
    t = dt.datetime(2025, 3, 1, 9)
    rows = [(None, "EUR", None, None, None)] * 3 + [("USD", "EUR", float("nan"), "2025-03-01", t)] * 2
    rows += [("USD", "EUR", 0.0, None, t), ("USD", "EUR", -0.0, None, t), ("USD", "EUR", 0.5, None, t), ("USD", "EUR", 0.5, "2025-03-01", t), ("GBP", "EUR", 0.5, None, t)]
    quotes = spark.createDataFrame(rows, schemas.HISTORY)
    found = lambda got: sorted((str(r.base), str(r.rate), str(r.event_date), r.copies) for r in got.collect())
    got = quality.distinct_quotes(quotes, in_order=True)
    assert found(got) == found(quality.distinct_quotes(quotes)) == [
        ("GBP", "0.5", "None", 1),
        ("None", "None", "None", 3),
        ("USD", "0.0", "None", 2),
        ("USD", "0.5", "2025-03-01", 1),
        ("USD", "0.5", "None", 1),
        ("USD", "nan", "2025-03-01", 2),
    ]
    assert "HashAggregate" not in got._jdf.queryExecution().sparkPlan().toString()
