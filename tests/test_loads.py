"""Backfill and refresh loads against plain-Python statements of the rules, and the store jobs."""

import datetime as dt
import os

import pytest

from fxlake import schemas
from fxlake.operators import loads
from fxlake.plans import loads as plans
from tests import brute
from tests.sql_check import rows_of, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_range_response_rows(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert spark_rows(plans.range_response_rows(spark, tables)) == rows_of(brute.range_rows(tables))


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_summary(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert spark_rows(plans.backfill_summary(spark, tables)) == rows_of(brute.backfill_summary(tables))


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_result(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert spark_rows(plans.backfill_result(spark, tables)) == rows_of(brute.backfill_result(tables))


@pytest.mark.parametrize("scale", SCALES)
def test_refresh_rows(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert spark_rows(plans.refresh_rows(spark, tables)) == rows_of(brute.refresh_rows(tables))


@pytest.mark.parametrize("scale", SCALES)
def test_refresh_snapshot(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert spark_rows(plans.refresh_snapshot(spark, tables)) == rows_of(brute.refresh_snapshot(tables))


def test_unified_history_adds_up(spark, small_tables):
    unified = plans.unified_history(spark, small_tables)
    counts = {r.source: r["count"] for r in unified.groupBy("source").count().collect()}
    assert counts["stored"] == spark.read.parquet(f"{small_tables}/quote_history.parquet").count()
    assert counts["backfill"] == plans.backfill_result(spark, small_tables).count()
    assert counts["refresh"] == plans.refresh_rows(spark, small_tables).count()


T = dt.datetime(2024, 1, 30, 9, 0, 0)


def _range(spark, rows):
    return spark.createDataFrame(rows, schemas.RANGE_RESPONSES)


def test_range_rows_noon_and_missing_days(spark):
    body = '{"rates":{"2024-01-05":{"EUR":0.9,"JPY":145},"2024-01-08":{"EUR":0.92}}}'
    df = _range(spark, [("r1", "USD", "EUR,JPY", "2024-01-01", "2024-01-31", 200, body, T)])
    rows = loads.range_response_rows(df).collect()
    assert len(rows) == 3
    assert {r.ingestion_time for r in rows} == {dt.datetime(2024, 1, 5, 12), dt.datetime(2024, 1, 8, 12)}
    summary = loads.backfill_summary(df).collect()[0]
    assert (summary.rows, summary.days, summary.range_days, summary.range_warning) == (3, 2, 30, False)


def test_one_bad_rate_discards_the_answer(spark):
    body = '{"rates":{"2024-01-05":{"EUR":"n/a","JPY":145}}}'
    df = _range(spark, [("r1", "USD", "EUR,JPY", "2024-01-01", "2024-01-02", 200, body, T)])
    assert loads.range_response_rows(df).count() == 0
    summary = loads.backfill_summary(df).collect()[0]
    assert summary.loaded is False and summary.range_warning is True


def test_backfill_window_includes_both_ends(spark):
    rows = spark.createDataFrame(
        [("USD", "EUR", 1.0, d, None) for d in ["2024-01-26", "2024-01-27", "2024-01-30", "2024-01-31", "bad"]],
        schemas.HISTORY,
    )
    kept = sorted(r.event_date for r in loads.backfill_window(rows, "2024-01-30", 3).collect())
    assert kept == ["2024-01-27", "2024-01-30"]
    assert loads.range_warning(2) is not None and loads.range_warning(91) is not None
    assert loads.range_warning(90) is None
