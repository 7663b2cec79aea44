"""Monitoring views: SQL cross-checks on the landed tables plus small edge cases."""

import datetime as dt

import pytest

from fxlake import schemas
from fxlake.operators import views
from fxlake.plans import monitoring as m
from tests.sql_check import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (m.pair_slice, m.PAIR_SLICE_SQL),
        (m.trailing_range_rows, m.TRAILING_RANGE_ROWS_SQL),
        (m.newest_quote_time, m.NEWEST_QUOTE_TIME_SQL),
        (m.trend_series, m.TREND_SERIES_SQL),
        (m.currency_picker, m.CURRENCY_PICKER_SQL),
        (m.recent_rows, m.RECENT_ROWS_SQL),
        (m.series_titles, m.SERIES_TITLES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), tables, sql)


def test_seven_day_range_matches_sql(spark, mid_tables):
    assert_same(m.trailing_range_rows(spark, mid_tables, "7d"), mid_tables, m.TRAILING_7D_ROWS_SQL)


T = dt.datetime(2024, 1, 10, 12, 0, 0)


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_trailing_range_is_inclusive_and_anchored_on_all_currencies(spark):
    day = dt.timedelta(hours=24)
    rows = [
        ("USD", "EUR", 1.0, "d", T),
        ("USD", "EUR", 2.0, "d", T - day),
        ("USD", "EUR", 3.0, "d", T - day - dt.timedelta(microseconds=1)),
        ("USD", "IDR", 4.0, "d", T - 2 * day),
        ("USD", "IDR", 5.0, "d", None),
    ]
    df = _history(spark, rows)
    kept = sorted(r.rate for r in views.trailing_range(df, "24h").collect())
    assert kept == [1.0, 2.0]
    assert views.trailing_range(df, "bogus").count() == 5
    series = views.trend_series(df, "IDR", "24h").collect()
    assert series == []


def test_no_times_keeps_nothing_for_ranges(spark):
    df = _history(spark, [("USD", "EUR", 1.0, "d", None)])
    assert views.trailing_range(df, "7d").count() == 0
    assert views.trailing_range(df, "all").count() == 1


def test_missing_history_gives_no_rows(spark, scratch_dir):
    assert m.trailing_range_rows(spark, scratch_dir, "7d").count() == 0
    assert m.newest_quote_time(spark, scratch_dir).collect()[0]["rows"] == 0


def test_picker_order_and_fallback(spark):
    df = _history(spark, [("USD", c, 1.0, "d", T) for c in ["JPY", "IDR", "AUD", "EUR", "XXX", "JPY"]])
    names = spark.createDataFrame([("JPY", "Japanese Yen"), ("EUR", "Euro")], schemas.CURRENCY_NAMES)
    rows = views.currency_picker(df, names).orderBy("pos").collect()
    assert [r.currency for r in rows] == ["IDR", "AUD", "EUR", "JPY", "XXX"]
    assert [r.pos for r in rows] == [1, 2, 3, 4, 5]
    assert rows[2].label == "EUR — Euro"
    assert rows[4].name == "Unknown"


def test_quote_cards_labels_and_four_decimals(spark):
    latest = spark.createDataFrame(
        [("USD", "XXX", 1.5), (None, "EUR", -2.25), ("USD", "JPY", float("nan")), ("USD", "IDR", None)],
        "base string, currency string, rate double",
    )
    names = spark.createDataFrame([("EUR", "Euro")], schemas.CURRENCY_NAMES)
    rows = {r.currency: r for r in views.quote_cards(latest, names).collect()}
    assert rows["XXX"].label == "USD → XXX (XXX)"
    assert rows["XXX"].value_text == "1.5000"
    assert rows["EUR"].label is None
    assert rows["EUR"].value_text == "-2.2500"
    assert rows["JPY"].value_text is None
    assert rows["IDR"].value_text is None


def test_recent_rows_puts_null_times_last(spark):
    rows = [("USD", "EUR", float(i), "d", T + dt.timedelta(minutes=i)) for i in range(3)]
    rows.append(("USD", "EUR", 9.0, "d", None))
    got = views.recent_rows(_history(spark, rows), 3).orderBy("pos").collect()
    assert [r.rate for r in got] == [2.0, 1.0, 0.0]
    got = views.recent_rows(_history(spark, rows), 10).orderBy("pos").collect()
    assert got[-1].ingestion_time is None and len(got) == 4


def test_series_titles(spark):
    rows = [(None, "EUR", 1.0, "d", T), ("GBP", "EUR", 1.0, "d", T), ("USD", "IDR", 2.0, "d", T)]
    got = {r.currency: r for r in views.series_titles(_history(spark, rows), "7d").collect()}
    assert got["EUR"].first_base is None and got["EUR"].trend_title is None
    assert got["IDR"].trend_title == "USD → IDR (last 7 days)"
    assert got["IDR"].prediction_title == "Predicted vs actual - IDR (last 7 days)"


def test_actual_vs_predicted(spark):
    preds = spark.createDataFrame(
        [("IDR", T, 1.0, 1.5), ("IDR", T - dt.timedelta(days=2), 2.0, 2.5), ("EUR", T, 3.0, 3.5)],
        schemas.PREDICTIONS,
    )
    got = views.actual_vs_predicted(preds, "IDR", "24h").collect()
    assert [(r.variable, r.value) for r in got] == [("prediction", 1.5), ("rate", 1.0)]
    assert views.actual_vs_predicted(preds, "IDR").count() == 4
    assert views.actual_vs_predicted(preds, "XXX").count() == 0
