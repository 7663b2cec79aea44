"""Rates compared with earlier days, between providers and with range answers."""

import datetime as dt
import random

import pytest

from fxlake import schemas
from fxlake.operators import comparison
from fxlake.plans import comparison as plans
from tests.sql_check import duck

T = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exchange_timing_matches_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = {row[:3]: row[3:] for row in duck(tables).execute(plans.EXCHANGE_TIMING_SQL).fetchall()}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in plans.exchange_timing(spark, tables).collect()}
    assert got.keys() == want.keys() and got
    for key, values in got.items():
        for value, other in zip(values, want[key], strict=True):
            assert value is other is None or value == pytest.approx(float(other), rel=1e-12), key


def test_provider_gap_matches_brute_force(spark):
    # made-up quotes over several days, with equal times and repeated rows
    draw = random.Random(5)
    rows = [
        (draw.choice(["frankfurter", "twelvedata"]), "USD", draw.choice(["EUR", "IDR"]), draw.choice([1.0, 1.5, 2.0]), T + dt.timedelta(hours=6 * draw.randrange(40)))
        for _ in range(120)
    ]
    rows += [("twelvedata", "USD", "JPY", 150.0, T), ("twelvedata", None, "EUR", 1.0, T), ("twelvedata", "USD", "EUR", float("nan"), T)]
    got = {r.currency: r for r in comparison.provider_gap(spark.createDataFrame(rows, "source string, base string, currency string, rate double, ingestion_time timestamp")).collect()}
    assert set(got) == {"EUR", "IDR", "JPY"}
    used = {r for r in rows if r[1] and r[3] == r[3]}
    for currency, row in got.items():
        live = [r for r in used if r[0] == "twelvedata" and r[2] == currency]
        gaps, ages = [], []
        for quote in live:
            known = [(r[4], r[3]) for r in used if r[0] == "frankfurter" and r[2] == currency and r[4] <= quote[4]]
            if known:
                time, rate = max(known)
                gaps.append(abs(quote[3] / rate - 1))
                ages.append((quote[4] - time).total_seconds() / 3600)
        assert (row.live_quotes, row.matched) == (len(live), len(gaps))
        if gaps:
            assert (row.mean_abs_gap, row.max_abs_gap, row.mean_age_hours) == pytest.approx((sum(gaps) / len(gaps), max(gaps), sum(ages) / len(ages)))
        else:
            assert (row.mean_abs_gap, row.max_abs_gap, row.mean_age_hours) == (None, None, None)


def test_history_differences(spark):
    # made-up rates: one day is stored rightly, one with faults, one not at all
    official = [("a", T, "EUR", 0.8, "2025-01-02"), ("b", T, "EUR", 0.9, "2025-01-02"), ("b", T, "EUR", 0.7, "2025-01-03"), ("b", T, "EUR", 0.6, "2025-01-06")]
    official = spark.createDataFrame([(i, t, "USD", c, r, d, T) for i, t, c, r, d in official], "request_id string, fetched_at timestamp, base string, currency string, rate double, event_date string, ingestion_time timestamp")
    stored = [(0.9, "2025-01-02"), (0.9, "2025-01-02"), (0.7, "2025-01-03"), (None, "2025-01-03"), (float("nan"), "2025-01-03"), (1.7, "2025-01-03"), (1.0, "2025-01-07")]
    history = spark.createDataFrame([("USD", "EUR", r, d, T) for r, d in stored], schemas.HISTORY)
    got = {r.event_date: r for r in comparison.history_differences(history, official).collect()}
    assert {d: (r.official_rate, r.stored_rows, r.differing_rows, r.status) for d, r in got.items()} == {
        "2025-01-02": (0.9, 2, 0, "matches"),
        "2025-01-03": (0.7, 4, 3, "differs"),
        "2025-01-06": (0.6, 0, 0, "missing"),
    }
    assert (got["2025-01-02"].max_diff, got["2025-01-06"].max_diff) == (0.0, None)
    assert got["2025-01-03"].max_diff == pytest.approx(1.0)


def test_backfill_list_holds_the_days_to_load(spark, small_tables, scratch_dir):
    plans.write_backfill_days(spark, small_tables, f"{scratch_dir}/days")
    found = plans.history_differences(spark, small_tables)
    assert spark.read.parquet(f"{scratch_dir}/days").count() == found.where("status != 'matches'").count() > 0


def test_provider_gap_on_tables(spark, small_tables):
    rows = plans.provider_rate_gap(spark, small_tables).collect()
    assert rows and all(r.matched <= r.live_quotes for r in rows)
