"""Damaged and unusual input: what is one JSON object, what is a time, and what happens to corrupt files."""

import os

import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions.columns import is_json_object, parse_ingestion_time, parse_json_object
from fxlake.plans import training
from fxlake.sources.tables import stored_scan, tolerant_scan

ONE_OBJECT = ['{"base":"USD"}', ' {"base":"USD","rates":[]}\n', "{}"]
OTHER_TEXT = ['{"base":"USD"} x', "{}{}", "{},{}", "{}]", "{}}", "{'base':'USD'}", "[{}]", "1", "", "{", None]


def test_exactly_one_json_object(spark):
    df = spark.createDataFrame([(t,) for t in ONE_OBJECT + OTHER_TEXT], "t string")
    found = df.select("t", is_json_object(parse_json_object("t", schemas.ENVELOPE_TEXT)).alias("ok")).collect()
    assert [r.t for r in found if r.ok] == ONE_OBJECT


@pytest.mark.parametrize("zone", ["UTC", "Asia/Jakarta", "America/New_York"])
def test_only_full_times_are_read_and_in_any_zone(spark, zone):
    texts = ["2025-01-02T03:04:05.678901+00:00", "2025-01-02T10:04:05+07:00", "2025-01-02 03:04:05", "12:30", "2025", "2025-01-02", "no time", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        seconds = [r.s for r in df.select(F.unix_seconds(parse_ingestion_time("t")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == [1735787045] * 3 + [None] * 5


def test_corrupt_files_fail_or_are_named(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    spark.range(10).write.parquet(path)
    with open(os.path.join(path, "part-damaged.parquet"), "wb") as f:
        f.write(b"deliberately damaged for this test")
    schema = spark.range(0).schema
    with pytest.warns(UserWarning, match="part-damaged"):
        assert tolerant_scan(spark, path, schema).count() == 10
    with pytest.raises(Exception, match="part-damaged|Parquet|parquet"):
        stored_scan(spark, path, schema).collect()
    assert stored_scan(spark, os.path.join(scratch_dir, "none"), schema).count() == 0


def test_no_history_gives_no_predictions(spark, scratch_dir):
    assert training.actual_vs_predicted(spark, scratch_dir).count() == 0


def test_a_file_with_damaged_pages_is_named(spark, scratch_dir):
    """The footer stays whole; bytes of the data pages are overwritten for the test."""
    rows = spark.range(20_000).selectExpr("'USD' as base", "'EUR' as currency", "id / 7 as rate", "'2025-01-01' as event_date", "current_timestamp() as ingestion_time")
    folder = f"{scratch_dir}/table"
    rows.repartition(2).write.parquet(folder)
    damaged = sorted(n for n in os.listdir(folder) if n.startswith("part-"))[0]
    with open(os.path.join(folder, damaged), "r+b") as f:
        f.seek(200)
        f.write(b"\xff" * 40_000)
    os.remove(os.path.join(folder, f".{damaged}.crc"))
    for _ in range(2):  # known from the first time, and still told
        with pytest.warns(UserWarning, match=damaged):
            readable = tolerant_scan(spark, folder, schemas.HISTORY)
        assert len(readable.collect()) == 10_000
