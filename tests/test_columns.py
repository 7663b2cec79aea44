"""Column expressions give the same text and days whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from fxlake.functions import columns as c


@pytest.fixture(params=["UTC", "Asia/Jakarta", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_text_is_utc(spark, zone):
    row = (
        spark.range(1)
        .select(c.parse_ingestion_time(F.lit("2025-01-02T09:42:19.8157+07:00")).alias("t"))
        .select(
            c.iso_utc_text("t").alias("iso"),
            c.poll_name("t").alias("poll"),
            c.load_name("t").alias("load"),
            c.noon_utc(F.lit("2025-01-02")).alias("noon"),
            c.noon_utc(F.lit("2025-02-30")).alias("bad_day"),
            c.parse_ingestion_time(F.lit("not a time")).alias("bad_time"),
        )
        .select("*", F.unix_micros("noon").alias("noon_us"))
        .first()
    )
    assert row.iso == "2025-01-02T02:42:19.815700+00:00"
    assert row.poll == "20250102_024219_815700"
    assert row.load == "20250102_024219"
    assert row.noon_us == 1_735_819_200_000_000
    assert row.bad_day is None and row.bad_time is None


def test_rates_from_text(spark):
    values = ["1.5", "-2", ".5", "1e3", "n/a", "", "NaN", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.r for r in df.select(c.rate_from_text("v").alias("r")).collect()]
    assert got == [1.5, -2.0, 0.5, 1000.0, None, None, None, None]
