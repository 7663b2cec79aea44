"""Rate alerts equal those of a walk through all files, in one run or several."""

import math
import os

import pytest

from fxlake import schemas
from fxlake.streaming import alerts
from tests.brute import envelope_rows, table, utc
from tests.sql_check import rows_of, spark_rows


def walked(tables, threshold=0.01):
    rows, columns = table(tables, "quote_files")
    landed = {r[columns.index("file_name")]: utc(r[columns.index("modified_at")]) for r in rows}
    newest, reference, found = {}, {}, []
    for name, base, currency, rate, _, at in sorted(envelope_rows(tables), key=lambda r: (landed[r[0]], r[0])):
        if base is None or at is None or rate is None or not (0 < rate < math.inf):
            continue
        pair = base, currency
        if pair in newest and at <= newest[pair]:
            continue
        newest[pair] = at
        if pair in reference:
            change = rate / reference[pair][1] - 1
            if abs(change) < threshold:
                continue
            found.append((name, base, currency, at, rate, *reference[pair], change))
        reference[pair] = at, rate
    return found


def test_references_outlive_a_stop(spark, small_tables, scratch_dir):
    files = spark.read.parquet(f"{small_tables}/quote_files.parquet").orderBy("modified_at", "file_name").toPandas()
    folder = f"{scratch_dir}/landed"
    cuts = [0, len(files) // 3, len(files) // 2, len(files)]
    for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        part = spark.createDataFrame(files[start:end], schemas.QUOTE_FILES)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
        stream = spark.readStream.schema(schemas.QUOTE_FILES).parquet(folder)
        alerts.start_rate_alerts(stream, f"{scratch_dir}/store", available_now=True).awaitTermination()
    assert spark_rows(alerts.read_rate_alerts(spark, f"{scratch_dir}/store")) == rows_of(walked(small_tables))
