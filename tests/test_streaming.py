"""Envelope stream: sinks, snapshot, batch counts, restarts, and equality with the batch path."""

import os

import pytest
from fxlake.streaming import ingest as stream
from tests.sql_check import spark_rows

# Made-up envelopes for the test, one per file, in arrival order.
ENVELOPES = [
    '{"source":"frankfurter","base":"USD","date":"2024-01-02","rates":{"EUR":0.91,"IDR":15500},'
    '"ingestion_timestamp":"2024-01-02T10:00:00.123456+00:00"}\n',
    '{"source":"twelvedata","base":"USD","date":"2024-01-02T10:01:00+00:00","rates":{"JPY":null},'
    '"ingestion_timestamp":"2024-01-02T17:01:00+07:00"}',
    '{"source":"frankfurter","base":"USD","date":"2024-01-02","rates":{"GBP":"0.79"},"ingestion_timestamp":"not a time"}',
    '{"source":"frankfurter","base":"USD","date":"2024-01-01","rates":{"EUR":0.9},'
    '"ingestion_timestamp":"2024-01-01T09:00:00+00:00"}',
    '{"source":"frankfurter","base":"USD","date":"2024-01-02","rates":{},"ingestion_timestamp":"2024-01-02T10:04:00+00:00"}',
    '{"source":"frankfurter","base":"USD","rates":{"EUR":0.',
    "",
]
T0 = 1_704_000_000


def land(folder, contents, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(contents, start=start):
        path = os.path.join(folder, f"rates_{i:04d}.json")
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
        os.utime(path, (T0 + i, T0 + i))


def test_small_envelopes(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, ENVELOPES)
    store = stream.run_envelope_ingest(spark, landing, os.path.join(scratch_dir, "store"))
    history = stream.read_stream_history(spark, store).collect()
    assert len(history) == 5
    jpy = [r for r in history if r.currency == "JPY"][0]
    assert jpy.rate is None and jpy.ingestion_time.hour == 10
    assert [r for r in history if r.currency == "GBP"][0].ingestion_time is None
    latest = stream.read_latest(spark, store).collect()
    assert [(r.currency, r.rate) for r in latest] == [("EUR", 0.9)]
    counts = sorted((r.batch_id, r.rows) for r in stream.read_batch_counts(spark, store).collect())
    assert counts == [(0, 2), (1, 1), (2, 1), (3, 1)]


def test_restart_processes_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "store")
    land(landing, ENVELOPES[:2])
    stream.run_envelope_ingest(spark, landing, root)
    land(landing, ENVELOPES[2:4], start=2)
    store = stream.run_envelope_ingest(spark, landing, root)
    assert stream.read_stream_history(spark, store).count() == 5
    counts = sorted((r.batch_id, r.rows) for r in stream.read_batch_counts(spark, store).collect())
    assert counts == [(0, 2), (1, 1), (2, 1), (3, 1)]
    assert [r.currency for r in stream.read_latest(spark, store).collect()] == ["EUR"]


def _land_table(spark, tables, folder):
    os.makedirs(folder)
    rows = spark.read.parquet(f"{tables}/quote_files.parquet").orderBy("modified_at", "file_name").collect()
    last = None
    for r in rows:
        path = os.path.join(folder, r.file_name)
        with open(path, "w", encoding="utf-8") as out:
            out.write(r.content or "")
        ms = int(r.modified_at.timestamp() * 1000)
        ms = ms if last is None or ms > last else last + 1
        last = ms
        os.utime(path, ns=(ms * 1_000_000, ms * 1_000_000))


def test_one_file_per_trigger_matches_larger_batches(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, ENVELOPES * 2)
    one = stream.run_envelope_ingest(spark, landing, os.path.join(scratch_dir, "one"))
    many = stream.run_envelope_ingest(spark, landing, os.path.join(scratch_dir, "many"), max_files_per_trigger=5)
    for read in (stream.read_stream_history, stream.read_latest, stream.read_batch_counts):
        assert spark_rows(read(spark, one)) == spark_rows(read(spark, many))


def test_snapshot_reads_each_file_twice_at_most(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, ENVELOPES)
    files = stream.envelope_file_stream(spark, landing, max_files_per_trigger=100)
    query = stream.start_latest_snapshot(files, stream.StreamStore(os.path.join(scratch_dir, "store")), available_now=True)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) <= 2 * len(ENVELOPES)
