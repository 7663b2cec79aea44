"""Envelope stream: landed JSON files -> history (append) and latest snapshot.

Two independent streaming queries read the landing folder, each with its own
checkpoint, as the collector's files arrive:

* the history query appends one row per quoted currency to a Parquet file
  sink, whose commit log makes readers see only committed files;
* the snapshot query replaces the latest-rates table with every non-empty
  micro-batch and logs each file's row count under its batch number.

Files are read whole (one file is one envelope) and parsed with the declared
envelope schema by the same transform the batch path uses, so a batch run over
the same files gives the same rows.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fxlake import schemas
from fxlake.operators.envelopes import envelope_rows, file_row_counts, newest_rows, numbered_counts
from fxlake.schemas import HISTORY_COLUMNS
from fxlake.sources.store import PARTITION, STORED_HISTORY, with_quote_day
from fxlake.sources.tables import NO_AGE_LIMIT, stored_scan
from fxlake.streaming.versions import VersionLog

log = logging.getLogger(__name__)

# The collector's cadence: one landed file per micro-batch, a trigger every 10 seconds.
MAX_FILES_PER_TRIGGER = 1
TRIGGER_INTERVAL = "10 seconds"
# Envelope files of one day that one task writes into history.
FILES_PER_TASK = 20_000
# Spark lists the files of a micro-batch in a job of its own, by default with a task for each file.
LISTING_TASKS = 64
_LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_WHOLE_FILES = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class StreamStore:
    """Where the envelope stream writes, under one root folder."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history/stream"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"

    @property
    def file_counts(self) -> VersionLog:
        return VersionLog(f"{self.root}/file_counts", FILE_COUNTS, "file")

    @property
    def latest_source(self) -> VersionLog:
        """The file that the snapshot comes from."""
        return VersionLog(f"{self.root}/latest_source", FILE_COUNTS, "rows")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


# Every file seen, with its number of history rows.
FILE_COUNTS = StructType(
    [
        StructField("file", StringType()),
        StructField("file_name", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("rows", LongType()),
    ]
)


def envelope_file_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream of landed files, also in subfolders, one row per file: ``file`` (its folder
    and name), ``file_name``, ``modified_at``, ``content``.

    The file source admits files in modification-time order and remembers
    which it has seen in the query's checkpoint. Files are read as bytes, which opens
    small files much faster than the text reader does.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(_WHOLE_FILES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", NO_AGE_LIMIT)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select(
            F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0).alias("file"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("content").cast("string").alias("content"),
        )
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """List the files of large micro-batches in few tasks, for as long as the streams run."""
    earlier = spark.conf.get(_LISTING_CONF)
    spark.conf.set(_LISTING_CONF, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.set(_LISTING_CONF, earlier)


def start_history_ingest(
    files: DataFrame,
    store: StreamStore,
    available_now: bool = False,
    interval: str = TRIGGER_INTERVAL,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append every flattened envelope row, with the file it comes from, to the history sink by quote day."""
    rows = with_quote_day(envelope_rows(files, keep=("file",))).select("file", *HISTORY_COLUMNS, PARTITION)
    # A micro-batch writes one file per day it touches, instead of one per task and day. All
    # of a large micro-batch may be of one day, which is then split over several tasks.
    parts = -(-max_files_per_trigger // FILES_PER_TASK)
    dealt = rows.repartition(PARTITION, F.pmod(F.xxhash64("file"), F.lit(parts)))
    writer = (
        dealt.writeStream.format("parquet")
        .partitionBy(PARTITION)
        .option("path", store.history)
        .option("checkpointLocation", store.checkpoint("history"))
        .outputMode("append")
        .queryName("envelope_history")
    )
    return _trigger(writer, available_now, interval).start()


def snapshot_writer(store: StreamStore):
    """The ``foreachBatch`` handler of the snapshot query.

    Of all files seen that yield rows, the last by arrival (``modified_at``, then name)
    gives the snapshot: its rows at its newest time, with ``batch_id`` a copy of that time.
    A micro-batch without such a file leaves the snapshot alone. Every file's row
    count is logged. Repeating a micro-batch writes the same again.
    """
    counts, source = store.file_counts, store.latest_source
    arrival = F.struct("modified_at", "file_name", "file")

    def write_batch(files: DataFrame, micro_batch: int) -> None:
        spark = files.sparkSession
        counts.write(file_row_counts(files, FILE_COUNTS.fieldNames()[:-1]), micro_batch)
        seen = counts.batch(spark, micro_batch)
        total = seen.agg(F.count("*").alias("files"), F.sum("rows").alias("rows")).first()
        log.info("micro-batch %d: %d files, %d rows", micro_batch, total["files"], total["rows"] or 0)
        # The file behind the snapshot is one row, under the constant key 0.
        last = seen.where("rows > 0").withColumn("rows", F.lit(0).cast("long"))
        newest = source.read(spark).unionByName(last).agg(F.max(arrival).alias("file")).select("file.*", F.lit(0).cast("long").alias("rows"))
        chosen = newest.first()
        source.write(newest.where(F.col("file").isNotNull()), micro_batch)
        if not chosen["file"]:
            return
        # Kept, as each use would read all files of the micro-batch again.
        rows = envelope_rows(files.where(F.col("file") == F.lit(chosen["file"])), keep=()).persist()
        try:
            if rows.count():
                snapshot = newest_rows(rows).select(*HISTORY_COLUMNS, F.col("ingestion_time").alias("batch_id"))
                snapshot.write.mode("overwrite").parquet(store.latest)
        finally:
            rows.unpersist()

    return write_batch


def start_latest_snapshot(
    files: DataFrame, store: StreamStore, available_now: bool = False, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    writer = (
        files.writeStream.foreachBatch(snapshot_writer(store))
        .option("checkpointLocation", store.checkpoint("latest"))
        .queryName("envelope_latest")
    )
    return _trigger(writer, available_now, interval).start()


def start_envelope_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    available_now: bool = False,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    interval: str = TRIGGER_INTERVAL,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both envelope queries from one entry point and return their handles.

    With ``available_now`` both process everything landed so far, at the
    configured files per batch, and stop; otherwise they run on the trigger
    interval until stopped.
    """
    store = StreamStore(store_root)
    history = start_history_ingest(
        envelope_file_stream(spark, landing_dir, max_files_per_trigger), store, available_now, interval, max_files_per_trigger
    )
    latest = start_latest_snapshot(
        envelope_file_stream(spark, landing_dir, max_files_per_trigger), store, available_now, interval
    )
    return history, latest


def run_envelope_ingest(spark: SparkSession, landing_dir: str, store_root: str, **options) -> StreamStore:
    """Process everything landed so far through both queries and wait for them."""
    with few_listing_tasks(spark):
        for query in start_envelope_ingest(spark, landing_dir, store_root, available_now=True, **options):
            query.awaitTermination()
    return StreamStore(store_root)


def read_stream_history(spark: SparkSession, store: StreamStore, with_file: bool = False) -> DataFrame:
    """Committed rows of the history sink (the sink's log hides partial files), on demand with the file each comes from."""
    schema = StructType([StructField("file", StringType()), *STORED_HISTORY.fields])
    return stored_scan(spark, store.history, schema).select(*["file"] * with_file, *HISTORY_COLUMNS)


def read_latest(spark: SparkSession, store: StreamStore) -> DataFrame:
    return stored_scan(spark, store.latest, schemas.LATEST)


def read_batch_counts(spark: SparkSession, store: StreamStore) -> DataFrame:
    """Row counts of the files that gave rows, under the number of their micro-batch with one file in each."""
    return numbered_counts(store.file_counts.read(spark))
