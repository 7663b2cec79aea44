"""Raise an alert each time a pair's rate has moved by some share since its last alert.

Every pair keeps its reference, the quote of its last alert, and the time of its newest quote
in the query's state. Quotes are taken in their files' order of arrival; repeated and outdated
ones, whose time is not after all earlier ones of the pair, never count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from fxlake.operators.envelopes import envelope_rows
from fxlake.sources.tables import stored_scan

THRESHOLD = 0.01
ALERTS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("base", StringType()),
        StructField("currency", StringType()),
        StructField("ingestion_time", TimestampType()),
        StructField("rate", DoubleType()),
        StructField("reference_time", TimestampType()),
        StructField("reference_rate", DoubleType()),
        StructField("change", DoubleType()),
    ]
)
# Times are numbers of microseconds on the way through Python.
_MOVES = "file_name string, base string, currency string, at bigint, rate double, reference_at bigint, reference_rate double, change double"
_STATE = "newest bigint, reference_at bigint, reference_rate double"


def _moves(threshold: float):
    """The function that follows one pair through a micro-batch."""

    def follow(pair: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        quotes = pd.concat(list(parts)).sort_values(["modified", "file_name"])
        newest, then, reference = state.get if state.exists else (None, None, None)
        alerts = []
        for name, at, rate in zip(quotes["file_name"], quotes["at"].tolist(), quotes["rate"].tolist(), strict=True):
            if newest is not None and at <= newest:
                continue
            newest = at
            if reference is not None:
                change = rate / reference - 1
                if abs(change) < threshold:
                    continue
                alerts.append((name, *pair, at, rate, then, reference, change))
            then, reference = at, rate
        state.update((newest, then, reference))
        yield pd.DataFrame(alerts, columns=[c.split()[0] for c in _MOVES.split(", ")])

    return follow


def start_rate_alerts(
    files: DataFrame, store_root: str, threshold: float = THRESHOLD, available_now: bool = False, interval: str = "10 seconds"
) -> StreamingQuery:
    """Follow a stream of envelope files (file_name, modified_at, content) and append alerts to a table of their own.

    Micro-batches must come in order of arrival, as a file stream's do; within one, files are put in order.
    """
    rate = F.col("rate")
    rows = envelope_rows(files, keep=("file_name", "modified_at"))
    sound = rows.where("base is not null and ingestion_time is not null").where((rate > 0) & ~F.isnan(rate) & (rate < float("inf")))
    quotes = sound.select("base", "currency", "file_name", F.unix_micros("modified_at").alias("modified"), F.unix_micros("ingestion_time").alias("at"), "rate")
    moves = quotes.groupBy("base", "currency").applyInPandasWithState(_moves(threshold), _MOVES, _STATE, "append", GroupStateTimeout.NoTimeout)
    alerts = moves.withColumns({"ingestion_time": F.timestamp_micros("at"), "reference_time": F.timestamp_micros("reference_at")})
    writer = (
        alerts.select(*ALERTS.fieldNames())
        .writeStream.format("parquet")
        .option("path", f"{store_root}/alerts")
        .option("checkpointLocation", f"{store_root}/checkpoints/alerts")
        .outputMode("append")
        .queryName("rate_alerts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_rate_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    return stored_scan(spark, f"{store_root}/alerts", ALERTS)
