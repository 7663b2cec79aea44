"""Bounds on what is broadcast, sent to Python workers at once and kept by them."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_ROWS = 200_000
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def broadcast_if_small(df: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """Mark a table for broadcast if it has at most so many (short) rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def bound_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Send at most so many rows to a Python worker at once in this session: whole texts are long rows."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= rows:
        spark.conf.set(_BATCH_SETTING, rows)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on, and later stages need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
