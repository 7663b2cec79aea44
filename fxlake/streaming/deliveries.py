"""Keep deliveries that arrived after their poll was decided, in a table of their own.

Decisions follow from the times of delivery alone, so any order of arrival and any restart
give the same rows (see ``versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from fxlake.operators.deliveries import late_deliveries, late_rows
from fxlake.schemas import RESPONSE_DELIVERIES
from fxlake.streaming.versions import VersionLog, start_revisions

LATE = StructType(
    [
        StructField("poll_id", StringType()),
        StructField("decision_step", TimestampType()),
        StructField("late", ArrayType(RESPONSE_DELIVERIES)),
    ]
)


def late_log(store_root: str) -> VersionLog:
    return VersionLog(f"{store_root}/late_deliveries", LATE, "poll_id")


def start_late_deliveries(deliveries: DataFrame, store_root: str, available_now: bool = False, **options) -> StreamingQuery:
    """Follow a stream of deliveries until stopped, or with ``available_now`` until all are read."""
    log = late_log(store_root)

    def handle(polls: DataFrame, micro_batch: int) -> None:
        log.write(late_deliveries(polls), micro_batch)

    rows = deliveries.select(*RESPONSE_DELIVERIES.fieldNames())
    checkpoint = f"{store_root}/checkpoints/late_deliveries"
    return start_revisions(rows, "poll_id", handle, checkpoint, "late_deliveries", available_now, **options)


def read_late_deliveries(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per delivery that came after its poll's decision step."""
    return late_rows(late_log(store_root).read(spark))
