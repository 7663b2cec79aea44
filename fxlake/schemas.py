"""Declared schemas.

Every reader passes one of these explicitly, so no job infers a schema from
data and all writers agree on one layout.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One history row: a quote of `currency` per one unit of `base`.
HISTORY = _struct(
    ("base", StringType()),
    ("currency", StringType()),
    ("rate", DoubleType()),
    ("event_date", StringType()),
    ("ingestion_time", TimestampType()),
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Latest-rates snapshot: history columns plus a copy of the batch's time.
LATEST = StructType(HISTORY.fields + [StructField("batch_id", TimestampType(), True)])

# Held-out predictions published by the training job.
PREDICTIONS = _struct(
    ("currency", StringType()),
    ("ingestion_time", TimestampType()),
    ("rate", DoubleType()),
    ("prediction", DoubleType()),
)

# One envelope per poll, as landed for the stream.
ENVELOPE = _struct(
    ("source", StringType()),
    ("base", StringType()),
    ("date", StringType()),
    ("rates", MapType(StringType(), DoubleType())),
    ("ingestion_timestamp", StringType()),
)

# Envelope text as parsed: rates keep their JSON text so quoted numbers survive
# and a non-numeric value turns into a null rate instead of a lost record.
ENVELOPE_TEXT = (
    "source STRING, base STRING, date STRING, rates MAP<STRING, STRING>, "
    "ingestion_timestamp STRING, _corrupt_record STRING"
)

# Provider bodies, parsed with VARIANT values so JSON types stay visible
# (a quoted number, a bare number and a null are told apart).
MULTI_QUOTE_BODY = "base VARIANT, date VARIANT, rates MAP<STRING, VARIANT>, _corrupt_record STRING"
PAIR_BODY = "rate VARIANT, code VARIANT, message VARIANT, _corrupt_record STRING"
RANGE_BODY = "base VARIANT, rates MAP<STRING, MAP<STRING, VARIANT>>, _corrupt_record STRING"

# Tables as landed by the collectors.
QUOTE_FILES = _struct(
    ("file_name", StringType()),
    ("modified_at", TimestampType()),
    ("content", StringType()),
)
LANDED_RESPONSES = _struct(
    ("poll_id", StringType()),
    ("provider", StringType()),
    ("base", StringType()),
    ("currency", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)
RANGE_RESPONSES = _struct(
    ("request_id", StringType()),
    ("base", StringType()),
    ("targets", StringType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)
# Answers as a response stream receives them, with the time of each delivery.
RESPONSE_DELIVERIES = StructType(
    [StructField("delivery_id", StringType()), *LANDED_RESPONSES.fields, StructField("delivered_at", TimestampType())]
)
CURRENCY_NAMES = _struct(("currency", StringType()), ("name", StringType()))

TABLES = {
    "quote_history": HISTORY,
    "quote_files": QUOTE_FILES,
    "landed_responses": LANDED_RESPONSES,
    "range_responses": RANGE_RESPONSES,
    "response_deliveries": RESPONSE_DELIVERIES,
    "currency_names": CURRENCY_NAMES,
}

# Envelope as written to a landing file, for the file stream source.
ENVELOPE_FILE = _struct(
    ("source", StringType()),
    ("base", StringType()),
    ("date", StringType()),
    ("rates", MapType(StringType(), StringType())),
    ("ingestion_timestamp", StringType()),
)

__all__ = [
    "CURRENCY_NAMES",
    "ENVELOPE",
    "ENVELOPE_FILE",
    "ENVELOPE_TEXT",
    "HISTORY",
    "HISTORY_COLUMNS",
    "LANDED_RESPONSES",
    "LATEST",
    "MULTI_QUOTE_BODY",
    "PAIR_BODY",
    "PREDICTIONS",
    "QUOTE_FILES",
    "RANGE_BODY",
    "RANGE_RESPONSES",
    "RESPONSE_DELIVERIES",
    "TABLES",
]
