"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number as text, or a decimal written inside a JSON string.
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar day written as yyyy-MM-dd.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A full ISO-8601 date and time, with or without an offset, and the offset itself.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
OFFSET_TEXT = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Whole-number JSON types as reported by schema_of_variant.
_INTEGER_VARIANTS = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ingestion_time(text) -> Column:
    """ISO-8601 date and time (optional fraction, offset or Z) to a UTC instant.

    Text without an offset is UTC, whatever the session zone. Anything else, a
    time or a year alone included, gives null.
    """
    text = col_(text)
    has_offset = F.substring(text, 11, 40).rlike(OFFSET_TEXT)
    return F.when(text.rlike(TIME_TEXT), F.try_to_timestamp(F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))))


def utc_wall_clock(ts) -> Column:
    """Shift an instant so that formatting it in the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(col_(ts), F.current_timezone())


def iso_utc_text(ts) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``, whatever the session zone."""
    return F.concat(
        F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00")
    )


def poll_name(ts) -> Column:
    """A poll's name from its time, to the microsecond: ``yyyyMMdd_HHmmss_ffffff`` (UTC)."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss_SSSSSS")


def load_name(ts) -> Column:
    """A refresh load's name from its time, to the second: ``yyyyMMdd_HHmmss`` (UTC)."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss")


def noon_utc(day) -> Column:
    """A ``yyyy-MM-dd`` day placed at 12:00:00 UTC; anything else gives null."""
    day = col_(day)
    valid = day.rlike(DAY_TEXT) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.to_timestamp(F.concat(day, F.lit("T12:00:00Z"))))


def rate_from_text(text) -> Column:
    """A rate given as JSON number text or decimal text; anything else is null."""
    text = col_(text)
    return F.when(text.rlike(NUMERIC_TEXT), text.cast("double"))


def variant_text(v) -> Column:
    """A VARIANT scalar as text: numbers in their decimal form, strings as decoded."""
    return F.try_variant_get(col_(v), "$", "string")


def variant_is_number(v) -> Column:
    """True when a VARIANT holds a JSON number or decimal text, false otherwise (never null)."""
    return F.coalesce(variant_text(v).rlike(NUMERIC_TEXT), F.lit(False))


def variant_number(v) -> Column:
    """A VARIANT holding a JSON number or decimal text as a double; anything else is null."""
    return rate_from_text(variant_text(v))


def variant_string(v) -> Column:
    """A VARIANT that holds a JSON string, decoded; other JSON types give null."""
    v = col_(v)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_integer(v) -> Column:
    """A VARIANT that holds a JSON integer as INT; other JSON types give null."""
    v = col_(v)
    return F.when(F.schema_of_variant(v).rlike(_INTEGER_VARIANTS), F.try_variant_get(v, "$", "int"))


def is_json_object(parsed) -> Column:
    """True when ``parse_json_object`` found the text to be exactly one JSON object."""
    return col_(parsed).isNotNull()


def parse_json_object(text, schema: str) -> Column:
    """The fields of a text that is exactly one JSON object; any other text gives null.

    A field of another type than the schema's is null. An object that names a field
    twice counts as broken, as its value is not certain. A JSON parser stops after
    the first value, so the text is also read inside an array and inside an
    object: whatever follows the value breaks one of the two.
    """
    text = col_(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = in_object.isNotNull() & F.schema_of_variant(in_array).startswith("ARRAY<OBJECT")
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.when(whole, parsed)
