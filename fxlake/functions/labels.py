"""Display text for the monitoring views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators used in display labels.
ARROW = " → "  # pair label and trend title: BASE → CUR
EM_DASH = " — "  # picker label: CUR — name

# Picker fallback for a code missing from the names table.
UNKNOWN_NAME = "Unknown"

PREDICTION_TITLE_PREFIX = "Predicted vs actual - "


def picker_label(currency: Column, name: Column) -> Column:
    return F.concat(currency, F.lit(EM_DASH), name)


def card_label(base: Column, currency: Column, name: Column) -> Column:
    """``BASE → CUR (name)``; null when the base is unknown."""
    return F.concat(base, F.lit(ARROW), currency, F.lit(" ("), name, F.lit(")"))


def four_decimals(rate: Column) -> Column:
    """The rate with exactly four decimals and no grouping; null for null or NaN."""
    return F.when(rate.isNotNull() & ~F.isnan(rate), F.format_string("%.4f", rate))


def trend_title(first_base: Column, currency: Column, range_label: str) -> Column:
    return F.concat(first_base, F.lit(ARROW), currency, F.lit(f" ({range_label})"))


def prediction_title(currency: Column, range_label: str) -> Column:
    return F.concat(F.lit(PREDICTION_TITLE_PREFIX), currency, F.lit(f" ({range_label})"))
