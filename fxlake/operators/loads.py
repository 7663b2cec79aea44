"""Batch loads into history: date-range backfills and one-shot refreshes.

A backfill answer holds ``rates`` by day, then by currency; every day becomes
history rows placed at 12:00 UTC. A refresh is one multi-quote answer whose
rows share the run's time. Both are validated whole: one bad rate rejects the
whole answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.columns import (
    is_json_object,
    load_name,
    noon_utc,
    parse_json_object,
    variant_is_number,
    variant_number,
    variant_text,
)
from fxlake.operators.responses import MULTI_QUOTE
from fxlake.schemas import HISTORY_COLUMNS, MULTI_QUOTE_BODY, RANGE_BODY

# The refresh asks for these quotes of this base.
REFRESH_BASE = "USD"
REFRESH_TARGETS = ("EUR", "JPY", "IDR")

# A backfill range outside these lengths, in days, is reported but still loaded.
MIN_RANGE_DAYS = 3
MAX_RANGE_DAYS = 90

# Days a backfill reaches back from its as-of day by default.
DAYS_BACK = 90


def _range_rows(ranges: DataFrame, keep=()) -> DataFrame:
    """Daily rows of every counting answer, carrying ``keep`` columns of its request.

    Request columns ride along through the explode, so no row is joined back
    to its request: one very large answer stays a map-side explode instead of
    one hot join key.
    """
    parsed = ranges.withColumn("b", parse_json_object(F.col("body"), RANGE_BODY))
    rates = F.col("b.rates")
    all_numbers = F.forall(
        F.map_values(F.coalesce(rates, F.create_map().cast("map<string,map<string,variant>>"))),
        lambda day: day.isNotNull() & F.forall(F.map_values(day), lambda v: variant_is_number(v)),
    )
    counting = parsed.where((F.col("status") == 200) & is_json_object(F.col("b")) & all_numbers)
    days = counting.select(
        "request_id",
        *keep,
        F.coalesce(variant_text(F.col("b.base")), F.col("base")).alias("base"),
        F.explode(rates).alias("event_date", "quotes"),
    )
    rows = days.select("request_id", *keep, "base", "event_date", F.explode("quotes").alias("currency", "v"))
    return rows.select(
        "request_id",
        *keep,
        "base",
        "currency",
        variant_number(F.col("v")).alias("rate"),
        "event_date",
        noon_utc(F.col("event_date")).alias("ingestion_time"),
    )


def range_response_rows(ranges: DataFrame, keep=()) -> DataFrame:
    """Daily history rows of every readable date-range answer, tagged with its request.

    An answer counts when its status is 200, its body is one JSON object and
    every rate in it is a number or decimal text. Days and codes outside the
    request are kept here; ``backfill_rows`` applies the request's limits.
    ``keep`` names columns of the request carried along.
    """
    return _range_rows(ranges, keep)


def backfill_rows(ranges: DataFrame, keep=()) -> DataFrame:
    """Rows each backfill run loads: its base, its targets and its date range (inclusive)."""
    requests = ranges.select(
        "request_id",
        "body",
        "status",
        *keep,
        F.col("base"),
        F.col("base").alias("_asked_base"),
        F.split(F.col("targets"), ",").alias("_targets"),
        F.try_to_date(F.col("start_date"), "yyyy-MM-dd").alias("_start"),
        F.try_to_date(F.col("end_date"), "yyyy-MM-dd").alias("_end"),
    )
    rows = _range_rows(requests, keep=[*keep, "_asked_base", "_targets", "_start", "_end"])
    day = F.try_to_date(F.col("event_date"), "yyyy-MM-dd")
    kept = rows.where(
        (F.col("base") == F.col("_asked_base"))
        & F.array_contains(F.col("_targets"), F.col("currency"))
        & day.between(F.col("_start"), F.col("_end"))
    )
    return kept.select("request_id", *keep, *HISTORY_COLUMNS)


def range_warning(days_back: int) -> str | None:
    """Why a backfill length is unusual, or None: below 3 days leaves too few rows
    for two lags, above 90 days is a long request."""
    if days_back < MIN_RANGE_DAYS:
        return f"{days_back} days back is short; lag features need at least {MIN_RANGE_DAYS}"
    if days_back > MAX_RANGE_DAYS:
        return f"{days_back} days back is more than {MAX_RANGE_DAYS}; the load will be large"
    return None


def backfill_window(rows: DataFrame, as_of=None, days_back: int = DAYS_BACK) -> DataFrame:
    """Daily rows from ``as_of`` minus ``days_back`` days to ``as_of``, both included.

    ``as_of`` is a date or ``yyyy-MM-dd`` text; by default today's UTC date.
    Unusual lengths are reported and the rows kept.
    """
    warning = range_warning(days_back)
    if warning:
        print(f"[backfill] warning: {warning}")
    today_utc = F.to_date(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()))
    end = today_utc if as_of is None else F.to_date(F.lit(str(as_of)))
    day = F.try_to_date(F.col("event_date"), "yyyy-MM-dd")
    return rows.where(day.between(F.date_sub(end, days_back), end))


def backfill_summary(ranges: DataFrame) -> DataFrame:
    """Per run: rows and distinct days loaded, the range length and its warning flag."""
    counts = backfill_rows(ranges).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("event_date").alias("_days")
    )
    range_days = F.datediff(F.try_to_date("end_date", "yyyy-MM-dd"), F.try_to_date("start_date", "yyyy-MM-dd"))
    joined = ranges.select("request_id", "base", "start_date", "end_date").join(counts, "request_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return joined.select(
        "request_id",
        "base",
        rows.alias("rows"),
        F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("days"),
        range_days.cast("int").alias("range_days"),
        ((range_days < MIN_RANGE_DAYS) | (range_days > MAX_RANGE_DAYS)).alias("range_warning"),
        (rows > 0).alias("loaded"),
    )


def last_loaded_run(ranges: DataFrame) -> DataFrame:
    """The backfill after every run: the rows of the last run (by ``fetched_at``,
    then request) that loaded anything. Runs without rows change nothing.

    The winning run is an aggregate over the loaded rows, used as a scalar
    subquery; no rows are joined or collected.
    """
    loaded = backfill_rows(ranges, keep=["fetched_at"])
    last = loaded.select(F.max_by("request_id", F.struct("fetched_at", "request_id"))).scalar()
    return backfill_rows(ranges).where(F.col("request_id") == last).select(*HISTORY_COLUMNS)


def refresh_runs(
    responses: DataFrame, base: str = REFRESH_BASE, targets: Sequence[str] = REFRESH_TARGETS
) -> DataFrame:
    """Every multi-quote answer for ``base`` as a refresh run with its rows.

    Adds ``load_id`` (the run time to the second, UTC), ``run_time`` and
    ``yields`` (whether the run produces rows); a run produces no rows unless
    its status is 200, its body is one JSON object and every rate is a number.
    Rows are one per target currency in the answer.
    """
    runs = responses.where((F.col("provider") == F.lit(MULTI_QUOTE)) & (F.col("base") == F.lit(base)))
    parsed = runs.withColumn("m", parse_json_object(F.col("body"), MULTI_QUOTE_BODY))
    rates = F.coalesce(F.col("m.rates"), F.create_map().cast("map<string,variant>"))
    valid = (
        (F.col("status") == 200)
        & is_json_object(F.col("m"))
        & F.forall(F.map_values(rates), lambda v: variant_is_number(v))
    )
    wanted = F.map_filter(rates, lambda k, _: k.isin(list(targets)))
    run_rows = F.when(valid, F.map_entries(wanted)).otherwise(F.array().cast("array<struct<key:string,value:variant>>"))
    tagged = parsed.select(
        load_name(F.col("fetched_at")).alias("load_id"),
        F.col("fetched_at").alias("run_time"),
        F.struct("fetched_at", "poll_id", "status", "body").alias("run_key"),
        F.coalesce(variant_text(F.col("m.base")), F.lit(base)).alias("run_base"),
        variant_text(F.col("m.date")).alias("run_date"),
        run_rows.alias("entries"),
    )
    return tagged.withColumn("yields", F.size("entries") > 0)


def _run_rows(runs: DataFrame) -> DataFrame:
    exploded = runs.select("load_id", "run_base", "run_date", "run_time", F.explode("entries").alias("e"))
    return exploded.select(
        "load_id",
        F.col("run_base").alias("base"),
        F.col("e.key").alias("currency"),
        variant_number(F.col("e.value")).alias("rate"),
        F.col("run_date").alias("event_date"),
        F.col("run_time").alias("ingestion_time"),
    )


def refresh_rows(responses: DataFrame, **options) -> DataFrame:
    """History rows kept after every refresh: per load name, those of the latest run
    that yields rows. A run without rows is skipped and replaces nothing."""
    runs = refresh_runs(responses, **options).where("yields")
    winners = runs.groupBy("load_id").agg(
        F.max_by(F.struct("run_base", "run_date", "run_time", "entries"), "run_key").alias("w")
    )
    return _run_rows(winners.select("load_id", "w.*"))


def refresh_snapshot(responses: DataFrame, **options) -> DataFrame:
    """The snapshot after every refresh: the rows of the latest run that yields rows."""
    last = refresh_runs(responses, **options).where(F.col("yields")).select(F.max("run_key")).scalar()
    # Copies are removed among the winning run's answers only.
    winner = responses.where(F.struct("fetched_at", "poll_id", "status", "body") == last).distinct()
    rows = _run_rows(refresh_runs(winner, **options))
    return rows.select(*HISTORY_COLUMNS, F.col("ingestion_time").alias("batch_id"))
