"""Provider answers that were delivered after their poll was decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.schemas import RESPONSE_DELIVERIES

HOUR_SECONDS = 3600


def utc_hour(ts: Column) -> Column:
    """The UTC clock hour of an instant, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR_SECONDS) * HOUR_SECONDS)


def gathered(deliveries: DataFrame) -> DataFrame:
    """Each poll with all its deliveries, in an array."""
    columns = RESPONSE_DELIVERIES.fieldNames()
    return deliveries.groupBy("poll_id").agg(F.collect_set(F.struct(*columns)).alias("rows"))


def late_deliveries(polls: DataFrame) -> DataFrame:
    """Each poll's decision step, and its deliveries after that step.

    ``polls`` is as ``gathered`` makes it. Steps are UTC clock hours. A poll is decided
    in the first hour after its first delivery in which nothing is delivered for it. Later
    deliveries are late, whatever they hold, and never move the decision.
    """
    hours = F.transform("rows", lambda r: utc_hour(r["delivered_at"]))
    after = F.transform("hours", lambda h: h + F.expr("INTERVAL 1 HOUR"))
    decision = F.array_min(F.array_except(after, "hours"))
    late = F.filter("rows", lambda r: r["delivered_at"] > F.col("decision_step"))
    decided = polls.withColumn("hours", hours).withColumn("decision_step", decision)
    return decided.select("poll_id", "decision_step", late.alias("late"))


def late_rows(decided: DataFrame) -> DataFrame:
    """One row per late delivery, with all its columns and its poll's decision step."""
    return decided.select("decision_step", F.inline("late")).select(*RESPONSE_DELIVERIES.fieldNames(), "decision_step")
