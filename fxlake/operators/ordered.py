"""Exact row positions and previous values along an ordered series, without
putting a whole series into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task, so one hot currency becomes one straggler that may not fit in memory.
Here a series is cut into buckets by its rows' own values, such as the hour of
their time. Each bucket computes positions and previous values locally; a small
table with a row per bucket, windowed per key, carries the running count and the
last values into the next bucket.

Rows are shuffled once, by bucket. Given a finer place within buckets they are sorted once
too: a bucket's last values are then looked for among its latest rows only. In crowded
buckets copies of a row are counted first and written out again at the end, so a large
group of copies never meets in one task; other buckets skip these steps. Buckets depend on values alone: nothing
has to be stored between the steps, and a stage that runs again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
# Beyond every hour that a time can have: the buckets of rows without a time.
_NO_HOUR = 1 << 40
# Before every place within a bucket.
_FIRST = -(1 << 63)
# Buckets of more rows have their copies merged before they are dealt out.
CROWDED_ROWS = 1_000_000


def hour_bucket(time: str, nulls_first: bool = True) -> Column:
    """The hour of a time, as the bucket of series in time order."""
    hour = F.floor(F.unix_seconds(F.col(time)) / HOUR_SECONDS)
    return F.coalesce(hour, F.lit(-_NO_HOUR if nulls_first else _NO_HOUR))


def instant(time: str) -> Column:
    """A time in microseconds, as the place of a row within its hour. Rows without a time have hours of their own."""
    return F.coalesce(F.unix_micros(F.col(time)), F.lit(0))


def _newest(parts: Sequence[Column], n: int) -> Column:
    """The first n of several arrays one after another; null ones are empty."""
    none = F.slice(F.array(F.col("_ord_value")), 1, 0)
    return F.slice(F.concat(*[F.coalesce(p, none) for p in parts]), 1, n)


def _parts(rows: DataFrame, place: Sequence[str], crowded: int) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary buckets as they are; those of crowded ones with copies merged into one row and a number, ``_ord_n``."""
    sizes = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("_ord_size"))
    full = F.broadcast(sizes.where(F.col("_ord_size") > crowded).select(*place))
    merged = rows.join(full, list(place), "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_ord_n"))
    return rows.join(full, list(place), "left_anti"), merged


def _late(rows: DataFrame, part: DataFrame, place: Sequence[str], within: Column, value: str, n: int) -> DataFrame:
    """The latest rows of each bucket, among them its last n, with the bucket's size.

    Rows are told apart into n groups by a hash. At or after the least of the groups' furthest
    places there are n rows at least; a bucket without rows in some group keeps them all.
    """
    group = F.pmod(F.xxhash64(within, F.col(value)), F.lit(n))
    furthest = [F.coalesce(F.max(F.when(group == i, within)), F.lit(_FIRST)) for i in range(n)]
    ends = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("_ord_size"), F.array_min(F.array(*furthest)).alias("_ord_from"))
    # Hashing the few ends spares a sort of all rows.
    return part.join(ends.hint("shuffle_hash"), list(place)).where(within >= F.col("_ord_from"))


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    bucket: Column,
    partition_by: Sequence[str] = (),
    position: str = "pos",
    value: str | None = None,
    lags: Sequence[str] = (),
    crowded: int = CROWDED_ROWS,
    within: Column | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each ``partition_by`` group in
    ``order_by`` order, and optionally the previous values of ``value``.

    ``bucket`` is a bigint that never falls along the order and is never null.
    ``within`` is a finer bigint that never falls along the order inside a bucket and is never
    null; with it, a bucket's last values are found without sorting all its rows again.
    ``order_by``, ``within`` and ``value`` use columns that are not in ``partition_by``.
    ``lags`` names the output columns: ``lags[0]`` is the value one position
    earlier, ``lags[1]`` two positions earlier, and so on; they are null where
    the series has no such row. Results are exact; rows that are equal in all
    columns are interchangeable. Copies are merged in buckets of more than ``crowded`` rows.
    """
    n = len(lags)
    if n and value is None:
        raise ValueError("lags need a value column")
    # A struct is never null, so joins can use plain equality and keep the windows' partitioning.
    keys = {"_ord_key": F.struct(*partition_by)} if partition_by else {}
    place = ["_ord_bucket", *keys]
    others = [c for c in df.columns if c not in partition_by]
    rows = df.select(bucket.alias("_ord_bucket"), *[key.alias(name) for name, key in keys.items()], *others)

    local = Window.partitionBy(*place).orderBy(*order_by)
    up_to = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = range(1, n + 1)
    # The shuffled rows are read twice, here and for the buckets' last values.
    single, merged = _parts(rows, place, crowded)
    values = {f"_ord_value{i}": F.lag(value, i).over(local) for i in steps}
    copies = {f"_ord_n{i}": F.lag("_ord_n", i).over(local) for i in steps}

    def earlier(i: int) -> Column:
        """The value i positions before a merged row's first copy, if its bucket has it."""
        found, passed = F.when(F.lit(False), F.col(value)), F.lit(0)
        for j in range(1, i + 1):
            passed = passed + F.col(f"_ord_n{j}")
            found = found.when(passed >= i, F.col(f"_ord_value{j}"))
        return found

    last = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("_ord_size"))
    along = Window.partitionBy(*keys).orderBy("_ord_bucket")
    carry = {"_ord_offset": F.sum("_ord_size").over(along) - F.col("_ord_size")}
    if n:

        def ends(part: DataFrame, size: Column, before: dict[str, Column], newest: Sequence[Column]) -> DataFrame:
            """The last row of each bucket, with the bucket's size and its last n values."""
            late = part.withColumn("_ord_size", size) if within is None else _late(rows, part, place, within, value, n)
            late = late.withColumns({"_ord_last": F.lead(F.lit(1)).over(local).isNull(), **before}).where("_ord_last")
            size = F.col("_ord_size").cast("long")
            newest = F.slice(F.array(*newest), F.lit(1), F.least(F.lit(n), size).cast("int"))
            return late.select(*place, size.alias("_ord_size"), F.col(value).alias("_ord_value"), newest.alias("_ord_newest"))

        newest = [F.col(value)]
        for i in range(2, n + 1):
            found = F.when(F.col("_ord_n") >= i, F.col(value))
            for some in range(1, i):
                found = found.when(F.col("_ord_n") == some, earlier(i - some))
            newest.append(found)
        last = ends(single, F.row_number().over(local), values, [F.col(value), *[F.col(f"_ord_value{i}") for i in range(1, n)]])
        last = last.union(ends(merged, F.sum("_ord_n").over(up_to), values | copies, newest))
        # A bucket has a row at least, so the last values lie in as many buckets.
        carry["_ord_carried"] = _newest([F.lag("_ord_newest", i).over(along) for i in steps], n)
    carried = last.withColumns(carry).select(*place, *carry)

    def placed(part: DataFrame, at: Column, previous: Sequence[Column]) -> DataFrame:
        columns = [F.col(f"_ord_key.{c}").alias(c) if c in partition_by else F.col(c) for c in df.columns]
        return part.select(*columns, (F.col("_ord_offset") + at).alias(position), *[lag.alias(name) for lag, name in zip(previous, lags, strict=True)])

    def from_before(back: int) -> Column:
        """The value so many positions before a row (or its first copy), from the buckets before."""
        return F.try_element_at("_ord_carried", (F.lit(back) - F.col("_ord_start")).cast("int"))

    start = F.col("_ord_start")
    one = single.withColumns({"_ord_start": F.row_number().over(local) - 1, **values}).join(carried, place)
    one = placed(one, start + 1, [F.when(start >= i, F.col(f"_ord_value{i}")).otherwise(from_before(i)) for i in steps])

    # Write merged copies out again: a copy's previous values are first the copies before it.
    many = merged.withColumns({"_ord_start": F.sum("_ord_n").over(up_to) - F.col("_ord_n"), **values, **copies}).join(carried, place)
    copy, previous = F.col("_ord_copy"), []
    for i in steps:
        lag = F.when(copy > i, F.col(value))
        for back in range(i, 0, -1):
            lag = lag.when(copy == i + 1 - back, F.when(start >= back, earlier(back)).otherwise(from_before(back)))
        previous.append(lag)
    many = many.withColumn("_ord_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_ord_n")))
    return one.union(placed(many, start + copy, previous))
