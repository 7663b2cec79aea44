"""Work on many keyed groups of rows without a Python call's overhead for each, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxlake.llm.sizes import bound_batches, release_memory

ROWS_OUT = 20_000
MOST_HUBS = 100_000
LEAST_HUB_LINKS = 1000


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of rows with the same number in the first column, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.asarray(batch.column(0))
        cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if held and key[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key[start]
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], list[np.ndarray] | None], schema: str) -> DataFrame:
    """Apply a function to all rows of each key, a bigint that is the first column.

    It returns arrays for the columns of the schema, or None for no rows.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release_memory()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def out() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

        for table in _runs(batches):
            made = function(table)
            if made is not None and len(made[0]):
                held.append(made)
                if sum(len(h[0]) for h in held) >= ROWS_OUT:
                    yield out()
                    held = []
        if held:
            yield out()

    bound_batches(df.sparkSession)
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(rows, schema)


def _with_least(links: DataFrame, least: DataFrame, hub: int) -> DataFrame:
    """Links (u, v) with the smallest neighbour m of u.

    ``least`` has a row (u, m, n) for each node of n links. A node of more than
    ``hub`` links is broadcast, so that its links stay spread over all tasks.
    """
    hubs = F.broadcast(least.where(F.col("n") > hub).select("u", F.col("m").alias("known")))
    told = links.join(hubs, "u", "left")
    others = told.where("known is null").select("u", "v").join(least.where(F.col("n") <= hub).select("u", "m"), "u")
    return told.where("known is not null").select("u", "v", F.col("known").alias("m")).unionByName(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach; edges has two bigint columns.

    Each round first links a node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until every component is a star around its smallest
    node. Returns node and component. Loops and nodes in no edge are left out.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    seen = now.agg(F.count("*"), digest).first()
    while True:
        # All links have 2 * count ends, so no more than MOST_HUBS nodes can have more than so many.
        hub = max(LEAST_HUB_LINKS, 2 * seen[0] // MOST_HUBS)
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select("u", F.least("u", "m").alias("m"), "n")
        large = _with_least(both.where("v > u"), least, hub).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = _with_least(large, least, hub).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = now.agg(F.count("*"), digest).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("v").alias("u"), "v").distinct()
    return now.unionByName(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
