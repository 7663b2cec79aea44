"""Exact search for the vectors with the highest inner products.

Vectors get one more coordinate so that all have the same length; then a higher
inner product with a query is a smaller distance to it. The index keys every
vector by its nearest pivot and its distance to it, cut into rings around each
pivot. By the triangle inequality a ring can hold nothing nearer to a query than
the gap between the ring and the query's own distance to the pivot. A query
first searches the rings with the smallest gaps until these hold enough vectors,
and then only those other rings whose gap leaves room for a better result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.sizes import broadcast_if_small

PIVOTS = 32
LEAST_RINGS, MOST_RINGS = 8, 64
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
_EXACT = 2.0**53


def whole_vectors(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component, without rows whose id is null or whose vector is null or holds a null or no finite number."""
    values = F.col(vector)
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col(vec_id).isNotNull() & values.isNotNull() & ~bad).select(
        F.col(vec_id).cast("bigint").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x.cast("double") * scale)).cast("array<bigint>").alias("v"),
    )


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integer vectors; shorter ones end in zeros, which add nothing to a product."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = np.asarray(column.flatten())
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.rint(a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < _EXACT else a @ b.T


class Pivots:
    """Distances to pivots among vectors lifted to a common length."""

    def __init__(self, rows: list[list[int]], width: int, longest: float):
        self.longest = longest
        self.at = self.lift(_matrix(pa.array(rows, pa.list_(pa.int64())), width).astype(np.float64))

    def lift(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (v * v).sum(axis=1), 0))
        return np.column_stack([v, np.zeros(len(v)) if query else rest])

    def distances(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        v = self.lift(v.astype(np.float64), query)
        square = (v * v).sum(axis=1)[:, None] + (self.at * self.at).sum(axis=1) - 2 * v @ self.at.T
        return np.sqrt(np.maximum(square, 0))


def _search(found: DataFrame, asked: DataFrame, width: int, k: int) -> DataFrame:
    """The k best vectors of each ring part for the queries that visit it.

    A part's vectors are copied once for every so many queries that really visit
    it, and not at all if none does.
    """

    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids = np.asarray(vectors["vec_id"].combine_chunks())
        order = np.argsort(ids, kind="stable")
        ids, own = ids[order], np.asarray(queries["query_id"].combine_chunks())
        scores = np.zeros((0, 0), np.int64)
        if len(ids) and len(own):
            scores = _products(_matrix(queries["q"], width), _matrix(vectors["v"], width)[order])
        # Ties keep the order of ids; a query's own row goes last and is dropped.
        self_match = own[:, None] == ids
        top = np.argsort(np.where(self_match, np.iinfo(np.int64).max, -scores), axis=1, kind="stable")[:, :k] if scores.size else np.zeros((0, 0), int)
        row = np.repeat(np.arange(len(top)), top.shape[1])
        keep = ~self_match[row, top.ravel()] if top.size else np.zeros(0, bool)
        row, column = row[keep], top.ravel()[keep]
        values = (own[row], ids[column], scores[row, column]) if len(row) else ([], [], [])
        return pa.table([pa.array(v, pa.int64()) for v in values], names=["query_id", "vec_id", "score"])

    visited = asked.groupBy("ring", "part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    visited = broadcast_if_small(visited.checkpoint())
    found = found.join(visited, ["ring", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.join(visited, ["ring", "part"]).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
    found, asked = found.select("ring", "part", "block", "vec_id", "v"), asked.select("ring", "part", "block", "query_id", "q")
    keys = ["ring", "part", "block"]
    return found.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(best, "query_id bigint, vec_id bigint, score bigint")


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """For each query the k vectors, other than itself, of highest inner product, ties to the smaller id.

    Products are of floor(scale * x) of all components, exact as long as they fit
    64 bits. Returns query_id, rank (from 1), vec_id and score. Vectors that are
    null or hold a null or no finite number take no part, nor do rows with a null
    id, as vectors or as queries. Vectors of one id count as the same row: a query
    never finds its own id.
    """
    stored = whole_vectors(vectors, vec_id, vector, scale)
    asking = whole_vectors(queries, vec_id, vector, scale).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    shape = stored.agg(F.max(F.size("v")), F.max(square), F.count("*")).first()
    width, longest = shape[0] or 0, shape[1] or 0.0
    # Rings get thinner as the data grow, so that a query visits a smaller share of them.
    n_rings = min(max(LEAST_RINGS, -(-shape[2] // (PIVOTS * BLOCK_VECTORS))), MOST_RINGS)
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample or asking.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = Pivots([r.v for r in sample], width, longest)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = pivots.distances(_matrix(batch.column(1), width))
            at = far.argmin(axis=1) if len(far) else np.zeros(0, np.int64)
            columns = [batch.column(0), batch.column(1), pa.array(at, pa.int32()), pa.array(far[np.arange(len(far)), at])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "v", "pivot", "far"])

    keyed = stored.mapInArrow(nearest, "vec_id bigint, v array<bigint>, pivot int, far double")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("far", [i / n_rings for i in range(1, n_rings)]).alias("cuts")).collect()
    cuts = F.create_map(*(x for r in cuts for x in (F.lit(r.pivot), F.lit(r.cuts))))
    ring = F.col("pivot") * n_rings + F.size(F.filter(cuts[F.col("pivot")], lambda c: c < F.col("far")))
    index = keyed.withColumn("ring", ring.cast("int"))
    # At most PIVOTS * MOST_RINGS rows, whatever the size of the data.
    rings = index.groupBy("ring").agg(F.min("pivot").alias("pivot"), F.min("far").alias("low"), F.max("far").alias("high"), F.count("*").alias("n"))
    rings = rings.orderBy("ring").collect()
    number, pivot, low, high, n = (np.array([r[i] for r in rings]) for i in range(5))
    parts = -(-n // BLOCK_VECTORS)
    slack = 1e-6 * (1 + longest**0.5)

    def gaps(q: np.ndarray) -> np.ndarray:
        """The least distance that each ring leaves to each query."""
        far = pivots.distances(q, query=True)[:, pivot]
        return np.maximum(np.maximum(low - far, far - high) - slack, 0)

    def first_rings(gap: np.ndarray) -> np.ndarray:
        order = np.argsort(gap, axis=1, kind="stable")
        before = np.cumsum(n[order], axis=1) - n[order]
        out = np.zeros(gap.shape, bool)
        np.put_along_axis(out, order, before <= k, axis=1)
        return out

    def visits(second: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                q = _matrix(batch.column(1), width)
                gap = gaps(q)
                wanted = first_rings(gap)
                if second:
                    reach = (q.astype(np.float64) ** 2).sum(axis=1) + longest - 2 * np.asarray(batch.column(2)).astype(np.float64)
                    wanted = ~wanted & (gap <= np.sqrt(np.maximum(reach, 0))[:, None] + slack)
                row, column = np.nonzero(wanted)
                row, column = np.repeat(row, parts[column]), np.repeat(column, parts[column])
                fresh = np.concatenate([[True], (row[1:] != row[:-1]) | (column[1:] != column[:-1])]) if len(row) else np.zeros(0, bool)
                part = np.arange(len(row)) - np.maximum.accumulate(np.where(fresh, np.arange(len(row)), 0))
                columns = [pa.array(number[column], pa.int32()), pa.array(part, pa.int32())]
                columns += [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, names=["ring", "part", "query_id", "q"])

        return rows

    of_ring = F.create_map(*(F.lit(int(x)) for pair in zip(number, parts, strict=True) for x in pair))
    found = index.select(
        "ring",
        F.pmod(F.xxhash64("vec_id"), of_ring[F.col("ring")]).cast("int").alias("part"),
        "vec_id",
        "v",
    )
    visit = "ring int, part int, query_id bigint, q array<bigint>"
    asked = asking.mapInArrow(visits(False), visit)
    first = _best(_search(found, asked, width, k), k).checkpoint()
    # A query with fewer than k results so far has to visit every ring.
    worst = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("worst"))
    least = -(2**62)
    open_ = asking.join(worst, "query_id", "left").select("query_id", "q", F.coalesce("worst", F.lit(least)).alias("worst"))
    asked = open_.mapInArrow(visits(True), visit)
    rest = _search(found, asked, width, k)
    return _best(first.select("query_id", "vec_id", "score").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
