"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. Equal sets are one class, and
only one document of each class is compared. In each of several independent
trees a class follows the path of its minwise shingles: it joins the node of its
first one, and as long as a node is large, branches on by the next. Similar sets
are likely to share a node in some tree. Small nodes are compared exhaustively
by short sketches, which gives loose groups that hold all similar sets; within a
loose group all sets are then compared exactly. Groups too large for one task are
cut into blocks that meet each other: no two sets of a node go uncompared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.groups import connected_components, map_groups
from fxlake.llm.sizes import broadcast_if_small
from fxlake.llm.texts import Words, add_columns, mix, windows, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
TREES = 12
LEVELS = 4
NODE_SETS = 512
NODE_BLOCK_SETS = 1 << 14
BLOCK_SETS = 1024
HASHES = 64
# Sets this alike in a sketch of 64 hashes may be 75 % alike: a miss has odds of about one in 100,000.
LOOSE_MATCHES = 32
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts one after another, and where each text's begin and the last end."""
    found: Words = words(column, fold_case=True)
    keys, whole = windows(found, SHINGLE_WORDS)
    at = np.searchsorted(found.row, np.arange(len(column) + 1))
    sizes = np.diff(at)
    for width in range(1, SHINGLE_WORDS):
        short = at[:-1][sizes == width]
        if len(short):
            keys[short], whole[short] = windows(found, width)[0][short], True
    sets = [np.unique(keys[a:b][whole[a:b]]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _binary(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _sketches(column: pa.Array) -> list[pa.Array]:
    flat, at = _shingles(column)
    size = np.diff(at)
    some = np.flatnonzero(size)
    tokens = np.zeros((len(size), HASHES), np.uint32)
    digest = np.zeros((len(size), 2), np.uint64)
    if len(some):
        for i, factor in enumerate(_FACTORS):
            tokens[some, i] = np.minimum.reduceat((flat ^ (factor >> np.uint64(7))) * factor, at[some]) >> np.uint64(32)
        digest[some, 0] = np.add.reduceat(flat, at[some])
        digest[some, 1] = np.add.reduceat(mix(flat), at[some])
    steps = np.arange(len(size) + 1)
    path = tokens[:, : TREES * LEVELS].view(np.int32)
    paths = pa.ListArray.from_arrays(pa.array(steps * path.shape[1], pa.int32()), pa.array(path.ravel()))
    return [pa.array(size), _binary(digest, steps * 16), _binary(mix(tokens.astype(np.uint64)).astype(np.uint8), steps * HASHES), paths]


def _loose_links(node: pa.Table) -> list[np.ndarray] | None:
    """Link each set of a node to the first of those that it leads to by sketches alike."""
    if node.num_rows < 2:
        return None
    ids = np.asarray(node["first_id"])
    sketch = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
    ends = _stars(ids, lambda i, rest: (sketch[rest] == sketch[i]).sum(axis=1) >= LOOSE_MATCHES)
    return [np.concatenate([e[i] for e in ends]) for i in (0, 1)] if ends else None


def _stars(ids: np.ndarray, alike) -> list[np.ndarray]:
    """Follow likeness from each row on; gives (ids reached, their first id) for each group of several."""
    left, out = np.arange(len(ids)), []
    while len(left):
        todo, group = [left[0]], [left[0]]
        left = left[1:]
        while todo and len(left):
            same = alike(todo.pop(), left)
            found = left[same]
            left = left[~same]
            todo += found.tolist()
            group += found.tolist()
        if len(group) > 1:
            own = np.sort(ids[np.array(group)])
            out.append(np.stack([own[1:], np.full(len(own) - 1, own[0])]))
    return out


def _exact_links(block: pa.Table) -> list[np.ndarray] | None:
    """Link the sets of a loose group that are similar, by their full shingles."""
    if block.num_rows < 2:
        return None
    ids, sets = np.asarray(block["first_id"]), [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets], np.int64)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    at, inside = np.concatenate([[0], np.cumsum(size)]), np.zeros(len(names), bool)

    def alike(i: int, rest: np.ndarray) -> np.ndarray:
        own = flat[at[i] : at[i + 1]]
        inside[own] = True
        shared = np.add.reduceat(inside[flat], at[:-1], dtype=np.int64)[rest]
        inside[own] = False
        return 100 * shared >= SIMILAR_PERCENT * (size[i] + size[rest] - shared)

    stars = _stars(ids, alike)
    return [np.concatenate([s[i] for s in stars]) for i in (0, 1)] if stars else None


def _with_blocks(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Rows with the number of blocks of at most about so many rows that their group is cut into."""
    large = rows.groupBy(group).count().where(F.col("count") > most)
    large = large.select(group, F.ceil(F.col("count") / most).cast("int").alias("blocks"))
    return rows.join(broadcast_if_small(large), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))


def _nodes(classes: DataFrame) -> DataFrame:
    """Each class once for every tree, with the node where its path ends.

    A node that stays very large is cut into blocks, and every two blocks meet in
    a node of their own.
    """
    token = lambda level: F.element_at("path", (F.col("tree") * LEVELS + level + 1).cast("int"))
    trees = classes.select("first_id", "sketch", "path", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = trees.withColumn("node", F.xxhash64("tree", token(0)))
    for level in range(1, LEVELS):
        large = rows.groupBy("node").count().where(F.col("count") > NODE_SETS).select("node", F.lit(True).alias("large"))
        rows = rows.join(broadcast_if_small(large), "node", "left")
        rows = rows.withColumn("node", F.when(F.col("large"), F.xxhash64("node", token(level))).otherwise(F.col("node"))).drop("large")
    rows = _with_blocks(rows, "node", NODE_BLOCK_SETS)
    own, every = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = rows.select("node", "first_id", "sketch", own.alias("own"), F.explode(every).alias("other"))
    return rows.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "first_id", "sketch")


def _similar(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between similar sets of each loose group, found by their full shingles.

    A large group is cut into blocks. First, each block is compared within itself
    and with the group's first set, which most copies of one text are similar to.
    Only sets that this leaves apart from the first then visit all blocks.
    """

    def shingles(column: pa.Array) -> list[pa.Array]:
        flat, at = _shingles(column)
        return [_binary(flat, at * 8)]

    def links(members: DataFrame, everywhere: Column) -> DataFrame:
        to = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
        members = members.select("doc_id", "component", to.alias("to"))
        sets = add_columns(texts.join(broadcast_if_small(members), "doc_id"), "text", "shingles binary", shingles, ["doc_id", "component", "to"])
        sets = sets.select("component", F.col("doc_id").alias("first_id"), "shingles", F.explode("to").alias("block"))
        blocks = sets.select(F.xxhash64("component", "block").alias("key"), "first_id", "shingles")
        return map_groups(blocks, "key", _exact_links, "a bigint, b bigint")

    members = _with_blocks(groups.withColumnRenamed("node", "doc_id"), "component", BLOCK_SETS)
    members = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    found = links(members, F.col("doc_id") == F.col("component")).checkpoint()
    cut = members.where("blocks > 1")
    if cut.isEmpty():
        return found
    joined = connected_components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("joined"))
    cut = cut.join(joined, "doc_id", "left").withColumn("apart", ~F.col("joined").eqNullSafe(F.col("component"))).checkpoint()
    unsettled = broadcast_if_small(cut.where("apart").select("component").distinct())
    return found.unionByName(links(cut.join(unsettled, "component"), F.col("apart")))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are linked by at least 75 % similarity.

    Returns doc_id, n_shingles, component_id (the smallest id reachable by links)
    and kept (whether that is the document itself). Texts of fewer words than a
    shingle are one shingle; null texts and texts without words are linked with
    nothing. Rows with the same id are one document in the groups, but keep
    their own rows. Rows with a null id are linked with nothing and kept, with a
    null component_id.
    """
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sets = add_columns(texts, "text", "n_shingles bigint, set_key binary, sketch binary, path array<int>", _sketches, ["doc_id"]).checkpoint()
    full = sets.where("n_shingles > 0 and doc_id is not null")
    first = F.min_by(F.struct("sketch", "path"), "doc_id")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), first.alias("s")).select("first_id", "s.*", "set_key").checkpoint()
    loose = connected_components(map_groups(_nodes(classes), "node", _loose_links, "a bigint, b bigint"))
    found = connected_components(_similar(texts, loose)).select(F.col("node").alias("first_id"), "component")
    groups = classes.select("set_key", "first_id").join(found, "first_id", "left")
    groups = groups.select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    found = full.select("doc_id", "n_shingles", "set_key").join(groups, "set_key").drop("set_key")
    alone = sets.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
