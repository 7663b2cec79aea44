"""Passages that documents share word for word, found by fixed-block anchors.

Any 50 words in a row hold a whole block of 25 words that starts at a multiple
of 25 in its document. These blocks are the index. Every run of 25 words of every
document probes it, and each hit is extended to the runs of 50 words around it,
which are compared across documents.

Index and probes meet by fingerprint. Documents are dealt into chunks of some MB.
A chunk sends each distinct fingerprint once, in one row for each bucket that it
has fingerprints of, and gets one flag back for each. So neither a passage that
many documents share nor a large group of copies makes a large group of rows, and
there are never more rows than fingerprints. Hits are confirmed by a second,
independent fingerprint of all words: 128 bits that differ for different passages.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import Words, filled, mix, raw, windows, words

WINDOW_WORDS = 50
BLOCK_WORDS = 25
CHUNK_BYTES = 3 << 20
BUCKET_BYTES = 32 << 20
ASK = "bucket int, chunk int, step int, asked binary"
ANSWER = "chunk int, bucket int, step int, told binary"
_CHECK_SEED = np.uint64(0xA0761D6478BD642F)


class Distinct(NamedTuple):
    """Distinct fingerprints in order, each run's place among them, and where each begins in the order of runs."""

    keys: np.ndarray
    place: np.ndarray
    starts: np.ndarray
    order: np.ndarray


def _starts(*ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    fresh = np.ones(len(ordered[0]), bool)
    fresh[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in ordered])
    return np.flatnonzero(fresh)


def _distinct(keys: np.ndarray, *checks: np.ndarray) -> Distinct:
    order = np.lexsort((*checks, keys)) if checks else np.argsort(keys, kind="stable")
    starts = _starts(keys[order], *(c[order] for c in checks))
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    return Distinct(keys[order[starts]], place, starts, order)


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each fingerprint and 32 bits of its place there, both in the order of fingerprints."""
    n, low = np.uint64(buckets), np.uint64(0xFFFFFFFF)
    at = (keys >> np.uint64(32)) * n + (((keys & low) * n) >> np.uint64(32))
    return (at >> np.uint64(32)).astype(np.int32), at.astype(np.uint32)


def _binary(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """The rows of an array, packed from each of the given places to the next."""
    width = data.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


class Chunk:
    """The documents of one chunk in order of their ids, with their words."""

    def __init__(self, table: pa.Table, buckets: int):
        table = table.sort_by("doc_id") if table.num_rows > 1 else table
        self.buckets, self.doc_ids = buckets, table["doc_id"].combine_chunks()
        self.ids = np.asarray(self.doc_ids.fill_null(np.iinfo(np.int64).min))
        self.texts = filled(table["text"])
        self.words: Words = words(self.texts)
        keys, whole = windows(self.words, WINDOW_WORDS)
        self.window, self.window_keys = np.flatnonzero(whole), keys[whole]
        first = np.searchsorted(self.words.row, np.arange(len(self.ids)))
        # Runs of a block's length, in texts that hold a window.
        keys, whole = windows(self.words, BLOCK_WORDS)
        whole &= (np.bincount(self.words.row, minlength=len(self.ids)) >= WINDOW_WORDS)[self.words.row]
        self.run = np.flatnonzero(whole)
        self.is_block = (self.run - first[self.words.row[self.run]]) % BLOCK_WORDS == 0
        self.runs = _distinct(keys[whole])

    def _owner(self, of: np.ndarray) -> np.ndarray:
        return self.ids[self.words.row[of]]

    def _dealt(self, bucket: np.ndarray, asked: np.ndarray, chunk: int, step: int) -> pa.Table:
        starts = _starts(bucket)
        same = lambda value: pa.array(np.full(len(starts), value, np.int32))
        columns = [pa.array(bucket[starts]), same(chunk), same(step), _binary(asked, np.append(starts, len(asked)))]
        return pa.table(columns, names=["bucket", "chunk", "step", "asked"])

    def probes(self, chunk: int) -> pa.Table:
        """Each distinct run; its last two bits say if it is an index block here and if several documents here have it."""
        d, owner = self.runs, self._owner(self.run)[self.runs.order]
        bucket, asked = _places(d.keys, self.buckets)
        if len(d.keys):
            blocks = np.logical_or.reduceat(self.is_block[d.order], d.starts)
            shared = owner[d.starts] != owner[np.append(d.starts[1:], len(owner)) - 1]
            asked = asked & np.uint32(0xFFFFFFFC) | blocks.astype(np.uint32) << np.uint32(1) | shared
        return self._dealt(bucket, asked, chunk, 1)

    def _told(self, answers: pa.Table, step: int) -> np.ndarray:
        """The flags of all fingerprints sent: buckets follow the order of fingerprints."""
        own = answers.filter(pc.equal(answers["step"], step))
        return raw(filled(own.sort_by("bucket")["told"]))[0].astype(bool) if own.num_rows else np.zeros(0, bool)

    def extend(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, Distinct]:
        """The windows around all hits, their second fingerprints, and the distinct ones."""
        hits = np.zeros(len(self.words.key) + 1, np.int64)
        hits[self.run[self._told(answers, 1)[self.runs.place]] + 1] = 1
        hits = np.cumsum(hits)
        near = hits[self.window + WINDOW_WORDS - BLOCK_WORDS + 1] > hits[self.window]
        at = self.window[near]
        again = self.words._replace(key=mix(self.words.key ^ _CHECK_SEED))
        check = windows(again, WINDOW_WORDS)[0][at] if len(at) else np.zeros(0, np.uint64)
        return at, check, _distinct(self.window_keys[near], check)

    def extended(self, answers: pa.Table, chunk: int) -> pa.Table:
        """Each distinct window around a hit, with the first document here that has it."""
        at, check, d = self.extend(answers)
        first = d.order[d.starts]
        asked = np.column_stack([d.keys, check[first], self._owner(at)[first].view(np.uint64)])
        return self._dealt(_places(d.keys, self.buckets)[0], asked, chunk, 2)

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Which words lie in a window that starts in an earlier document too."""
        at, _, d = self.extend(answers)
        change = np.zeros(len(self.words.key) + 1, np.int64)
        if len(at):
            owner = self._owner(at)
            late = self._told(answers, 2)[d.place] | (owner > owner[d.order][d.starts][d.place])
            change[at[late]] += 1
            np.subtract.at(change, at[late] + WINDOW_WORDS, 1)
        return np.cumsum(change)[:-1] > 0

    def kept(self, answers: pa.Table) -> pa.Table:
        """Each document with its words that no earlier document repeats, joined by a space."""
        gone, (data, at) = self.repeated(answers), raw(self.texts)
        bounds = np.searchsorted(self.words.row, np.arange(len(self.ids) + 1))
        whole, texts, removed = data.tobytes(), [], []
        for row, (i, j) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            own = whole[at[row] : at[row + 1]].split()
            n = int(gone[i:j].sum())
            removed.append(n)
            texts.append(b" ".join([own[k] for k in np.flatnonzero(~gone[i:j]).tolist()] if n else own))
        columns = [self.doc_ids, pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).view(pa.string())]
        return pa.table(columns, names=["doc_id", "n_words", "n_removed", "kept"])


def _answer(asked: pa.Table) -> pa.Table:
    """One flag for each fingerprint that a chunk sent to this bucket.

    Runs: some document has it as an index block, and more than one has it.
    Windows: a document of another chunk that comes before this chunk's first has it.
    """
    data, at = raw(filled(asked["asked"]))
    if asked["step"][0].as_py() == 1:
        item, width = data.view(np.uint32), 4
        order = np.argsort(item, kind="stable")
        item = item[order]
        starts = _starts(item >> np.uint32(2))
        size = np.diff(starts, append=len(item))
        times = size + np.add.reduceat(item & np.uint32(1), starts, dtype=np.int64)
        yes = np.repeat((np.bitwise_or.reduceat(item, starts) & np.uint32(2) > 0) & (times > 1), size)
    else:
        item, width = data.view(np.uint64).reshape(-1, 3), 24
        order = np.lexsort((item[:, 1], item[:, 0]))
        starts = _starts(item[order, 0], item[order, 1])
        own = item[order, 2].view(np.int64)
        yes = np.repeat(np.minimum.reduceat(own, starts), np.diff(starts, append=len(own))) < own
    told = np.empty(len(order), np.uint8)
    told[order] = yes
    return pa.table([asked["chunk"], asked["bucket"], asked["step"], _binary(told, at // width)], names=["chunk", "bucket", "step", "told"])


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word in a run of 50 that also starts in a document with a smaller id.

    Returns doc_id, n_words, n_removed and kept, the words left joined by single
    spaces. Runs are judged on the texts as they came. Null texts have no words.
    Rows that share an id are one document: they do not repeat each other. A null
    id comes before all others.
    """
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // CHUNK_BYTES))
    # A bucket's fingerprints fit one task; beyond that, there are as many as tasks to run.
    buckets = max(-(-size // BUCKET_BYTES), min(n, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return Chunk(table, buckets).probes(key[0].as_py())

    def with_answers(answers: DataFrame, function: Callable[[int, Chunk, pa.Table], pa.Table], schema: str) -> DataFrame:
        work = lambda key, table, told: function(key[0].as_py(), Chunk(table, buckets), told)
        return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)

    hits = chunks.groupBy("chunk").applyInArrow(ask, ASK).groupBy("bucket").applyInArrow(_answer, ANSWER)
    longer = with_answers(hits, lambda chunk, own, told: own.extended(told, chunk), ASK)
    earlier = longer.groupBy("bucket").applyInArrow(_answer, ANSWER)
    result = "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    return with_answers(hits.unionByName(earlier), lambda _, own, told: own.kept(told), result)
