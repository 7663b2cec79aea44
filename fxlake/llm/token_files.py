"""Corpus token ids in compressed, searchable shard files.

Documents are range-partitioned by id, encoded, and written in ascending id
order as shards of some million tokens. Each shard is one Parquet row: the ids
of its documents, their token counts, and a wavelet matrix of all its tokens,
which answers token access, counting and occurrence lookup by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxlake.llm.sizes import broadcast_if_small
from fxlake.llm.texts import filled, ranges, raw, slices, words
from fxlake.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21
REMEMBERED = 1_200_000
# Letters up to U+017F but for the one whose lower case ends in a mark, single digits, and ASCII marks.
_LETTER = rb"[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|\xc5[\x80-\xbf]"
_RUN = re.compile(rb"(?:" + _LETTER + rb")+").fullmatch
_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|(?:" + _LETTER + rb")+|[0-9]|[!-/:-@\[-`{-~]+").findall
SHARD = "part int, shard int, doc_ids array<bigint>, n_tokens array<bigint>, size bigint, tokens binary"


class Sequences:
    """Token ids by key, in one array."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        """Start anew, which bounds the memory."""
        self.place: dict = {}
        self.ids, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, keys: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.place.update(zip(keys, range(len(self.place), len(self.place) + len(keys)), strict=True))
        self.ids, self.at = np.concatenate([self.ids, ids]), np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])

    def get(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given places one after another, and where each begins among them."""
        places, ends = ranges(self.at[which], self.at[which + 1])
        return self.ids[places], ends


class WordEncoder:
    """Encodes texts by a lower-casing tokenizer under which no token spans white space.

    Each distinct word is cut into pieces that the tokenizer keeps apart, and each
    distinct piece is encoded once. A word with other characters is one piece.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.pieces, self.words = Sequences(), Sequences()
        # How the tokenizer's byte alphabet spells the accented letters that a run may hold.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = {c: "".join(part for part, _ in split(chr(c))) for c in range(0xC0, 0x180)}

    def _add_pieces(self, pieces: list[bytes]) -> None:
        # Of a letter run the normaliser only lowers the case, so its work is left out.
        plain = [p for p in pieces if _RUN(p)]
        other = list(set(pieces).difference(plain))
        merge, spelled = self.tokenizer.model.tokenize, self.spelled
        made = [[t.id for t in merge(p.decode() if p.isascii() else p.decode().lower().translate(spelled))] for p in plain]
        whole = self.tokenizer.encode_batch_fast([p.decode(errors="replace") for p in other], add_special_tokens=False)
        made += [x.ids for x in whole]
        self.pieces.add(plain + other, np.fromiter(chain.from_iterable(made), np.uint32), np.array([len(x) for x in made], np.int64))

    def _add_words(self, keys: list[int], words: list[bytes]) -> None:
        cut = [_PIECES(w) for w in words]
        cut = [c if sum(map(len, c)) == len(w) and b"<|" not in w else [w] for c, w in zip(cut, words, strict=True)]
        fresh = set(chain.from_iterable(cut)).difference(self.pieces.place)
        if fresh:
            self._add_pieces(list(fresh))
        size = np.array([len(c) for c in cut], np.int64)
        which = np.fromiter(map(self.pieces.place.__getitem__, chain.from_iterable(cut)), np.int64, size.sum())
        ids, ends = self.pieces.get(which)
        self.words.add(keys, ids, np.diff(ends[np.concatenate([[0], np.cumsum(size)])]))

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, end_id after each, and how many each has."""
        for known in (self.pieces, self.words):
            if len(known.place) > REMEMBERED:
                known.forget()
        found = words(column, fold_case=True)
        keys, first, place = np.unique(found.key, return_index=True, return_inverse=True)
        known = self.words.place
        which = np.fromiter(map(known.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(which < 0)
        if len(new):
            which[new] = len(known) + np.arange(len(new))
            whole = raw(column)[0].tobytes().lower()
            spans = zip(found.start[first[new]].tolist(), found.end[first[new]].tolist(), strict=True)
            self._add_words(keys[new].tolist(), [whole[a:b] for a, b in spans])
        ids, ends = self.words.get(which[place])
        n = np.diff(ends[np.searchsorted(found.row, np.arange(len(column) + 1))])
        out = np.full(len(ids) + len(n), end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[np.cumsum(n + 1) - 1] = False
        out[own] = ids
        return out, n + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write(df: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the token ids of every whole text, each followed by end_id, to shard files at a new path.

    A null text has no ids but its end. Null ids come first, and repeated ids
    stay next to each other as separate documents. The tokenizer's tokens must
    not span white space, and it must ignore case.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = df.sparkSession.sparkContext.broadcast(f.read())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, ids, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def close() -> pa.RecordBatch:
            values = np.concatenate(held)
            row = {
                "part": [part],
                "shard": [shard],
                "doc_ids": [ids],
                "n_tokens": [sizes],
                "size": [len(values)],
                "tokens": [WaveletMatrix.build(values).to_bytes()],
            }
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

        for batch in batches:
            texts = filled(batch.column(1))
            for start, end in slices(texts):
                values, n = _encoder(tokenizer.value).encode(texts.slice(start, end - start), end_id)
                held.append(values)
                ids += batch.column(0).slice(start, end - start).to_pylist()
                sizes += n.tolist()
                if sum(map(len, held)) >= SHARD_TOKENS:
                    yield close()
                    shard, held, ids, sizes = shard + 1, [], [], []
        if held:
            yield close()

    ordered = df.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "none").parquet(path)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Each shard's first place in the corpus: the tokens of all shards before it."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(SHARD).parquet(path).select("part", "shard", "size")
    return shards.select("part", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document's token ids from shard files, with its first place in the corpus.

    Returns doc_id, start, n_tokens and ids as little-endian unsigned 32-bit
    integers, one row per document written.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = WaveletMatrix.from_bytes(row["tokens"]).values().astype("<u4")
                n = np.array(row["n_tokens"], np.int64)
                at = np.concatenate([[0], np.cumsum(n)])
                ids = pa.Array.from_buffers(
                    pa.binary(), len(n), [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(values)]
                )
                part, shard = (pa.array(np.full(len(n), row[c], np.int32)) for c in ("part", "shard"))
                columns = [part, shard, pa.array(at[:-1]), pa.array(row["doc_ids"], pa.int64()), pa.array(n), ids]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "shard", "place", "doc_id", "n_tokens", "ids"])

    stored = spark.read.schema(SHARD).parquet(path)
    found = stored.mapInArrow(documents, "part int, shard int, place bigint, doc_id bigint, n_tokens bigint, ids binary")
    joined = found.join(broadcast_if_small(shard_starts(spark, path)), ["part", "shard"])
    return joined.select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids")


def occurrences(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Every place where shard files hold one of the given token ids.

    Returns token, doc_id, start (the place in the corpus) and place (that in the
    document), both from 0. Each shard looks them up in its bit planes and
    restores no other tokens. An id that never occurs has no row; one that is
    given twice counts once.
    """
    wanted = sorted(set(tokens))

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, ids = WaveletMatrix.from_bytes(row["tokens"]), pa.array(row["doc_ids"], pa.int64())
                ends = np.cumsum(row["n_tokens"])
                for token in wanted:
                    at = matrix.places(token)
                    document = np.searchsorted(ends, at, "right")
                    place = at - (ends - row["n_tokens"])[document]
                    part, shard, same = (pa.array(np.full(len(at), x, np.int64)) for x in (row["part"], row["shard"], token))
                    columns = [part, shard, same, ids.take(pa.array(document)), pa.array(at), pa.array(place)]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "shard", "token", "doc_id", "at", "place"])

    stored = spark.read.schema(SHARD).parquet(path)
    found = stored.mapInArrow(lookups, "part bigint, shard bigint, token bigint, doc_id bigint, at bigint, place bigint")
    joined = found.join(broadcast_if_small(shard_starts(spark, path)), ["part", "shard"])
    return joined.select("token", "doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "place")


def token_counts(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often shard files hold each of the given token ids (token, n), 0 included, counted by rank alone."""
    wanted = sorted(set(tokens))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                matrix = WaveletMatrix.from_bytes(data)
                yield pa.RecordBatch.from_pydict({"token": wanted, "n": [matrix.count(token) for token in wanted]})

    stored = spark.read.schema(SHARD).parquet(path).select("tokens")
    none = spark.createDataFrame([(token, 0) for token in wanted], "token bigint, n bigint")
    return none.union(stored.mapInArrow(counts, none.schema)).groupBy("token").agg(F.sum("n").alias("n"))
