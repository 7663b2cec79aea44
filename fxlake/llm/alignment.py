"""How the tokens of two tokenizers lie over each other, in every document and corpus-wide.

A byte-level tokenizer and a piece tokenizer cut the same bytes. Two tokens whose
bytes overlap are linked. How many documents link two ids tells which ids stand for
each other, for instance to carry embeddings or labels from one vocabulary to the other.

The count of a pair comes from an inverted index: per pair a compressed bitmap of
the documents that have it linked, in blocks of up to 65,536 documents. Blocks have no
document in common, so the bitmap of the whole corpus is all of them ORed, and its
number of documents is the sum of their bits. Further planes hold how often more than once a
document has the link, one bit each. Every plane adds its own weight for each of its
documents, so a document's scores are sums over the bitmaps that it is in.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fxlake.llm.groups import ROWS_OUT, map_groups
from fxlake.llm.sizes import bound_batches, release_memory
from fxlake.llm.texts import filled, ranges, raw, slices
from fxlake.session import ensure_checkpoint_dir

BLOCK_DOCUMENTS = 8192
BLOCK_POSTINGS = 8_000_000
REMEMBERED = 400_000
_PLACE_BITS = 16
_ID_BITS = 32
_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_uneven = re.compile(f"{_SPACE}{{2}}|^{_SPACE}|{_SPACE}$").search
_parts = re.compile(r"(?<=\S)(?=[ \n])").split
# A row is a document (pair is null) or a bitmap of a pair's documents in a block.
INDEX = (
    "block bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "pair bigint, plane int, size int, docs binary"
)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Tokens, groups and links of texts under both tokenizers.

    Neither tokenizer joins a space or line feed to what stands before it, unless that is
    white space too. So texts are cut there, and each distinct part is encoded and aligned once.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        entries = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = {i: bytes(alphabet[c] for c in entry) for entry, i in entries.items()}
        ids = range(self.b.get_piece_size())
        self.b_bytes = [self._piece(i) for i in ids]
        self.lead = len(self.b.encode("\n"))
        self.forget()

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        """Start anew, which bounds the memory."""
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # tokens of a and b, groups, and whether a tokenizer changes the bytes
        self.pair_place: dict[int, int] = {}
        self.links, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def parts(text: str) -> list[str]:
        """A text, with a space in front, in parts that both tokenizers keep apart. A single space before a part is left out."""
        if not _uneven(text):
            return text.replace("\n", " \n").split(" ")
        return [p[1:] if p[0] == " " and p[1:2].strip() else p for p in _parts(" " + text)]

    def _add(self, fresh: list[str]) -> None:
        texts = [p if p[0] in " \n" else " " + p for p in fresh]
        a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # After a line feed, the piece tokenizer puts no space of its own before the part.
        b = [x[self.lead :] for x in self.b.encode(["\n" + t for t in texts], num_threads=1)]
        join, a_bytes, b_bytes = b"".join, self.a_bytes.__getitem__, self.b_bytes.__getitem__
        raw_texts = [t.encode() for t in texts]
        changed = [join(map(a_bytes, x)) != t or join(map(b_bytes, y)) != t for x, y, t in zip(a, b, raw_texts, strict=True)]
        a = [[] if c else x for x, c in zip(a, changed, strict=True)]
        b = [[] if c else x for x, c in zip(b, changed, strict=True)]
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        end_a = np.cumsum(np.fromiter((len(a_bytes(i)) for i in flat_a.tolist()), np.int64, len(flat_a)))
        end_b = np.cumsum(np.fromiter((len(b_bytes(i)) for i in flat_b.tolist()), np.int64, len(flat_b)))
        # Between two neighbouring ends there is one token of each: that is one link.
        ends = np.union1d(end_a, end_b)
        which = np.searchsorted(end_a, ends)
        pairs = (flat_a[which] << _ID_BITS) + flat_b[np.searchsorted(end_b, ends)]
        unit_a, unit_b = (np.repeat(np.arange(len(fresh)), n) for n in (n_a, n_b))
        common = np.intersect1d(end_a, end_b)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        n_groups = np.bincount(unit_a[np.searchsorted(end_a, common)], minlength=len(fresh))

        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        side = np.concatenate([group_a * 2, group_b * 2 + 1])[order]
        last = np.append(side[1:] != side[:-1], True)[: len(side)]
        marks = np.where(last, np.where(side % 2, ";", "|"), ",").tolist()
        spelled = [f"{i}{m}" for i, m in zip(np.concatenate([flat_a, flat_b])[order].tolist(), marks, strict=True)]
        stops = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.groups += ["".join(spelled[i:j]) for i, j in zip(stops[:-1], stops[1:], strict=True)]

        known = self.pair_place
        for pair in np.unique(pairs).tolist():
            known.setdefault(pair, len(known))
        places = np.fromiter(map(known.__getitem__, pairs.tolist()), np.int32, len(pairs))
        n_links = np.bincount(unit_a[which], minlength=len(fresh))
        self.links, self.at = np.concatenate([self.links, places]), np.concatenate([self.at, self.at[-1] + np.cumsum(n_links)])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, np.array(changed, np.int64)], 1)])
        self.place.update(zip(fresh, range(len(self.place), len(self.place) + len(fresh)), strict=True))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text the numbers of tokens a and b, of groups and of links, and its groups' digest; links' pairs and where each text's begin.

        An empty text, and one whose bytes a tokenizer changes, has no tokens.
        """
        parts = [self.parts(t) if t else [] for t in texts]
        stops = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        which = np.fromiter(map(self.place.get, chain.from_iterable(parts), repeat(-1)), np.int64, stops[-1])
        if (which < 0).any():
            self._add(list(dict.fromkeys(p for p in chain.from_iterable(parts) if p not in self.place)))
            which = np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64, stops[-1])
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[which], 0)])
        counts = np.diff(sums[stops], axis=0)
        whole = counts[:, 3] == 0
        which = which[np.repeat(whole, np.diff(stops))]
        stops = np.concatenate([[0], np.cumsum(np.diff(stops) * whole)])
        places, ends = ranges(self.at[which], self.at[which + 1])
        begins = ends[stops]
        counts = np.column_stack([counts[:, :3] * whole[:, None], np.diff(begins)])
        named = list(map(self.groups.__getitem__, which.tolist()))
        bounds = stops.tolist()
        spelled = ["".join(named[i:j])[:-1].encode() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        digests = [hashlib.sha256(s).hexdigest() if s else "" for s in spelled]
        return counts, digests, self.links[places], begins


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def bitmaps(keys: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Compressed bitmaps from sorted keys, each a pair's number and below it a document's place.

    Returns for each pair its number, its number of documents and its bitmap: places of two bytes each, or a bit for
    every document of the block where that is shorter.
    """
    pair, place = keys >> _PLACE_BITS, (keys & ((1 << _PLACE_BITS) - 1)).astype("<u2")
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    size = np.diff(np.append(first, len(keys)))
    width = (n_docs + 7) // 8
    full = np.flatnonzero(size * 2 > width)
    lists = np.flatnonzero(size * 2 <= width)
    listed, ends = ranges(first[lists], first[lists] + size[lists])
    bits = np.zeros((len(full), width * 8), np.uint8)
    those, stops = ranges(first[full], first[full] + size[full])
    bits[np.repeat(np.arange(len(full)), np.diff(stops)), place[those]] = 1
    docs = pa.concat_arrays([_binary(place[listed], ends * 2), _binary(np.packbits(bits, axis=1), np.arange(len(full) + 1) * width)])
    order = np.concatenate([lists, full])
    return pair[first[order]], size[order], docs


def sum_weights(size: np.ndarray, docs: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each document of a block the sums of the weights (a row for each bitmap) of the bitmaps that it is in."""
    data, at = raw(docs)
    length = np.diff(at)
    out = np.zeros((1 << _PLACE_BITS, weights.shape[1]))
    lists = np.flatnonzero(length == size * 2)
    places = data[ranges(at[lists], at[lists + 1])[0]].view("<u2")
    for column in range(weights.shape[1]):
        out[:, column] += np.bincount(places, np.repeat(weights[lists, column], size[lists]), len(out))
    full = np.flatnonzero(length != size * 2)
    for some in np.array_split(full, len(full) // 1000 + 1) if len(full) else []:
        bits = np.unpackbits(data[ranges(at[some], at[some + 1])[0]].reshape(len(some), -1), axis=1)
        out[: bits.shape[1]] += bits.T.astype(np.float64) @ weights[some]
    return out


def index_links(documents: DataFrame, byte_tokenizer: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every whole text once: a row for each document, and bitmaps of each pair's documents (see ``INDEX``)."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def table(**columns: pa.Array | np.ndarray | list) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        made = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(made, schema=schema)

    def pair_rows(block: int, n_docs: int, pairs: np.ndarray, keys: np.ndarray, further: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Plane 0 has all documents of a pair, plane k those whose number of further links has bit k - 1."""
        order = np.argsort(keys)
        keys, further = keys[order], further[order]
        for plane in range(int(further.max(initial=0)).bit_length() + 1):
            some = keys if plane == 0 else keys[further >> (plane - 1) & 1 == 1]
            pair, size, docs = bitmaps(some, n_docs)
            for i in range(0, len(pair), ROWS_OUT):
                part = slice(i, i + ROWS_OUT)
                n = len(pair[part])
                yield table(block=np.full(n, block), plane=np.full(n, plane), pair=pairs[pair[part]], size=size[part], docs=docs[part])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        block, n_docs, keys, further = TaskContext.get().partitionId() << 32, 0, [], []

        def close() -> Iterator[pa.RecordBatch]:
            pairs = np.fromiter(aligner.pair_place, np.int64, len(aligner.pair_place))
            yield from pair_rows(block, n_docs, pairs, np.concatenate(keys), np.concatenate(further))
            if len(aligner.place) > REMEMBERED:
                aligner.forget()
            release_memory()

        for batch in batches:
            texts = filled(batch.column(1))
            for start, end in slices(texts):
                counts, digests, links, begins = aligner.align(texts.slice(start, end - start).to_pylist())
                n = end - start
                place = n_docs + np.arange(n)
                key = (links.astype(np.int64) << _PLACE_BITS) + np.repeat(place, np.diff(begins))
                key, times = np.unique(key, return_counts=True)
                keys.append(key)
                further.append(times - 1)
                named = dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T, strict=True))
                yield table(block=np.full(n, block), place=place, doc_id=batch.column(0).slice(start, n), groups=digests, **named)
                n_docs += n
                if n_docs >= BLOCK_DOCUMENTS or sum(map(len, keys)) >= BLOCK_POSTINGS:
                    yield from close()
                    block, n_docs, keys, further = block + 1, 0, [], []
        if n_docs:
            yield from close()

    bound_batches(spark)
    chosen = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # Small partitions together fill a block, which makes bitmaps fewer and denser.
    tasks = max(spark.sparkContext.defaultParallelism, -(-documents.count() // BLOCK_DOCUMENTS))
    return chosen.coalesce(tasks).mapInArrow(rows, INDEX).checkpoint()


def pair_counts(index: DataFrame) -> DataFrame:
    """Every pair of linked ids with the number of documents that link them and of links, and whether its a has no
    pair in more documents. Columns: pair, a_id, b_id, documents, links, best."""
    first = F.col("plane") == 0
    times = F.expr("if(plane = 0, 1L, shiftleft(1L, plane - 1))")
    counted = index.where(F.col("pair").isNotNull()).groupBy("pair").agg(
        F.sum(F.when(first, F.col("size")).otherwise(0)).alias("documents"), F.sum(F.col("size") * times).alias("links")
    )
    a_id = F.shiftright("pair", _ID_BITS)
    b_id = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    most = F.max("documents").over(Window.partitionBy("a_id"))
    return counted.select("pair", a_id.alias("a_id"), b_id.alias("b_id"), "documents", "links").withColumn("best", F.col("documents") == most)


def _block_scores(group: pa.Table) -> list[np.ndarray]:
    size, plane, documents = (np.asarray(group[c]).astype(np.int64) for c in ("size", "plane", "documents"))
    times = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
    weights = np.column_stack([times * np.asarray(group["best"]), times * documents]).astype(np.float64)
    sums = sum_weights(size, filled(group["docs"]), weights)
    place = np.flatnonzero(sums[:, 1])
    return [np.full(len(place), group["block"][0].as_py()), place, *sums[place].astype(np.int64).T]


def score_documents(index: DataFrame) -> DataFrame:
    """How each document's links agree with the corpus.

    Returns one row per document: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is in as many documents as any pair of
    its a), count_sum (the sum of its links' numbers of documents) and groups: the digest
    of ``a1,a2|b1;a3|b2,b3``, ids in order by group, '' without tokens.
    """
    scored = index.where(F.col("pair").isNotNull()).join(pair_counts(index).select("pair", "documents", "best"), "pair")
    sums = map_groups(
        scored.select("block", "plane", "size", "documents", "best", "docs"), "block", _block_scores, "block bigint, place int, n_best bigint, count_sum bigint"
    )
    told = index.where(F.col("pair").isNull()).drop("pair", "plane", "size", "docs")
    none = F.lit(0).cast("bigint")
    return told.join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups"
    )


def align(documents: DataFrame, byte_tokenizer: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers over every whole text and score each document's links (see ``score_documents``).

    ``byte_tokenizer`` is a tokenizer file whose entries spell bytes, ``piece_model`` a sentence-piece model; no piece may hold
    a line feed, or a space after another character. Null and empty texts, and those whose bytes one of both changes, have no
    tokens: zeros. Null and repeated ids are kept as rows of their own, other columns are not looked at, and an empty table gives an empty one.
    """
    return score_documents(index_links(documents, byte_tokenizer, piece_model, doc_id, text))
