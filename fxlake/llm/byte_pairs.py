"""Byte-level BPE: whole texts to token ids and back.

A text is cut by the tokenizer's split pattern, and every distinct piece is
merged on its own. Pieces of like length form a padded matrix of token ids. In
each round every row merges its leftmost pair of minimum rank, found in a hash
table of all mergeable pairs, and the columns behind it move up by one; rows
without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from fxlake.llm.texts import add_columns, ranges

# The split pattern published with the rank files, with the white space class spelled out.
_SPACE = r"\p{White_Space}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+"
)
NO_PAIR = np.int32(np.iinfo(np.int32).max)
LONGEST_ROW = 256
REMEMBERED_PIECES = 300_000
IDS_AT_ONCE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Open-addressing hash table from two neighbouring token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(merged) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_PAIR, np.int32)
        keys = self._key(left, right)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slot[todo]] == -1]
            self.keys[slot[free]] = keys[free]
            self.values[slot[free]] = merged[free]
            todo = todo[self.keys[slot[todo]] != keys[todo]]
            slot[todo] = (slot[todo] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MULTIPLIER) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, NO_PAIR where the two do not merge."""
        keys = self._key(left, right).ravel()
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], NO_PAIR)
        todo = np.flatnonzero((there != keys) & (there != -1))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & self.mask
            there = self.keys[slot[todo]]
            same = there == keys[todo]
            out[todo[same]] = self.values[slot[todo[same]]]
            todo = todo[~same & (there != -1)]
        return out.reshape(left.shape)


class BytePairs:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        by_rank = sorted(ranks, key=ranks.get)
        self.token_at = np.zeros(max(ranks.values()) + 2, np.int64)
        self.token_at[np.array([ranks[t] for t in by_rank], np.int64) + 1] = [len(t) for t in by_rank]
        np.cumsum(self.token_at, out=self.token_at)
        self.token_bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Start the memory of encoded pieces anew, which bounds it."""
        self.known: dict[str, int] = {}
        self.known_ids, self.known_at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        made = self.encode_pieces([p.encode() for p in pieces])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        ends = self.known_at[-1] + np.cumsum([len(ids) for ids in made], dtype=np.int64)
        self.known_ids, self.known_at = np.concatenate([self.known_ids, *made]), np.concatenate([self.known_at, ends])

    def merge_rows(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge token rows padded with -1; gives (row numbers, their final tokens) round by round."""
        done, row = [], np.arange(len(rows))
        ranks = self.pairs.find(rows[:, :-1], rows[:, 1:])
        while len(row):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            best = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), NO_PAIR)
            live = best != NO_PAIR
            if not live.all():
                done.append((row[~live], rows[~live]))
                row, rows, ranks, at, best = row[live], rows[live], ranks[live], at[live], best[live]
                if not len(row):
                    break
            n = np.arange(len(row))
            rows[n, at] = best
            column = np.arange(rows.shape[1] - 1)
            rows = np.take_along_axis(rows, column + (column > at[:, None]), axis=1)
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), axis=1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < rows.shape[1] - 1)
                ranks[n[ok], side[ok]] = self.pairs.find(rows[n[ok], side[ok]], rows[n[ok], side[ok] + 1])
        return done

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, taken from a heap in the order of rank and place."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        first = self.pairs.find(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    merged = int(self.pairs.find(np.array([ids[a]], np.int32), np.array([ids[b]], np.int32))[0])
                    if merged != NO_PAIR:
                        heapq.heappush(heap, (merged, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        out: list[np.ndarray] = [None] * len(pieces)  # type: ignore[list-item]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = np.array([whole], np.int32)
            elif len(piece) > LONGEST_ROW:
                out[i] = self.merge_long(piece)
            else:
                by_width.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, members in by_width.items():
            flat = b"".join(pieces[i].ljust(width, b"\0") for i in members)
            rows = self.single[np.frombuffer(flat, np.uint8)].reshape(-1, width)
            size = np.array([len(pieces[i]) for i in members])
            rows[np.arange(width) >= size[:, None]] = -1
            for row, tokens in self.merge_rows(rows):
                ends = (tokens >= 0).sum(axis=1)
                for r, ids, end in zip(row.tolist(), tokens, ends.tolist(), strict=True):
                    out[members[r]] = ids[:end].copy()
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and where each text starts and the last ends."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        split = [self.split(t) for t in texts]
        fresh = set(chain.from_iterable(split)).difference(self.known)
        if fresh:
            self.learn(list(fresh))
        text_at = np.concatenate([[0], np.cumsum([len(p) for p in split], dtype=np.int64)])
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, text_at[-1])
        places, ends = ranges(self.known_at[which], self.known_at[which + 1])
        return self.known_ids[places], ends[text_at]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids one after another, and where each id's bytes start and the last end."""
        places, ends = ranges(self.token_at[ids], self.token_at[ids + 1])
        return self.token_bytes[places], ends


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _coder(data: bytes, pattern: str) -> BytePairs:
    return BytePairs(read_ranks(data), pattern)


def forget_coders() -> None:
    """Free the coders of this Python worker."""
    _coder.cache_clear()


def load_ranks(df: DataFrame, ranks_file: str) -> Broadcast[bytes]:
    """Send a rank file (of fixed size) to the executors."""
    with open(ranks_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text, without special tokens.

    A null or empty text has no ids. Rows stay as they are, repeated ones too;
    a column that has the name of the new one is replaced.
    """
    ranks = load_ranks(df, ranks_file)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        flat, ends = _coder(ranks.value, pattern).encode([t or "" for t in texts.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]

    return add_columns(df, text, f"`{ids}` array<int>", kernel, finish=forget_coders)


def decode(df: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the bytes that every array of token ids stands for; null ids give no bytes.

    ``keep`` names the columns that stay (all by default).
    """
    ranks = load_ranks(df, ranks_file)

    def kernel(values: pa.Array) -> list[pa.Array]:
        coder = _coder(ranks.value, SPLIT_PATTERN)
        size = np.array(values.value_lengths().fill_null(0), np.int64)
        out, row = [], 0
        ends = np.concatenate([[0], np.cumsum(size)])
        while row < len(values):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + IDS_AT_ONCE, "right")) - 1)
            data, at = coder.decode(np.asarray(values.slice(row, stop - row).flatten()))
            at = at[ends[row : stop + 1] - ends[row]].astype(np.int32)
            out.append(pa.Array.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer(at), pa.py_buffer(data)]))
            row = stop
        return [pa.concat_arrays(out)]

    return add_columns(df, ids, f"`{decoded}` binary", kernel, keep, forget_coders)
