"""Vectorised word kernels over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. In UTF-8 these bytes never occur inside another
character, so the kernels work on raw bytes. Word and window fingerprints are
64-bit and depend on the words alone: every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxlake.llm.sizes import bound_batches, release_memory

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 21
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of some texts in order: byte range, text row and fingerprint."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BYTE_BASE)
    codes[list(SPACES)] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept for the next call if short."""
    known = _powers.get(int(base))
    if known is not None and len(known) >= n:
        return known[:n]
    values = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
    values[0] = 1
    np.cumprod(values, out=values)
    if n <= 2 * SLICE_BYTES:
        _powers[int(base)] = values
    return values[:n]


def inverse(base: np.uint64) -> np.uint64:
    """The number that gives 1 when multiplied with an odd base modulo 2 ** 64."""
    return np.uint64(pow(int(base), -1, 1 << 64))


def ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges one after another, and where each range begins among them."""
    size = end - start
    ends = np.concatenate([[0], np.cumsum(size)])
    return np.arange(ends[-1]) + np.repeat(start - ends[:-1], size), ends


def filled(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of text with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return pc.fill_null(column, "") if column.null_count else column


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without nulls, and where each text starts and the last ends."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most so many bytes of text each; a longer text comes alone."""
    _, at = raw(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, end
        row = end


def words(column: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text; with fold_case, A-Z count as a-z in the fingerprints."""
    data, at = raw(column)
    codes = _byte_codes(fold_case)[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(codes, 0, out=inside[1:-1])
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    start = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    if not len(start):
        return Words(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    end = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    codes *= powers(_BYTE_BASE, len(data))
    key = np.add.reduceat(codes, start)
    key *= powers(inverse(_BYTE_BASE), len(data))[start]
    row = np.searchsorted(at, start, "right") - 1
    return Words(start, end, row, mix(key))


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of the so many words from each word on, and whether its text has that many."""
    n = len(found.key)
    keys, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    if n >= width:
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(found.key * powers(_WORD_BASE, n), out=total[1:])
        keys[: n - width + 1] = (total[width:] - total[:-width]) * powers(inverse(_WORD_BASE), n)[: n - width + 1]
        whole[: n - width + 1] = found.row[: n - width + 1] == found.row[width - 1 :]
    return mix(keys + np.uint64(width)), whole


def add_columns(
    df: DataFrame,
    source: str,
    added: str,
    kernel: Callable[[pa.Array], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
    finish: Callable[[], None] | None = None,
) -> DataFrame:
    """Rows of df with columns computed from a text (or other) column, some MB at a time.

    ``added`` is their schema as text, ``kernel`` gets the source column's values
    and returns an array for each. Columns of those names are replaced, whatever
    their case. ``keep`` names the other columns that stay (all by default).
    ``finish`` runs at a task's end, to give back what the kernel remembers:
    Python workers live on, and later stages need their memory.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    target = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            _powers.clear()
            if finish:
                finish()
            release_memory()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = [batch.column(i) for i in range(len(kept))], batch.column(len(kept))
            sized = pa.types.is_string(values.type) or pa.types.is_binary(values.type) or pa.types.is_large_string(values.type)
            for start, end in slices(filled(values)) if sized else [(0, len(values))] if len(values) else []:
                made = kernel(values.slice(start, end - start))
                arrays = [c.slice(start, end - start) for c in columns] + [
                    a.cast(f.type) if a.type != f.type else a for a, f in zip(made, list(target)[len(kept) :], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    bound_batches(df.sparkSession)
    return df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{source}`").alias("_source")).mapInArrow(rows, schema)
