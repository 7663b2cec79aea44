import collections
import random

import numpy as np
import pyarrow as pa
import pytest

from fxlake.llm import groups, near_duplicates, repeats

SCHEMA = "doc_id bigint, text string"


def made_texts():
    """Invented documents with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    base = [[word() for _ in range(rng.randint(1, 300))] for _ in range(60)]
    passage = [word() for _ in range(70)]
    rows = [" ".join(b) for b in base] + [" ".join(b).upper() for b in base[:10]]
    for b in base[:40]:
        copy = list(b)
        for _ in range(rng.randint(0, 1 + len(b) // 40)):
            copy[rng.randrange(len(copy))] = word()
        rows.append("\t".join(copy))
    rows += [" ".join(b[:30] + passage[rng.randint(0, 15) :] + b[30:]) for b in base[20:50]]
    return [*enumerate(rows), (1000, None), (1001, ""), (1002, " \n "), (1003, "one two"), (1004, "One  two"), (1005, "one two three")]


def words_removed(rows):
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        own = (text or "").split()
        gone = [False] * len(own)
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k : k + 50]), doc_id) < doc_id:
                gone[k : k + 50] = [True] * 50
        out[doc_id] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("chunk_bytes", [repeats.CHUNK_BYTES, 4000])
def test_repeats_equal_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 3 * chunk_bytes)
    rows = made_texts()
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == words_removed(rows)


def test_a_chunk_sends_no_more_rows_than_buckets_or_fingerprints():
    text = " ".join(f"word{i}" for i in range(200))
    table = pa.table([[1, 2], [text, text]], names=["doc_id", "text"])
    assert [repeats.Chunk(table, n).probes(0).num_rows for n in (1, 2, 1 << 30)] == [1, 2, 176]


def test_windows_with_equal_first_fingerprints_are_told_apart():
    window = lambda chunk, check, doc_id: (0, chunk, 2, np.array([7, check, doc_id], np.uint64).tobytes())
    rows = [window(0, 1, 10), window(1, 2, 20), window(2, 1, 30)]
    asked = pa.table([pa.array(c) for c in zip(*rows, strict=True)], names=["bucket", "chunk", "step", "asked"])
    assert repeats._answer(asked)["told"].to_pylist() == [b"\0", b"\0", b"\1"]


def smallest_linked(rows):
    sets = {}
    for doc_id, text in rows:
        own = (text or "").lower().split()
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("small", [False, True])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, small):
    if small:  # so that nodes branch and groups are split
        monkeypatch.setattr(near_duplicates, "NODE_SETS", 3)
        monkeypatch.setattr(near_duplicates, "NODE_BLOCK_SETS", 2)
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
        monkeypatch.setattr(groups, "LEAST_HUB_LINKS", 1)
    rows = made_texts()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == smallest_linked(rows)
    assert max(collections.Counter(r.component_id for r in found).values()) > 1


def test_documents_without_an_id_are_linked_with_nothing(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (None, "another text of more than five words"), (None, "yet one more text without an id"), (None, None), (1, text), (2, text)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert collections.Counter(map(tuple, found)) == {
        (None, 3, None, True): 3,
        (None, 0, None, True): 1,
        (1, 3, 1, True): 1,
        (2, 3, 1, False): 1,
    }


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
