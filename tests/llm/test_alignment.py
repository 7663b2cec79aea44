"""Token alignment equals one over whole texts, token by token."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import takewhile

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fxlake.llm import alignment, queries


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER), queries.tokenizer_file(queries.PIECE_MODEL)


def spans(tokens: list[bytes], ids: list[int]) -> list[tuple[int, int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends, ids, strict=True))


def aligned(files, rows: list[tuple[int, str | None]]) -> dict:
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet, entry = alignment.byte_alphabet(), {i: t for t, i in a.get_vocab().items()}
    told, counts = {}, Counter()
    for doc_id, text in rows:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        made = (
            [bytes(alphabet[c] for c in entry[i]) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        )
        if not text or any(b"".join(m) != (" " + text).encode() for m in made):
            told[doc_id] = None
            continue
        one, two = (spans(m, i) for m, i in zip(made, ids, strict=True))
        links, groups, sides = [], [], [one[::-1], two[::-1]]
        for end in sorted({e for _, e, _ in one} & {e for _, e, _ in two}):
            cut = [[side.pop() for _ in range(sum(1 for _ in takewhile(lambda s: s[1] <= end, reversed(side))))] for side in sides]
            links += [(x, y) for i, j, x in cut[0] for k, l, y in cut[1] if i < l and k < j]
            groups.append("|".join(",".join(str(i) for _, _, i in side) for side in cut))
        told[doc_id] = (len(one), len(two), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        counts.update(set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return {
        i: (i, *d[:3], len(d[3]), sum(counts[p] == best[p[0]] for p in d[3]), sum(counts[p] for p in d[3]), d[4]) if d else (i, *[0] * 6, "")
        for i, d in told.items()
    }


# Made-up texts that meet every way to cut white space, and characters that a tokenizer changes or splits.
ODD = [
    None, "", " ", "  ", "\n", "a\n\n b", "x \n", "  \n", "a  b", "   b c", "it's\t<|endoftext|> </s> ok", "a▁b", "é" * 50 + " ﬁ½ 中文 字", "\r\n x",
    " lead", "trail ", "a\x1c b", "q\n\n\nr", "𝒳 𝒴\n𝒵", "don't  'll I'll", "x" * 3000, "a　b   c", "\x00 a", "1 2 3\n4  5", "the the\nthe " * 400,
]


def test_odd_texts(spark, files):
    rows = list(enumerate(ODD))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, pair string").repartition(3)
    assert {r.doc_id: tuple(r) for r in alignment.align(df, *files).collect()} == aligned(files, rows)


def test_query_over_many_blocks(spark, small_tables, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_DOCUMENTS", 30)
    documents = queries.table(spark, small_tables, "documents").select("doc_id", "text")
    got = queries.token_alignment(spark, small_tables)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    short = [(r.doc_id, r.text) for r in documents.collect()]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL)]
    assert {r.doc_id: tuple(r) for r in got.collect()} == aligned(files, short)


def test_pair_counts(spark, files):
    df = spark.createDataFrame([(1, "the the the"), (2, "the"), (None, "the"), (None, "the")], "doc_id bigint, text string")
    [row] = alignment.pair_counts(alignment.index_links(df, *files)).collect()
    assert (row.documents, row.links, row.best) == (4, 6, True)


def test_an_empty_table(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files).collect() == []


def test_bitmaps_add_up():
    rng = np.random.default_rng(1)
    keys = np.unique(np.concatenate([rng.integers(0, 50, 400) << 16 | rng.integers(0, 999, 400), 7 << 16 | np.arange(999)]))
    pair, size, docs = alignment.bitmaps(keys, 999)
    weights = np.column_stack([np.ones(len(pair)), pair]).astype(float)
    got = alignment.sum_weights(size, docs, weights)
    place = keys & 0xFFFF
    assert (got[:, 0] == np.bincount(place, minlength=1 << 16)).all()
    assert (got[:, 1] == np.bincount(place, keys >> 16, 1 << 16)).all()
