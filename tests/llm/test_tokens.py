import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fxlake.llm import byte_pairs, queries, token_files
from fxlake.llm.wavelet import WaveletMatrix

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up fragments that meet every branch of the split patterns.
PARTS = ["a", "The", "'s", "'", '"', "!", "23", "é", "É", "İ", "ß", "Σ", "…", "́", "日本", "<|endoftext|>", "<|", "'LL", "×", "\x1c", "\x85", " ", "  ", "\n", "ŉ", "_", "😀", "ab" * 150]


def odd_texts(n=1500):
    rng = random.Random(7)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks_file():
    return queries.tokenizer_file(queries.BYTE_RANKS)


def test_byte_pairs_equal_the_public_encoder(ranks_file):
    with open(ranks_file, "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, texts = byte_pairs.BytePairs(ranks), odd_texts()
    ids, ends = coder.encode(texts)
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == public.encode_ordinary(text)
    data, _ = coder.decode(ids)
    assert data.tobytes().decode() == "".join(texts)


def test_byte_pair_columns_with_nulls_repeats_and_a_clashing_name(spark, ranks_file):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (2, None, "y"), (None, "", "z")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, IDS string")
    out = byte_pairs.decode(byte_pairs.encode(df, ranks_file), ranks_file)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted(bytes(r.decoded) for r in out.collect()) == [b"", b"", b"two words", b"two words"]
    assert byte_pairs.encode(df.limit(0), ranks_file).count() == 0


def test_word_encoder_equals_the_tokenizers_library():
    with open(queries.tokenizer_file(queries.WORD_TOKENIZER), encoding="utf-8") as f:
        source = f.read()
    texts, public = odd_texts(), Tokenizer.from_str(source)
    ids, n = token_files.WordEncoder(source).encode(pa.array(texts), 1)
    ends = np.cumsum(n)
    for text, end, size in zip(texts, ends, n, strict=True):
        assert ids[end - size : end].tolist() == public.encode(text, add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("size", [0, 1, 513, 3000])
def test_wavelet_matrix_access_count_and_place(size):
    values = np.random.default_rng(size).integers(0, 50, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert matrix.values().tolist() == values.tolist()
    assert [matrix[i] for i in range(0, size, 7)] == values[::7].tolist()
    for value in (0, 17, 49, 99):
        at = np.flatnonzero(values == value)
        assert matrix.count(value) == len(at)
        assert [matrix.place(value, k) for k in range(0, len(at), 5)] == at[::5].tolist()
        assert matrix.places(value).tolist() == at.tolist()


def test_token_files_keep_the_order_of_ids(spark, scratch_dir):
    rows = [(5, "one two"), (2, None), (9, ""), (2, "three"), (None, "four")]
    path = os.path.join(scratch_dir, "shards")
    token_files.write(spark.createDataFrame(rows, "doc_id bigint, text string"), path, queries.tokenizer_file(queries.WORD_TOKENIZER))
    found = sorted(token_files.read(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 2, 2, 5, 9]
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(5)]
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 1 for r in found)


def test_tokens_are_found_in_shard_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 50)
    rng = random.Random(4)
    rows = [(i // 2, " ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.randint(0, 30)))) for i in range(60)]
    path = os.path.join(scratch_dir, "shards")
    token_files.write(spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string"), path, queries.tokenizer_file(queries.WORD_TOKENIZER))
    stored = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(spark, path).collect()]
    known = {t for _, _, ids in stored for t in ids}
    wanted = [*sorted(known)[:3], sorted(known)[0], 40_000]
    want = sorted((t, start + k, doc_id, k) for doc_id, start, ids in stored for k, t in enumerate(ids) if t in wanted)
    found = token_files.occurrences(spark, path, wanted).collect()
    assert sorted((r.token, r.start, r.doc_id, r.place) for r in found) == want
    counts = {r.token: r.n for r in token_files.token_counts(spark, path, wanted).collect()}
    assert counts == {t: sum(w[0] == t for w in want) for t in wanted}
    assert counts[40_000] == 0


def test_token_files_of_an_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "shards")
    token_files.write(spark.createDataFrame([], "doc_id bigint, text string"), path, queries.tokenizer_file(queries.WORD_TOKENIZER))
    assert token_files.read(spark, path).count() == token_files.occurrences(spark, path, [1]).count() == 0
    assert token_files.token_counts(spark, path, [1]).collect() == [(1, 0)]
