"""Spelling variants equal those that comparing all words gives."""

import random
import re
from collections import Counter

from fxlake.llm import queries, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts: dict[str, int], ratio: int = 2) -> dict:
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(df) -> dict:
    assert df.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    return {r.word: tuple(r) for r in df.collect()}


def test_words_over_a_small_alphabet(spark):
    """Repeated letters let one edit be told in several ways; ties and long chains of forms are common."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(900)} | {"a" * 60, "a" * 61, "a" * 3000, "a" * 2999 + "b"}
    counts = {w: 2 ** rng.randint(0, 12) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert found(spelling.group_variants(df)) == grouped(counts)


def test_whole_documents(spark, small_tables):
    documents = queries.table(spark, small_tables, "documents").limit(60)
    counts = Counter()
    for row in documents.collect():
        lower = (row.text or "").translate({c: c + 32 for c in range(65, 91)})
        counts.update(re.findall(r"[a-zÀ-ÿ]+", lower))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(counts) > 500
    assert found(spelling.variants(documents)) == grouped(counts)


def test_odd_texts_and_clashing_columns(spark):
    # Made-up words; one of them is misspelt.
    texts = ["colour Colour COLOUR colour colour colour", None, "", "123 , -", "colur colur colur", "ÀÉÎÕÜ ÀÉÎÕÜ àéîõü ÀÉÎÕÜ"]
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = found(spelling.variants(df))
    assert got == {
        "colour": ("colour", None, "colour", 6, 1, None),
        "colur": ("colur", "colour", "colour", 3, 1, 6),
        "ÀÉÎÕÜ": ("ÀÉÎÕÜ", None, "ÀÉÎÕÜ", 3, 0, None),
    }


def test_an_empty_vocabulary(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).collect() == []
