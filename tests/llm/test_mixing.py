"""Source mixing: targets equal repeated sharing of the excess, and documents are drawn near them."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fxlake.llm import mixing, queries

COLUMNS = "doc_id bigint, source string, text string"


def shared_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight; while sources pass their limit, stop them there and share the rest again."""
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped: dict = {}
    while True:
        open_ = [s for s in order if s not in stopped]
        rest = sum(sizes.values()) - sum(stopped.values())
        found = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if found[s] > most * sizes[s]]
        if not above:
            return stopped | found
        stopped |= {s: most * sizes[s] for s in above}


def test_words_are_counted_as_the_pattern_says(spark):
    texts = ["", " ", "a", " a", "a ", "\ta\x0b\x0cb \r\n", "a b", "one two", None, "x" * 70_000 + " y", "\x1fa b"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.n for r in df.select("i", mixing.word_count(F.col("text")).alias("n")).collect()}
    assert found == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_draws(spark, seed):
    rng = random.Random(seed)
    sources = [None, "", "a", "b", "B", "é", "z" * 40, "empty"]
    rows = [
        (i, s := rng.choices(sources, [1, 1, 40, 3, 2, 1, 5, 1])[0], "" if s == "empty" else "w " * int(rng.lognormvariate(3, 1)))
        for i in range(3000)
    ] + [(None, "a", "some words"), (None, "a", "some words"), (7, None, None)]
    drawn = mixing.draw(spark.createDataFrame(rows, COLUMNS)).toPandas()
    assert len(drawn) == len(rows)
    assert (drawn.taken == drawn.copies * drawn["size"]).all() and (drawn.taken <= 3 * drawn["size"]).all()
    groups = {None if k == "~" else k: g for k, g in drawn.assign(source=drawn.source.fillna("~")).groupby("source")}
    sizes = {s: int(g["size"].sum()) for s, g in groups.items()}
    want = shared_targets(sizes)
    for s, g in groups.items():
        assert (g.source_size == sizes[s]).all()
        assert g.target.iloc[0] == pytest.approx(want[s])
        assert abs(g.taken.sum() - want[s]) <= 3 * g["size"].max()
        rate = want[s] / sizes[s] if sizes[s] else 0
        assert abs(g.copies.sum() - rate * len(g)) <= 1
        assert g.copies.between(int(rate - 1e-6), -int(-rate // 1)).all()


def test_rows_dealt_otherwise_are_drawn_alike(spark, small_tables, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 5)  # many slices
    documents = queries.table(spark, small_tables, "documents")
    one, two = (mixing.draw(df).select("doc_id", "copies").toPandas() for df in (documents, documents.repartition(7)))
    assert dict(one.values.tolist()) == dict(two.values.tolist())


def test_the_mix_holds_each_document_as_often_as_drawn(spark):
    rows = [(i, "a" if i % 9 else "b", f"text {i}", i) for i in range(200)]
    documents = spark.createDataFrame(rows, COLUMNS + ", copies int")  # a column that the operator also has
    drawn = mixing.draw(documents)
    mix = mixing.mixed(documents, drawn)
    assert mix.columns == documents.columns
    counted = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert counted == {r.doc_id: r.copies for r in drawn.collect() if r.copies}


def test_an_empty_table(spark):
    assert mixing.draw(spark.createDataFrame([], COLUMNS)).collect() == []


def test_query_columns(spark, small_tables):
    found = queries.source_mix(spark, small_tables)
    assert found.dtypes[:5] == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    assert found.count() == queries.table(spark, small_tables, "documents").count()
