"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a share of the corpus' words by its weight, but at most a few
times what it has. A document's expected copies are its source's target divided
by the source's size. They are added up along the source, a random offset is
put in front, and the document is taken once for each whole number that the sum
passes on its way. Along the source, documents stand by size, so the words taken
differ from the target by little more than one long document.

Sums are integers in units of 2 ** -24 of a copy, so results do not depend on how
rows are dealt, and no document is taken more often than its source may grow. No task
gets a whole source: documents are numbered in slices of bounded size, whose
own sizes are added up first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.sizes import broadcast_if_small
from fxlake.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
MOST_GROWTH = 3
SLICE_ROWS = 20_000
BANDS_PER_DOUBLING = 8
_COPY_BITS = 24
_COPY = 1 << _COPY_BITS
_NO_WORD = r"[ \t-\r]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return; null has none."""
    parts = F.split(text, _NO_WORD)
    # Space at either end gives one empty part there.
    empty = (F.element_at(parts, 1) == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return F.coalesce(F.size(parts) - empty, F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_GROWTH) -> DataFrame:
    """What each source should give to a mix as large as all of them: adds ``target`` to key and source_size.

    Weights repeat along the keys' order. A target stops at ``most`` times the source's
    size, and the others share what is left over by weight. With sources in the order in
    which they reach that limit, the words per weight for those from one on, all before it
    being at their limit, are greatest where the limit stops to bind. There is one row for each source.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    order = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    from_here = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = (
        sources.select("key", "source_size", limit.alias("limit"), weight.alias("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / from_here)
        .withColumn("level", F.max("level").over(everything))
    )
    return levels.select("key", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def draw(
    documents: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_GROWTH,
    seed: int = 42,
) -> DataFrame:
    """How often a mix takes each document.

    Returns one row per row of the table: doc_id, source, size (words), source_size,
    target (words that its source should give), copies and taken (words that it gives).
    Sources are in code-point order, null last, as a source of its own. Null and empty
    texts have size 0, and a source without words has the target 0 and gives nothing. Rows that share
    an id count each by itself. Other columns are not looked at. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    name = F.col(source).cast("string")
    sized = documents.select(
        F.col(doc_id).alias("doc_id"),
        name.alias("source"),
        F.when(name.isNull(), "b").otherwise(F.concat(F.lit("a"), name)).alias("key"),
        word_count(F.col(text)).alias("size"),
    )
    band = F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING)
    sized = sized.withColumn("band", band).checkpoint()  # texts are read once

    bands = sized.groupBy("key", "band").agg(F.count("*").alias("n"), F.sum("size").alias("band_size"))
    targets = source_targets(bands.groupBy("key").agg(F.sum("band_size").alias("source_size")), weights, most)
    step = F.when(F.col("source_size") > 0, F.least(F.round(F.col("target") / F.col("source_size") * _COPY), F.lit(most * _COPY)))
    plan = bands.join(targets, "key").select(
        "key",
        "band",
        "source_size",
        "target",
        F.coalesce(step, F.lit(0)).cast("bigint").alias("step"),
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(_COPY)).alias("offset"),
        F.ceil(F.col("n") / SLICE_ROWS).alias("slices"),
        (F.sum("n").over(Window.partitionBy("key").orderBy("band")) - F.col("n")).alias("band_start"),
    )
    place = ["key", "band", "slice"]
    dealt = sized.join(broadcast_if_small(plan), ["key", "band"]).withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    counted = dealt.groupBy(place).agg(F.count("*").alias("n"))
    slice_start = F.sum("n").over(Window.partitionBy("key", "band").orderBy("slice")) - F.col("n")
    starts = counted.select(*place, slice_start.alias("slice_start"))
    before = F.row_number().over(Window.partitionBy(place).orderBy("size", "doc_id")) - 1 + F.col("band_start") + F.col("slice_start")
    passed = before * F.col("step") + F.col("offset")
    drawn = dealt.join(broadcast_if_small(starts), place).withColumn("passed", passed)
    copies = F.shiftright(F.col("passed") + F.col("step"), _COPY_BITS) - F.shiftright("passed", _COPY_BITS)
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed(documents: DataFrame, drawn: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its columns unchanged.

    Rows that share an id come as often each as the one of them that was drawn most.
    """
    copies = drawn.where("copies > 0").groupBy(F.col("doc_id").alias("_drawn")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = documents.join(copies, F.col(doc_id).eqNullSafe(F.col("_drawn")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(documents[c] for c in documents.columns))
