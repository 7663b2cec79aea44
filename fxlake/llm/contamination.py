"""Benchmark text inside documents, found by a prefix-filtered set join.

A window is a run of words of a benchmark item. It can occur in a document only
where each of its words does, so its rarest word, by count over all documents,
is a sufficient join key (the prefix of a containment join). The place of that
word in the window bounds where the window would have to lie in the document;
there it is compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Windows joined at once; a benchmark with more is joined in several blocks.
BLOCK_WINDOWS = 100_000
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_END = " "


def words(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and characters beyond ASCII, with A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, _NO_WORD), ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items with the ids of the items that have them; a shorter item is one window."""
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1)))
    return (
        benchmark.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("words"))
        .where(n > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), width).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def with_anchors(windows: DataFrame, documents: DataFrame, text: str = "text") -> DataFrame:
    """Add each window's rarest word over all documents, and its place in the window."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    small = vocabulary.limit(BLOCK_WINDOWS + 1).count() <= BLOCK_WINDOWS
    seen = documents.select(F.explode(words(F.col(text))).alias("word"))
    seen = seen.join(F.broadcast(vocabulary), "word", "left_semi") if small else seen
    counts = vocabulary.join(seen.groupBy("word").count(), "word", "left")
    ranked = windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest")
    return ranked.groupBy("window").agg(rarest, F.first("items").alias("items")).select("rarest.word", "rarest.place", "window", "items")


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW_WORDS,
) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    Returns doc_id, n_words, n_hit (words inside any window that occurs), items
    (their ids in order of their text) and contaminated. Null and empty texts
    have no words. Documents with the same id count as one, the longest giving
    n_words; items without an id are found but not listed.
    """
    windows = with_anchors(item_windows(benchmark, item_id, item_text, width), documents, text).checkpoint()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    # One more place behind each text's last word, matched by an empty window, keeps texts without hits.
    text_end = windows.sparkSession.range(1).select(
        F.lit(_TEXT_END).alias("word"), F.lit(0).alias("place"), F.array().cast("array<string>").alias("window"), F.array().cast(windows.schema["items"].dataType).alias("items")
    )
    spread = documents.select(F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("words"))
    spread = spread.select("doc_id", "words", F.posexplode(F.array_append("words", F.lit(_TEXT_END))).alias("at", "word"))
    hits = None
    for block in range(blocks):
        part = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        found = spread.join(F.broadcast(part if block else part.unionByName(text_end)), "word").where(
            (F.col("at") >= F.col("place"))
            & (F.col("at") - F.col("place") + F.size("window") <= F.size("words"))
            & (F.slice("words", F.col("at") - F.col("place") + 1, F.size("window")) == F.col("window"))
        )
        found = found.select("doc_id", (F.col("at") - F.col("place")).alias("start"), F.size("window").alias("size"), "items")
        hits = found if hits is None else hits.unionByName(found)
    places = F.flatten(F.collect_set(F.when(F.col("size") > 0, F.sequence("start", F.col("start") + F.col("size") - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>"))
    return hits.groupBy("doc_id").agg(
        F.max(F.when(F.col("size") == 0, F.col("start"))).cast("bigint").alias("n_words"),
        F.size(F.array_distinct(places)).cast("bigint").alias("n_hit"),
        items.alias("items"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
