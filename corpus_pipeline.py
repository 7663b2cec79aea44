"""Clean a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet
and read again. All but the last return the columns of documents. Documents with
a null id or text pass through every stage that cannot judge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import byte_pairs, contamination, near_duplicates, queries, secrets, toxicity
from fxlake.llm.sizes import broadcast_if_small
from fxlake.session import ensure_checkpoint_dir


def _with_row(docs: DataFrame) -> DataFrame:
    """The text beside all columns as one, so that no column of a document can clash with a new one."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones, whatever the other columns are named."""
    return docs.join(broadcast_if_small(dropped.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects."""
    ensure_checkpoint_dir(spark)
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels), keep=["doc_id"])
    return _without(docs, scored.where(F.col("score") >= queries.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    ensure_checkpoint_dir(spark)
    return _without(docs, near_duplicates.near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    ensure_checkpoint_dir(spark)
    hits = contamination.benchmark_hits(docs, queries.table(spark, sf_dir, "benchmark"))
    return _without(docs, hits.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    clean = secrets.redact(secrets.find_secrets(_with_row(docs)))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    found = F.size("secrets") > 0
    columns = [F.when(found, changed[c]).otherwise(F.col(f"document.`{c}`")) if c in changed else F.col(f"document.`{c}`") for c in docs.columns]
    return clean.select(*(column.alias(c) for column, c in zip(columns, docs.columns, strict=True)))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ensure_checkpoint_dir(spark)
    ranks = queries.tokenizer_file(queries.BYTE_RANKS)
    encoded = byte_pairs.encode(docs.select("doc_id", "text"), ranks)
    encoded = encoded.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "ids", F.col("ids").alias("tokens"))
    # Written in between, so that a task needs one Python worker at a time and not two.
    decoded = byte_pairs.decode(encoded.checkpoint(), ranks, ids="tokens", keep=["doc_id", "digest", "ids"])
    same = (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", same)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("byte_pairs", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = queries.new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
