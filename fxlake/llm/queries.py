"""Queries that apply the corpus operators to whole tables.

Each takes a session and the folder of the tables. The tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import (
    alignment,
    byte_pairs,
    contamination,
    mixing,
    near_duplicates,
    nearest,
    repeats,
    secrets,
    token_files,
    toxicity,
    warc,
)
from fxlake.session import ensure_checkpoint_dir
from fxlake.sources.tables import table_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_FROM = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name in the shared folder, for files that a query writes and reads back."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document by byte-level BPE, and the bytes they decode to, as digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_pairs.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = byte_pairs.decode(digests, ranks, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as searchable token files, read them back and report each document's place in them."""
    path = new_folder(spark, "token-shards")
    token_files.write(table(spark, tables_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER))
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read the archives back and report each page's record."""
    path = new_folder(spark, "page-archives")
    warc.write(table(spark, tables_dir, "pages"), path)
    return warc.page_records(warc.read(spark, path))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    ensure_checkpoint_dir(spark)
    found = contamination.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document by kind, with the places of all spans found."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [number(form.kind).alias(f"n_{form.kind}") for form in secrets.FORMS]
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one."""
    ensure_checkpoint_dir(spark)
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, from whose labels no model learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The toxicity grammar, learned from labels that are not held out."""
    ensure_checkpoint_dir(spark)
    return toxicity.fit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, tables_dir), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too, as counts and a digest."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    ensure_checkpoint_dir(spark)
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how usual their links are."""
    documents = table(spark, tables_dir, "documents")
    found = alignment.align(documents, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL))
    return found.withColumnRenamed("groups", "groups_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    drawn = mixing.draw(table(spark, tables_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
