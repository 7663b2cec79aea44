"""Readers for the landed tables and for Parquet folders the package writes."""

from __future__ import annotations

import warnings

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxlake import schemas
from fxlake.sources import fs

# A file stream forgets files older than this beside the newest one; landed files may come late by any time.
NO_AGE_LIMIT = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    The schema is passed explicitly, so column pruning and filter pushdown
    reach the Parquet scan and a drifting file fails loudly instead of
    changing types downstream.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream of its rows, with its declared schema.

    A stream needs a folder or a pattern; the pattern here matches the table alone, whether it
    is one file or a folder of files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFileAge", NO_AGE_LIMIT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


def history_scan(spark: SparkSession, path: str) -> DataFrame:
    """Strict history read used by training: a missing folder or corrupt file fails."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def stored_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job writes and reads again: a missing one is empty, a corrupt file fails."""
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# Damaged files by table and part, with the version of the table that was checked.
_damaged: dict[tuple[str, str], tuple[tuple[int, int, int], list[str]]] = {}


def tolerant_scan(spark: SparkSession, path: str, schema: StructType, part: Column | None = None) -> DataFrame:
    """Monitoring read: a missing or empty folder gives an empty table.

    What cannot be read of a file is left out rather than failing the whole view, so a
    dashboard keeps showing what is readable; a warning names each such file. Each version
    of a table is checked once in a session, by reading it. ``part`` is a condition on partition
    columns: only files of those partitions are read and checked.
    """
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    readable = spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path)
    readable = readable if part is None else readable.where(part)
    version, key = fs.table_version(spark, path), (path, str(part))
    if key not in _damaged or _damaged[key][0] != version:
        _damaged[key] = version, damaged_files(spark, path, readable, part)
    for name in _damaged[key][1]:
        warnings.warn(f"left out what cannot be read of a file: {name}", stacklevel=2)
    return readable


def damaged_files(spark: SparkSession, path: str, table: DataFrame, part: Column | None = None) -> list[str]:
    """Files of a table that give fewer rows than their footer says, or have no footer that can be read.

    Files are listed and counted by Spark; only the names of damaged ones come back, after
    those without any row have been opened one by one.
    """
    place = lambda c: F.regexp_replace(c, "^([a-z0-9]+):/+", "$1:/")
    files = spark.read.format("binaryFile").load(path)
    files = (files if part is None else files.where(part)).select(place("path").alias("name"))
    # Names are rewritten for each file, not for each of its rows.
    by_file = table.groupBy(F.col("_metadata.file_path").alias("path"))
    name = place("path").alias("name")
    told = by_file.agg(F.count(F.lit(1)).alias("told")).select(name, "told")  # no column is read, so footers give the number
    read = by_file.agg(F.count(F.lit(1)).alias("read"), F.max(F.xxhash64(*table.columns)).alias("digest")).select(name, "read", "digest")
    counted = files.join(told, "name", "left").join(read, "name", "left")
    short = counted.where("digest is null or read < told").orderBy("name").collect()
    return [r["name"] for r in short if r["told"] or not _has_footer(spark, r["name"])]


def _has_footer(spark: SparkSession, name: str) -> bool:
    try:
        spark.read.parquet(name)
    except (PySparkException, Py4JJavaError):
        return False
    return True
