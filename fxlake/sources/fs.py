"""Small Hadoop FileSystem helpers, so the same code works on local disks and
on shared cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


# Spark's folder name for rows without a value in the partition column.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder that a Spark writer has finished, in order; none if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(name for name in names if fs.exists(done(f"{path}/{name}/_SUCCESS")))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values that a table's first partition column has, in order, from the names of its folders alone."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    start = f"{column}="
    return sorted(name.removeprefix(start) for name in names if name.startswith(start) and name != start + _NO_VALUE)


def remove_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def table_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files, bytes and time of change of a file or folder: another version of a table has others."""
    fs, p = _fs_and_path(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getFileCount(), summary.getLength(), fs.getFileStatus(p).getModificationTime()
