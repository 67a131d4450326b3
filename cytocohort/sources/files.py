"""Small file-system helpers over Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table path holds a finished table.

    A file is complete. A directory is complete when it holds a _SUCCESS marker,
    or, when written by a tool that leaves none, when it holds data files and no
    ``_temporary`` folder of an unfinished write.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.isFile(p):
        return True
    names = [str(s.getPath().getName()) for s in fs.listStatus(p)]
    if "_SUCCESS" in names:
        return True
    return "_temporary" not in names and any(not n.startswith(("_", ".")) for n in names)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.isFile(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists, so a marker is written once."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
