"""Folder operations on the cluster's file system (HDFS, object stores, local).

Exports and incremental jobs commit a unit of work by writing it to a fresh
staging folder and renaming the folder into place, so that readers never see
the files of a stopped run.  These helpers go through Hadoop's
``FileSystem`` of the path, which is what every executor sees; nothing here
touches a machine-local folder.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move folder ``src`` to ``dst``; False, with nothing moved, when ``dst`` exists.

    ``FileSystem.rename`` would move ``src`` inside an existing ``dst``;
    ``FileContext.rename`` refuses, so of two racing commits one wins.
    """
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    gateway, hadoop = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(s), fs.makeQualified(d),
                       gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError:
        if fs.exists(d):
            return False
        raise
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (a staging or scratch folder)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of some files together."""
    return sum(fs.getFileStatus(p).getLen() for fs, p in (_fs_and_path(spark, path) for path in paths))


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file; fails when it exists."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()
