"""Session helpers: shared scratch folders and shipping this package to workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Applications whose executors already received the package.
_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables that cut lineage, staged exports and streaming
    checkpoints all live below it, so that they survive the loss of an
    executor.  On a cluster a session without the setting is a
    configuration error.  In local mode, where driver and executors share
    one machine, a fresh private folder is used when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="hopgrid-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one parse of pages feeds several branches of a plan: without
    it every branch would parse the pages again.  The checkpoint files live
    below ``spark.checkpoint.dir``, so they survive the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(rows: DataFrame, task_rows: int, *keys: str) -> DataFrame:
    """``rows``, already computed, by ``keys`` over enough tasks that each has about ``task_rows``.

    Adaptive execution merges shuffle partitions by their compressed size.
    Narrow rows take many times that in a join or a sum, so steps that hold
    them in memory are dealt by the number of rows.
    """
    return rows.repartition(1 + rows.count() // task_rows, *keys)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hopgrid/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``hopgrid`` importable in Python workers.

    Page parsers run inside ``mapInPandas`` and Python table functions, whose
    functions are pickled by reference, so executors must be able to import
    the package even when the driver started in another directory.  Once per
    application the package is zipped in memory, written below the shared
    checkpoint folder and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{scratch_path(spark, 'code')}/hopgrid.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
