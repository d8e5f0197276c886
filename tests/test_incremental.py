"""Restartable review export and the beer-profile upsert."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hopgrid.sources import files


def _inputs(spark, sf="0.001"):
    d = data_dir(sf)
    return spark.read.parquet(f"{d}/frontier.parquet"), spark.read.parquet(f"{d}/captures.parquet")


class Stopped(Exception):
    """Raised in place of a commit, as if the run had been stopped there."""


def test_second_commit_to_a_folder_is_refused(spark, scratch):
    for name in ("first", "second", "final"):
        spark.range(1).write.parquet(f"{scratch}/{name}")
    assert not files.rename(spark, f"{scratch}/first", f"{scratch}/final")
    assert files.rename(spark, f"{scratch}/second", f"{scratch}/new/place")
    assert "first" in files.child_names(spark, scratch) and "first" not in files.child_names(spark, f"{scratch}/final")


def _week(df):
    return df.withColumn("_w", F.date_trunc("week", F.col("fetched_at")))
