"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder.  The
readers only declare the scan; Catalyst pushes the filters and column
selections of each job into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("captures", "frontier", "rankings", "addresses", "geocoder_responses")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
