"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hopgrid.session import scratch_path, ship_package

#: Stands for a missing id where ids are ordered or joined: before every other.
NO_ID = -(2**63)


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage, so that a lost executor costs a re-read instead of a
    recomputation, and gives adaptive joins plain scans on both sides, whose
    skewed partitions Spark can split.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor, and for columns with dots in their names."""
    ship_package(df.sparkSession)
    if not any("." in name for name in df.columns):
        return df.mapInArrow(function, schema)
    plain = lambda names: [name.replace(".", "\N{ONE DOT LEADER}") for name in names]
    names = schema.names
    fields = [StructField(name, f.dataType, f.nullable) for name, f in zip(plain(names), schema.fields, strict=True)]
    return df.toDF(*plain(df.columns)).mapInArrow(function, StructType(fields)).toDF(*names)


def slices(batches: Iterator[pa.RecordBatch], size: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of at most ``size`` rows, so that few texts at a time become Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values; nulls are ``None``."""
    for part in slices(batches):
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cut = len(values) - int((values[::-1] != values[-1]).argmax()) if (values != values[-1]).any() else 0
        if not cut and held and held[-1].column(key)[-1].as_py() != values[-1]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def document_keys(docs: DataFrame) -> list[Column]:
    """Two columns that tell documents apart even where ids are missing or repeat.

    Rows that agree in id and text are one document for the operators.
    """
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("key_id"),
        F.xxhash64(docs["text"]).alias("key_text"),
    ]


def bit_tables(keys: DataFrame, bits: int, *conditions: Column) -> list[np.ndarray]:
    """For each condition, a table of ``2 ** bits`` bits that tells which of the hashes ``key`` meet it.

    Its size does not grow with the data, so it may be broadcast.  Hashes that
    share a bit are taken for each other: use it to skip most others early,
    never to decide.
    """
    slot = F.col("key").bitwiseAND((1 << bits) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int"))
    names = [f"table{n}" for n in range(len(conditions))]
    words = keys.groupBy(F.floor(slot / 32).cast("int").alias("word")).agg(
        *(F.bit_or(F.when(condition, bit).otherwise(0)).alias(name) for name, condition in zip(names, conditions, strict=True))
    ).toArrow()
    tables = []
    for name in names:
        tables.append(np.zeros(1 << bits - 5, np.uint32))
        tables[-1][words["word"].to_numpy()] = words[name].to_numpy()
    return tables


def has_bits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the hashes, given as signed numbers, have their bit in the table."""
    slots = keys & (len(table) * 32 - 1)
    return (table[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)
