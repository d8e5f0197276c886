"""Purchase probabilities from recommender scores, never falling as the score rises."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.session import materialize, ship_package

_POOLS = "min_score double, max_score double, rows bigint, purchases bigint"


def pooled(ranges: Iterator[tuple]) -> list[tuple]:
    """Ranges of scores in ascending order, joined until the share of purchases strictly rises."""
    pools: list[tuple] = []
    for low, high, rows, purchases in ranges:
        while pools and pools[-1][3] * rows >= purchases * pools[-1][2]:
            low, _, more_rows, more = pools.pop()
            rows, purchases = rows + more_rows, purchases + more
        pools.append((low, high, rows, purchases))
    return pools


def _pool_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = pooled(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    columns = zip(*found, strict=True) if found else [[]] * 4
    kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["min_score", "max_score", "rows", "purchases"])


def purchase_probability(rankings: DataFrame) -> DataFrame:
    """``min_score, max_score, rows, purchases, probability``: one row per range of scores with one probability.

    Of all probabilities that never fall as the score rises, these have the
    least squared error over the distinct rows.  Rows without a score, or
    with NaN, are left out; only ``has_bought = 1`` is a purchase.

    Scores are counted first, then pooled within ranges of scores, and the
    pools once more together; that gives the same result as pooling at once.
    Shares that strictly rise are few: of ``n`` rows, at most about ``n ** (2 / 3)`` pools are left
    in a range, and only those meet in one task.
    """
    ship_package(rankings.sparkSession)
    bought = (F.coalesce("has_bought", F.lit(0)) == 1).cast("long")
    counted = materialize(
        rankings.select("memberid", "item_id", "score", "mra", "ora", "rel", "has_bought").distinct()
        .filter(F.col("score").isNotNull() & ~F.isnan("score")).groupBy("score").agg(F.count(F.lit(1)).alias("rows"), F.sum(bought).alias("purchases")))
    ranges = counted.select(F.col("score").alias("min_score"), F.col("score").alias("max_score"), "rows", "purchases")
    pools = ranges.repartitionByRange("min_score").sortWithinPartitions("min_score").mapInArrow(_pool_partitions, _POOLS)
    pools = pools.repartition(1).sortWithinPartitions("min_score").mapInArrow(_pool_partitions, _POOLS)
    return pools.withColumn("probability", F.col("purchases") / F.col("rows"))
