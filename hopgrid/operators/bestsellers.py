"""Does a recommender order a member's items better than their sales would?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.operators import ranking
from hopgrid.operators.windows import running_total

ID_BLOCK = 4096


def member_comparison(rankings: DataFrame) -> DataFrame:
    """``memberid, ndcg, bestseller_ndcg`` for every member with a grade above 0.

    Both orders hold the member's own items: as recommended, and by how many
    other members bought each, so that a member's own purchase doesn't count.
    Ties go to the smaller ``item_id``.  Positions come from blocks of a
    list, so the longest list isn't one task's work.
    """
    ranked = ranking.distinct_rankings(rankings)
    sales = ranked.groupBy("item_id").agg(F.sum("hit").alias("sold"))
    listed = ranked.join(sales, "item_id").select("memberid", "item_id", "mra", "gain", (F.col("sold") - F.col("hit")).alias("buyers"))
    listed = running_total(listed, ["memberid"], ["mra", "item_id"], F.floor(F.col("mra") / ranking.RANK_BLOCK), out="recommended")
    block = F.struct((-F.col("buyers")).alias("buyers"), F.floor(F.col("item_id") / ID_BLOCK).alias("items"))
    listed = running_total(listed, ["memberid"], [F.desc("buyers"), "item_id"], block, out="by_sales")
    gained = lambda place: F.sum(F.col("gain") / F.log2(F.col(place) + 1.0))
    both = listed.groupBy("memberid").agg(gained("recommended").alias("dcg"), gained("by_sales").alias("sales_dcg"))
    ideal = ranking.member_metrics(ranking.member_summary(ranked)).select("memberid", "idcg").filter(F.col("idcg") > 0)
    return both.join(ideal, "memberid").select(
        "memberid", (F.col("dcg") / F.col("idcg")).alias("ndcg"), (F.col("sales_dcg") / F.col("idcg")).alias("bestseller_ndcg"))


def compare_with_bestsellers(rankings: DataFrame) -> DataFrame:
    """``scored, ndcg, bestseller_ndcg, std_error, better``, in one row over all members with a grade above 0.

    ``std_error`` is that of the mean difference between a member's two
    values, ``better`` how many members the recommended order serves better.
    """
    difference = F.col("ndcg") - F.col("bestseller_ndcg")
    return member_comparison(rankings).agg(
        F.count(F.lit(1)).alias("scored"), F.avg("ndcg").alias("ndcg"), F.avg("bestseller_ndcg").alias("bestseller_ndcg"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp(difference) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
        F.count_if(difference > 1e-9).alias("better"),
    )
