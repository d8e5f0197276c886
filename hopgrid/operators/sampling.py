"""Approximate ranking evaluation for very large ranking tables.

Mean NDCG and MAP@10 are means of per-member values in ``[0, 1]`` (for
well-formed ranks), so a uniform sample of members estimates them with
Hoeffding's bound, which also holds for sampling without replacement:
``P(|estimate - mean| > eps) <= 2 exp(-2 m eps^2)`` for a sample of ``m``
members.  The job:

1. counts members and scored members (some grade above 0) exactly, with one
   aggregate that is partial before the shuffle;
2. keeps the rows of members whose seeded hash falls below a rate sized so
   that the sample holds at least ``m`` members and ``m`` scored members
   with overwhelming probability (the margin is four standard deviations
   of the Bernoulli sample size);
3. scores only those members exactly, with the same jobs as
   ``evaluate_rankings``.

With ``eps = 0.01`` and ``delta = 0.01`` per estimate, about 30,000 members
are scored however large the table is.  When the table has fewer members,
the rate is 1 and the result is exact.  Member choice depends on ``seed``;
the guarantee is over the choice of seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgrid.operators.ranking import ranking_metrics_per_member


def sample_size(eps: float, delta: float) -> int:
    """Members needed so that a [0, 1] mean is within ``eps`` with probability ``1 - delta``."""
    return math.ceil(math.log(2.0 / delta) / (2.0 * eps * eps))


def _unit_hash(memberid: Column, seed: int) -> Column:
    """A uniform value in [0, 1) per member, fixed by ``seed``."""
    h = F.xxhash64(memberid.cast("long"), F.lit(seed).cast("long"))
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def sampling_rate(members: int, scored: int, eps: float, delta: float) -> float:
    m = sample_size(eps, delta / 2.0)
    need = m + 4.0 * math.sqrt(m) + 10.0
    rates = [need / members if members else 1.0, need / scored if scored else 1.0]
    return min(1.0, max(rates))


def approx_mean_ndcg(rankings: DataFrame, eps: float = 0.01, delta: float = 0.01,
                     seed: int = 42, n: int = 10) -> DataFrame:
    """One row ``members, map_at_10, ndcg``; members exact, the means within ``eps``."""
    per_member = rankings.groupBy("memberid").agg(F.max(F.coalesce("rel", F.lit(0))).alias("top"))
    counts = per_member.agg(
        F.count(F.lit(1)).alias("members"), F.count(F.when(F.col("top") > 0, 1)).alias("scored")
    ).first()
    members, scored = int(counts["members"]), int(counts["scored"])
    rate = sampling_rate(members, scored, eps, delta)
    sample = rankings.filter(_unit_hash(F.col("memberid"), seed) < rate)
    per = ranking_metrics_per_member(sample, n)
    is_scored = F.col("idcg") > 0

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))

    return per.agg(
        F.avg("ap_at_10").alias("map_at_10"),
        F.avg(F.when(is_scored, F.col("ndcg"))).alias("ndcg"),
    ).select(
        F.lit(members).cast("long").alias("members"),
        clamp(F.col("map_at_10")).alias("map_at_10"),
        clamp(F.col("ndcg")).alias("ndcg"),
    )
