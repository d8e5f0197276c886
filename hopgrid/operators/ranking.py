"""Ranking evaluation for every member of a ranking table at once.

Input schema: ``memberid, item_id, score, mra, ora, rel, has_bought``.  One
row names one recommendation; ``mra`` is the rank the recommender emitted
(1 = top), ``rel`` the observed grade and ``has_bought`` the purchase flag.

Shared definitions, applied by every job here:

* exactly repeated rows count once; NULL ``rel`` or ``has_bought`` count as 0;
* ``i = mra`` as supplied (rows of equal ``mra`` are ordered by ``item_id``);
* ``p`` is the member's number of distinct rows;
* gain ``g = 2^rel - 1``, discount ``d(i) = 1 / log2(i + 1)``;
* a hit is a row with ``has_bought = 1``.

Average precision divides by ``min(n, p)`` (not by the number of relevant
items), so MLlib's ``RankingMetrics`` is not a substitute.  The "linear"
first-rank rule gives the row at rank 1, and position 1 of the ideal order,
the grade ``rel`` instead of the gain ``g``; it can push NDCG above 1.

Scale: no job here runs a window over a member's whole list, because one
member may hold a large share of all rows.  DCG, the grade histogram and
list sizes are plain aggregates (partial aggregation before the shuffle).
The ideal DCG and the random-order DCG come from the histogram: positions
``s+1 .. s+c`` of each grade are summed in chunks spread over the cluster.
Average precision only needs ranks ``<= n``, aggregated per (member, rank)
before a window over at most ``n`` ranks.  Row-level outputs (running hits,
ideal ranks) use ``running_total``, which splits each member into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.operators.windows import running_total
from hopgrid.session import materialize

RANK_BLOCK = 4096
# Top ranks kept apart in the member summary (AP cutoffs up to this share it).
SUMMARY_TOP = 20
DISCOUNT_CHUNK = 2048
BANDS = ("1", "2-9", "10-99", "100-999", "1000+")


def _gain(rel: Column) -> Column:
    return F.pow(F.lit(2.0), rel) - F.lit(1.0)


def _discount(rank: Column) -> Column:
    return F.try_divide(F.lit(1.0), F.log2(rank.cast("double") + F.lit(1.0)))


def distinct_rankings(rankings: DataFrame) -> DataFrame:
    """Exact repeats removed, with ``rel0``, ``hit``, ``gain`` and ``disc`` added."""
    cols = ["memberid", "item_id", "score", "mra", "ora", "rel", "has_bought"]
    return (
        rankings.select(*cols)
        .distinct()
        .withColumn("rel0", F.coalesce("rel", F.lit(0)))
        .withColumn("hit", (F.coalesce("has_bought", F.lit(0)) == 1).cast("int"))
        .withColumn("gain", _gain(F.col("rel0")))
        .withColumn("disc", _discount(F.col("mra")))
    )


# ------------------------------------------------------------ member summary

def member_summary(ranked: DataFrame, top_n: int = SUMMARY_TOP) -> DataFrame:
    """Per (member, grade, rank if ``1 <= mra <= top_n`` else NULL): ``c`` rows,
    ``sd`` summed discount, ``c1`` rows at rank 1 and ``h`` hits.

    Every per-member metric (list sizes, the grade histogram, hits at the top
    ranks) is a re-aggregation of this table, which has at most
    ``grades * (top_n + 1)`` rows per member.  Jobs that need several of them
    read one summary, so Spark scans and de-duplicates the rankings once and
    reuses that exchange; partial aggregation shrinks a hot member to a few
    rows per task before the shuffle.
    """
    top = F.when((F.col("mra") >= 1) & (F.col("mra") <= top_n), F.col("mra"))
    return ranked.groupBy("memberid", "rel0", top.alias("top_mra")).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("disc").alias("sd"),
        F.sum((F.col("mra") == 1).cast("long")).alias("c1"),
        F.sum("hit").cast("long").alias("h"),
    )


def _summary_for(rankings: DataFrame, n: int = 0) -> DataFrame:
    return member_summary(distinct_rankings(rankings), max(n, SUMMARY_TOP))


# ---------------------------------------------------------------- list sizes

def member_sizes(summary: DataFrame) -> DataFrame:
    """``memberid, list_size`` from a table made by ``member_summary``."""
    return summary.groupBy("memberid").agg(F.sum("c").cast("long").alias("list_size"))


def list_sizes(rankings: DataFrame) -> DataFrame:
    """Each distinct row with its member's list length ``p``.

    The per-member counts are an aggregate joined back on ``memberid``;
    adaptive execution splits the hot member's join partition.
    """
    ranked = distinct_rankings(rankings)
    return ranked.join(member_sizes(member_summary(ranked)), "memberid").select(
        "memberid", "item_id", "mra", F.col("list_size").cast("long")
    )


# ---------------------------------------------------------- average precision

def _hits_by_rank(summary: DataFrame, max_n: int) -> DataFrame:
    """Per (member, rank <= max_n): hits at that rank and hits at earlier ranks.

    Rows of equal ``mra`` are ordered by ``item_id``; the j-th hit of a tie
    group at rank m has ``hits(i) = before + j``, so a group contributes
    ``(h * before + h (h + 1) / 2) / m`` to the precision sum.
    """
    per_rank = (
        summary.filter(F.col("top_mra") <= max_n)
        .groupBy("memberid", F.col("top_mra").alias("mra"))
        .agg(F.sum("h").cast("long").alias("h"))
    )
    w = Window.partitionBy("memberid").orderBy("mra").rowsBetween(Window.unboundedPreceding, -1)
    return per_rank.withColumn("before", F.coalesce(F.sum("h").over(w), F.lit(0))).withColumn(
        "contrib",
        (F.col("h") * F.col("before") + F.col("h") * (F.col("h") + 1) / 2.0) / F.col("mra"),
    )


def _ap_at(summary: DataFrame, sizes: DataFrame, n: int) -> DataFrame:
    sums = (
        _hits_by_rank(summary, n)
        .groupBy("memberid")
        .agg(F.sum("contrib").alias("num"))
    )
    return sizes.join(sums, "memberid", "left").select(
        "memberid",
        "list_size",
        (F.coalesce("num", F.lit(0.0)) / F.least(F.lit(n), F.col("list_size"))).alias("ap"),
    )


def average_precision(rankings: DataFrame, n: int = 10) -> DataFrame:
    """``memberid, list_size, ap``: AP at cutoff ``n``, divided by ``min(n, p)``."""
    if n < 1:
        raise ValueError("cutoff n must be at least 1")
    summary = _summary_for(rankings, n)
    return _ap_at(summary, member_sizes(summary), n)


def mean_average_precision(rankings: DataFrame, n: int = 10) -> DataFrame:
    """One row ``n, members, map``; members without hits count as 0."""
    return average_precision(rankings, n).agg(
        F.lit(n).cast("int").alias("n"),
        F.count(F.lit(1)).alias("members"),
        F.avg("ap").alias("map"),
    )


def map_at_cutoffs(rankings: DataFrame, cutoffs: Sequence[int] = (1, 3, 5, 10, 20)) -> DataFrame:
    """``n, members, map`` for several cutoffs from one scan and one shuffle."""
    cutoffs = sorted({int(c) for c in cutoffs})
    if not cutoffs or cutoffs[0] < 1:
        raise ValueError("cutoffs must be at least 1")
    summary = _summary_for(rankings, cutoffs[-1])
    sizes = member_sizes(summary)
    cut = F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("n")
    sums = (
        _hits_by_rank(summary, cutoffs[-1])
        .select("memberid", "mra", "contrib", cut)
        .filter(F.col("mra") <= F.col("n"))
        .groupBy("memberid", "n")
        .agg(F.sum("contrib").alias("num"))
    )
    grid = sizes.select("memberid", "list_size", cut)
    return (
        grid.join(sums, ["memberid", "n"], "left")
        .withColumn("ap", F.coalesce("num", F.lit(0.0)) / F.least(F.col("n"), F.col("list_size")))
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("members"), F.avg("ap").alias("map"))
        .select(F.col("n").cast("int"), "members", "map")
    )


# -------------------------------------------------------------- running hits

def running_hits(rankings: DataFrame) -> DataFrame:
    """Each distinct row with ``hit`` and ``hits`` = hits at ranks up to its own."""
    ranked = distinct_rankings(rankings)
    out = running_total(
        ranked,
        ["memberid"],
        ["mra", "item_id", "score", "ora", "rel", "has_bought"],
        F.floor(F.col("mra") / RANK_BLOCK),
        value=F.col("hit").cast("long"),
        out="hits",
    )
    return out.select("memberid", "item_id", "mra", "hit", F.col("hits").cast("long"))


# ------------------------------------------------------------- ideal order

def grade_histogram(summary: DataFrame) -> DataFrame:
    """Per (member, grade): rows, summed discount at the supplied ranks, rows at rank 1,
    and ``higher`` = rows of the member with a larger grade (ideal positions before it)."""
    hist = summary.groupBy("memberid", "rel0").agg(
        F.sum("c").cast("long").alias("c"),
        F.sum("sd").alias("sd"),
        F.sum("c1").cast("long").alias("c1"),
    )
    w = Window.partitionBy("memberid").orderBy(F.desc("rel0")).rowsBetween(Window.unboundedPreceding, -1)
    return hist.withColumn("higher", F.coalesce(F.sum("c").over(w), F.lit(0)))


def discount_sums(segments: DataFrame, keys: Sequence[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """``keys`` + ``dsum`` = sum of ``1/log2(k+1)`` for ``k`` in ``[lo, hi]``.

    Each segment is cut into chunks of ``DISCOUNT_CHUNK`` positions and the
    chunks are redistributed before summing, so a list of billions of rows
    is summed by many tasks.
    """
    keys = list(keys)
    chunks = (
        segments.filter(F.col(hi) >= F.col(lo))
        .select(
            *keys,
            F.col(lo).cast("long").alias("_lo"),
            F.col(hi).cast("long").alias("_hi"),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.floor((F.col(hi) - F.col(lo)) / DISCOUNT_CHUNK).cast("long"))
            ).alias("_j"),
        )
        .withColumn("_a", F.col("_lo") + F.col("_j") * DISCOUNT_CHUNK)
        .withColumn("_b", F.least(F.col("_hi"), F.col("_a") + (DISCOUNT_CHUNK - 1)))
        .repartition(*keys, "_j")
    )
    part = chunks.select(
        *keys,
        F.aggregate(
            F.sequence("_a", "_b"),
            F.lit(0.0),
            lambda acc, k: acc + F.lit(1.0) / F.log2(k.cast("double") + F.lit(1.0)),
        ).alias("_s"),
    )
    return part.groupBy(*keys).agg(F.sum("_s").alias("dsum"))


def member_metrics(summary: DataFrame) -> DataFrame:
    """One row per member: ``list_size, dcg, idcg, random_dcg, dcg_linear, idcg_linear``.

    From the grade histogram: ``dcg = sum g * d(mra)``; the ideal order puts
    grade ``r`` at positions ``higher+1 .. higher+c``; the random order's
    expected DCG is ``mean(g) * sum_{k<=p} d(k)``.  The linear rule swaps the
    rank-1 rows' ``g`` for ``rel`` (``d(1) = 1``) and the top ideal grade's
    ``g`` for its value.
    """
    hist = grade_histogram(summary).withColumn("g", _gain(F.col("rel0")))
    seg = hist.select(
        "memberid", "rel0", (F.col("higher") + 1).alias("lo"), (F.col("higher") + F.col("c")).alias("hi")
    )
    sums = discount_sums(seg, ["memberid", "rel0"])
    per_grade = hist.join(sums, ["memberid", "rel0"], "left").withColumn(
        "dsum", F.coalesce("dsum", F.lit(0.0))
    )
    top_gain_excess = F.max(F.struct("rel0", "g")).getField("g") - F.max("rel0")
    return per_grade.groupBy("memberid").agg(
        F.sum("c").cast("long").alias("list_size"),
        F.sum(F.col("g") * F.col("sd")).alias("dcg"),
        F.sum(F.col("g") * F.col("dsum")).alias("idcg"),
        (F.sum(F.col("g") * F.col("c")) / F.sum("c") * F.sum("dsum")).alias("random_dcg"),
        (F.sum(F.col("g") * F.col("sd")) - F.sum(F.col("c1") * (F.col("g") - F.col("rel0")))).alias("dcg_linear"),
        (F.sum(F.col("g") * F.col("dsum")) - top_gain_excess).alias("idcg_linear"),
    )


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def dcg(rankings: DataFrame) -> DataFrame:
    """``memberid, dcg`` in predicted order with exponential gain."""
    ranked = distinct_rankings(rankings)
    return ranked.groupBy("memberid").agg(F.sum(F.col("gain") * F.col("disc")).alias("dcg"))


def ideal_dcg(rankings: DataFrame) -> DataFrame:
    """``memberid, idcg``: DCG of the member's grades sorted descending."""
    return member_metrics(_summary_for(rankings)).select("memberid", "idcg")


def random_dcg(rankings: DataFrame) -> DataFrame:
    """``memberid, random_dcg``: exact expected DCG under a uniformly random order."""
    return member_metrics(_summary_for(rankings)).select("memberid", "random_dcg")


def ndcg(rankings: DataFrame, first_rank_gain: str = "exponential") -> DataFrame:
    """``memberid, dcg, idcg, ndcg``; NDCG is NULL when the ideal DCG is 0."""
    if first_rank_gain not in ("exponential", "linear"):
        raise ValueError("first_rank_gain must be 'exponential' or 'linear'")
    m = member_metrics(_summary_for(rankings))
    if first_rank_gain == "linear":
        m = m.select("memberid", F.col("dcg_linear").alias("dcg"), F.col("idcg_linear").alias("idcg"))
    return m.select("memberid", "dcg", "idcg", _ratio("dcg", "idcg").alias("ndcg"))


def ideal_ranks(rankings: DataFrame) -> DataFrame:
    """Each distinct row with its position in the order (rel desc, mra, item_id).

    Position = rows of the member with a larger grade + position within the
    grade, the latter a blocked running count over the supplied ranks.
    """
    ranked = distinct_rankings(rankings)
    higher = grade_histogram(member_summary(ranked)).select("memberid", "rel0", "higher")
    within = running_total(
        ranked,
        ["memberid", "rel0"],
        ["mra", "item_id", "score", "ora", "has_bought"],
        F.floor(F.col("mra") / RANK_BLOCK),
        out="pos",
    )
    return within.join(higher, ["memberid", "rel0"]).select(
        "memberid",
        "item_id",
        "mra",
        "rel",
        (F.col("higher") + F.col("pos")).cast("int").alias("ideal_rank"),
        F.col("ora").alias("supplied_ora"),
    )


# ----------------------------------------------------------- one-row summaries

def ranking_metrics_per_member(rankings: DataFrame, n: int = 10) -> DataFrame:
    """Every metric of a member in one row, for drill-down and comparison with chance."""
    summary = _summary_for(rankings, n)
    sizes = member_sizes(summary)
    ap = _ap_at(summary, sizes, n).select("memberid", F.col("ap").alias("ap_at_10"))
    m = member_metrics(summary)
    out = m.join(ap, "memberid").select(
        "memberid",
        "list_size",
        "ap_at_10",
        "dcg",
        "idcg",
        _ratio("dcg", "idcg").alias("ndcg"),
        "random_dcg",
        _ratio("random_dcg", "idcg").alias("random_ndcg"),
        _ratio("dcg_linear", "idcg_linear").alias("ndcg_linear"),
        _ratio("random_dcg", "idcg_linear").alias("random_ndcg_linear"),
    )
    return out.withColumn("beats_random", F.col("ndcg") > F.col("random_ndcg"))


def evaluate_rankings(rankings: DataFrame, n: int = 10) -> DataFrame:
    """One row: ``members, scored, map_at_10, ndcg, random_ndcg``.

    ``scored`` counts members whose ideal DCG is positive; the NDCG means are
    over them (NULL when there are none).  MAP is over all members.
    """
    per = ranking_metrics_per_member(rankings, n)
    scored = F.col("idcg") > 0
    return per.agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.avg("ap_at_10").alias("map_at_10"),
        F.avg(F.when(scored, F.col("ndcg"))).alias("ndcg"),
        F.avg(F.when(scored, F.col("random_ndcg"))).alias("random_ndcg"),
    )


def mean_ndcg(rankings: DataFrame) -> DataFrame:
    """One row ``members, scored, ndcg`` with the linear first-rank rule."""
    m = member_metrics(_summary_for(rankings))
    scored = F.col("idcg_linear") > 0
    return m.agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.avg(F.when(scored, F.col("dcg_linear") / F.col("idcg_linear"))).alias("ndcg"),
    )


def mean_random_ndcg(rankings: DataFrame) -> DataFrame:
    """One row ``scored, random_ndcg``: random-order DCG over the linear-rule ideal DCG."""
    m = member_metrics(_summary_for(rankings))
    scored = F.col("idcg_linear") > 0
    return m.agg(
        F.count(F.when(scored, 1)).alias("scored"),
        F.avg(F.when(scored, F.col("random_dcg") / F.col("idcg_linear"))).alias("random_ndcg"),
    )


def _band(p: Column) -> Column:
    return (
        F.when(p == 1, "1")
        .when(p < 10, "2-9")
        .when(p < 100, "10-99")
        .when(p < 1000, "100-999")
        .otherwise("1000+")
    )


def ndcg_by_list_length(rankings: DataFrame) -> DataFrame:
    """Mean NDCG against the random-order NDCG per band of list length."""
    per = ranking_metrics_per_member(rankings)
    scored = F.col("idcg") > 0
    return (
        per.withColumn("band", _band(F.col("list_size")))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(scored, 1)).alias("scored"),
            F.avg(F.when(scored, F.col("ndcg"))).alias("mean_ndcg"),
            F.avg(F.when(scored, F.col("random_ndcg"))).alias("mean_random_ndcg"),
            F.avg(F.when(scored, (F.col("ndcg") > F.col("random_ndcg")).cast("double"))).alias(
                "share_beating_random"
            ),
        )
    )


# ------------------------------------------------------------ cut and re-rank

def top_n_per_member(rankings: DataFrame, n: int) -> DataFrame:
    """Distinct rows with ``mra <= n``; the filter runs before the de-duplication."""
    if n < 1:
        raise ValueError("n must be at least 1")
    cols = ["memberid", "item_id", "score", "mra", "ora", "rel", "has_bought"]
    return rankings.select(*cols).filter(F.col("mra") <= n).distinct()


def ranks_from_scores(rankings: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` items per member by score (NULLs last, ties by item id).

    A repeated (member, item) keeps its highest-scoring row, then the one with
    the smallest ``mra``.  The ``rank <= n`` filter lets Spark apply a partial
    per-member limit before the shuffle, so a hot member sends at most ``n``
    rows per map task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    best = (
        rankings.groupBy("memberid", "item_id")
        .agg(
            F.max_by(
                F.struct("score", "rel"),
                F.struct(F.coalesce(F.col("score"), F.lit(float("-inf"))), -F.col("mra")),
            ).alias("b")
        )
        .select("memberid", "item_id", F.col("b.score").alias("score"), F.col("b.rel").alias("rel"))
    )
    w = Window.partitionBy("memberid").orderBy(F.desc_nulls_last("score"), "item_id")
    return (
        best.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("memberid", "item_id", "score", F.col("rank").cast("int"), "rel")
    )


# ------------------------------------------------------------------ validation

def validate_rankings(rankings: DataFrame) -> DataFrame:
    """Per member: counts of malformed rows and whether the list is valid.

    ``repeated`` = exact repeats beyond the first; ``dup_items`` = distinct rows
    beyond the first per item; ``rank_gaps`` unless the distinct ranks are
    exactly ``1..p``; ``ora_mismatch`` = rows whose supplied optimal rank
    differs from the derived ideal rank.
    """
    cols = ["memberid", "item_id", "score", "mra", "ora", "rel", "has_bought"]
    raw = rankings.groupBy("memberid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rel").isNull(), 1)).alias("null_rel"),
        F.count(F.when((F.col("rel") < 0) | (F.col("rel") > 3), 1)).alias("bad_rel"),
    )
    distinct_rows = rankings.select(*cols).distinct()
    dist = distinct_rows.groupBy("memberid").agg(
        F.count(F.lit(1)).alias("p"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("mra").alias("ranks"),
        F.min("mra").alias("min_mra"),
        F.max("mra").alias("max_mra"),
    )
    ideal = ideal_ranks(rankings)
    mismatch = ideal.groupBy("memberid").agg(
        F.count(F.when(~F.col("supplied_ora").eqNullSafe(F.col("ideal_rank")), 1)).alias("ora_mismatch")
    )
    out = raw.join(dist, "memberid").join(mismatch, "memberid", "left")
    rank_gaps = ~((F.col("ranks") == F.col("p")) & (F.col("min_mra") == 1) & (F.col("max_mra") == F.col("p")))
    return out.select(
        "memberid",
        "rows",
        (F.col("rows") - F.col("p")).alias("repeated"),
        "null_rel",
        "bad_rel",
        (F.col("p") - F.col("items")).alias("dup_items"),
        rank_gaps.alias("rank_gaps"),
        F.coalesce("ora_mismatch", F.lit(0)).cast("long").alias("ora_mismatch"),
    ).withColumn(
        "valid",
        (F.col("repeated") == 0) & (F.col("dup_items") == 0) & (F.col("bad_rel") == 0) & ~F.col("rank_gaps"),
    )


def validate_and_quarantine(rankings: DataFrame, quarantine_path: str) -> DataFrame:
    """``validate_rankings`` report; every input row of an invalid member is written to
    ``quarantine_path`` (Parquet).  The report is computed once for both."""
    report = materialize(validate_rankings(rankings))
    quarantined_rankings(rankings, report).write.mode("errorifexists").parquet(quarantine_path)
    return report


def quarantined_rankings(rankings: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """All input rows of the members that ``validate_rankings`` marks invalid."""
    report = report if report is not None else validate_rankings(rankings)
    bad = report.filter(~F.col("valid")).select("memberid")
    return rankings.join(bad, "memberid", "left_semi")


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain window-function formulations of the same metrics over a view named
# ``rankings``; the tests compare the Spark jobs with them.

_PER_ROW_SQL = """
WITH r AS (SELECT DISTINCT memberid, item_id, score, mra, ora, rel, has_bought FROM rankings),
d AS (
  SELECT memberid, item_id, mra, ora, rel, coalesce(rel, 0) AS rel0,
         CASE WHEN coalesce(has_bought, 0) = 1 THEN 1 ELSE 0 END AS hit,
         pow(2, coalesce(rel, 0)) - 1 AS g,
         1.0 / log2(mra + 1) AS disc,
         row_number() OVER (PARTITION BY memberid ORDER BY coalesce(rel, 0) DESC, mra, item_id) AS ipos,
         count(*) OVER (PARTITION BY memberid) AS p
  FROM r),
h AS (
  SELECT *, sum(hit) OVER (PARTITION BY memberid ORDER BY mra, item_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits
  FROM d)
"""

_PER_MEMBER_SQL = _PER_ROW_SQL + """,
m AS (
  SELECT memberid, CAST(max(p) AS BIGINT) AS list_size,
         sum(CASE WHEN hit = 1 AND mra <= 10 THEN hits / mra ELSE 0 END) / least(10, max(p)) AS ap_at_10,
         sum(g * disc) AS dcg,
         sum(g / log2(ipos + 1)) AS idcg,
         avg(g) * sum(1.0 / log2(ipos + 1)) AS random_dcg,
         sum(CASE WHEN mra = 1 THEN rel0 ELSE g * disc END) AS dcg_linear,
         sum(CASE WHEN ipos = 1 THEN rel0 ELSE g / log2(ipos + 1) END) AS idcg_linear
  FROM h GROUP BY memberid)
"""

AVERAGE_PRECISION_SQL = _PER_ROW_SQL + """
SELECT memberid, CAST(max(p) AS BIGINT) AS list_size,
       sum(CASE WHEN hit = 1 AND mra <= 10 THEN hits / mra ELSE 0 END) / least(10, max(p)) AS ap
FROM h GROUP BY memberid
"""

MEAN_AVERAGE_PRECISION_SQL = _PER_MEMBER_SQL + """
SELECT CAST(10 AS INTEGER) AS n, CAST(count(*) AS BIGINT) AS members, avg(ap_at_10) AS map FROM m
"""

MAP_AT_CUTOFFS_SQL = _PER_ROW_SQL + """,
c AS (SELECT unnest([1, 3, 5, 10, 20]) AS n),
a AS (
  SELECT c.n, memberid,
         sum(CASE WHEN hit = 1 AND mra <= c.n THEN hits / mra ELSE 0 END) / least(c.n, max(p)) AS ap
  FROM h CROSS JOIN c GROUP BY c.n, memberid)
SELECT CAST(n AS INTEGER) AS n, CAST(count(*) AS BIGINT) AS members, avg(ap) AS map FROM a GROUP BY n
"""

DCG_SQL = _PER_MEMBER_SQL + "SELECT memberid, dcg FROM m"

IDEAL_DCG_SQL = _PER_MEMBER_SQL + "SELECT memberid, idcg FROM m"

RANDOM_DCG_SQL = _PER_MEMBER_SQL + "SELECT memberid, random_dcg FROM m"

NDCG_SQL = _PER_MEMBER_SQL + """
SELECT memberid, dcg, idcg, CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg FROM m
"""

MEAN_NDCG_SQL = _PER_MEMBER_SQL + """
SELECT CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE idcg_linear > 0) AS BIGINT) AS scored,
       avg(dcg_linear / idcg_linear) FILTER (WHERE idcg_linear > 0) AS ndcg
FROM m
"""

MEAN_RANDOM_NDCG_SQL = _PER_MEMBER_SQL + """
SELECT CAST(count(*) FILTER (WHERE idcg_linear > 0) AS BIGINT) AS scored,
       avg(random_dcg / idcg_linear) FILTER (WHERE idcg_linear > 0) AS random_ndcg
FROM m
"""

EVALUATE_RANKINGS_SQL = _PER_MEMBER_SQL + """
SELECT CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE idcg > 0) AS BIGINT) AS scored,
       avg(ap_at_10) AS map_at_10,
       avg(dcg / idcg) FILTER (WHERE idcg > 0) AS ndcg,
       avg(random_dcg / idcg) FILTER (WHERE idcg > 0) AS random_ndcg
FROM m
"""

RANKING_METRICS_PER_MEMBER_SQL = _PER_MEMBER_SQL + """
SELECT memberid, list_size, ap_at_10, dcg, idcg,
       CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg,
       random_dcg,
       CASE WHEN idcg > 0 THEN random_dcg / idcg END AS random_ndcg,
       CASE WHEN idcg_linear > 0 THEN dcg_linear / idcg_linear END AS ndcg_linear,
       CASE WHEN idcg_linear > 0 THEN random_dcg / idcg_linear END AS random_ndcg_linear,
       CASE WHEN idcg > 0 THEN dcg / idcg > random_dcg / idcg END AS beats_random
FROM m
"""

NDCG_BY_LIST_LENGTH_SQL = _PER_MEMBER_SQL + """,
b AS (
  SELECT CASE WHEN list_size = 1 THEN '1' WHEN list_size < 10 THEN '2-9'
              WHEN list_size < 100 THEN '10-99' WHEN list_size < 1000 THEN '100-999'
              ELSE '1000+' END AS band,
         idcg, CASE WHEN idcg > 0 THEN dcg / idcg END AS nd,
         CASE WHEN idcg > 0 THEN random_dcg / idcg END AS rnd
  FROM m)
SELECT band, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE idcg > 0) AS BIGINT) AS scored,
       avg(nd) FILTER (WHERE idcg > 0) AS mean_ndcg,
       avg(rnd) FILTER (WHERE idcg > 0) AS mean_random_ndcg,
       avg(CASE WHEN nd > rnd THEN 1.0 ELSE 0.0 END) FILTER (WHERE idcg > 0) AS share_beating_random
FROM b GROUP BY band
"""

RUNNING_HITS_SQL = _PER_ROW_SQL + """
SELECT memberid, item_id, mra, CAST(hit AS INTEGER) AS hit, CAST(hits AS BIGINT) AS hits FROM h
"""

LIST_SIZES_SQL = _PER_ROW_SQL + """
SELECT memberid, item_id, mra, CAST(p AS BIGINT) AS list_size FROM d
"""

IDEAL_RANKS_SQL = _PER_ROW_SQL + """
SELECT memberid, item_id, mra, rel, CAST(ipos AS INTEGER) AS ideal_rank, ora AS supplied_ora FROM d
"""

TOP_N_PER_MEMBER_SQL = """
SELECT DISTINCT memberid, item_id, score, mra, ora, rel, has_bought FROM rankings WHERE mra <= 10
"""

RANKS_FROM_SCORES_SQL = """
WITH best AS (
  SELECT memberid, item_id, score, rel,
         row_number() OVER (PARTITION BY memberid, item_id ORDER BY score DESC NULLS LAST, mra) AS k
  FROM rankings),
o AS (
  SELECT memberid, item_id, score, rel,
         row_number() OVER (PARTITION BY memberid ORDER BY score DESC NULLS LAST, item_id) AS rank
  FROM best WHERE k = 1)
SELECT memberid, item_id, score, CAST(rank AS INTEGER) AS rank, rel FROM o WHERE rank <= 10
"""

VALIDATE_RANKINGS_SQL = _PER_ROW_SQL + """,
raw AS (
  SELECT memberid, count(*) AS rows, count(*) FILTER (WHERE rel IS NULL) AS null_rel,
         count(*) FILTER (WHERE rel < 0 OR rel > 3) AS bad_rel
  FROM rankings GROUP BY memberid),
dist AS (
  SELECT memberid, count(*) AS p, count(DISTINCT item_id) AS items, count(DISTINCT mra) AS ranks,
         min(mra) AS lo, max(mra) AS hi,
         count(*) FILTER (WHERE ora IS DISTINCT FROM ipos) AS ora_mismatch
  FROM d GROUP BY memberid)
SELECT raw.memberid, CAST(rows AS BIGINT) AS rows, CAST(rows - p AS BIGINT) AS repeated,
       CAST(null_rel AS BIGINT) AS null_rel, CAST(bad_rel AS BIGINT) AS bad_rel,
       CAST(p - items AS BIGINT) AS dup_items,
       NOT (ranks = p AND lo = 1 AND hi = p) AS rank_gaps,
       CAST(ora_mismatch AS BIGINT) AS ora_mismatch,
       rows = p AND p = items AND bad_rel = 0 AND (ranks = p AND lo = 1 AND hi = p) AS valid
FROM raw JOIN dist USING (memberid)
"""
