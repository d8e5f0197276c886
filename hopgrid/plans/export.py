"""Exports of listed URLs: beers, breweries, members and all reviews of beers.

An export takes the frontier (``seq, list_name, url``) and the capture log,
and for one list:

1. selects the captures of the distinct listed URLs (repeated slashes
   collapsed); a URL's page is its status-200 capture with the earliest
   ``fetched_at``, then the lowest attempt;
2. parses the pages on the executors once, and stages the parse result as a
   Parquet table below ``spark.checkpoint.dir`` so that rows and rejects
   are split from one parse and a lost executor does not re-parse;
3. writes the rows as a folder of gzip CSV parts with a header (``data``)
   and every URL that failed to load or parse as a Parquet ``rejects``
   table of ``list_name, url, stage, reason``.

Every listed URL ends up exported or rejected, never both.  The review
export also plans each beer's review pages from its pager and can stop at a
byte budget; the budget's running total is computed in blocks of the
frontier order, so no task holds the whole export.

The ``*_tables`` functions return the (rows, rejects) pair lazily; the
``export_*`` functions write them and return the exported rows as read back
from the CSV files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgrid.functions.dates import resolve_review_date
from hopgrid.functions.urls import collapse_slashes
from hopgrid.operators import entities as E
from hopgrid.operators.windows import running_total
from hopgrid.session import materialize, scratch_path
from hopgrid.sources import files
from hopgrid.sources.captures import best_pages, fetched_pages, listed_urls
from hopgrid.sources.csvfiles import (
    csv_line_bytes,
    read_csv_typed,
    text_columns,
    write_csv,
)

REJECT_COLUMNS = ["list_name", "url", "stage", "reason"]
REVIEW_EXPORT_COLUMNS = ["beer_url", "user_url", "score", "rdev", "date", "review", "scrap_time",
                         "review_order", "date_raw"]
# Block sizes of the budget's running total: frontier positions per block of
# beers, and start offsets per block of one beer's pages (4096 pages of 25).
SEQ_BLOCK = 10000
START_BLOCK = 25 * 4096

LIST_KINDS = {"beers": "beer", "breweries": "brewery", "members": "user"}


def _rejects(df: DataFrame, list_name: str, stage: str, reason: Column) -> DataFrame:
    return df.select(F.lit(list_name).alias("list_name"), "url", F.lit(stage).alias("stage"),
                     reason.cast("string").alias("reason"))


def _no_page(listed: DataFrame, pages: DataFrame, list_name: str) -> DataFrame:
    missing = listed.join(pages.select("url"), "url", "left_anti")
    return _rejects(missing, list_name, "fetch", F.lit("no page"))


def listed_pages(frontier: DataFrame, captures: DataFrame, list_name: str) -> tuple[DataFrame, DataFrame]:
    """(listed URLs with ``seq``, their fetched pages).

    A short list is broadcast by Spark, so that only its pages are parsed.
    """
    listed = listed_urls(frontier, list_name).select("url", "seq")
    return listed, fetched_pages(captures, [LIST_KINDS[list_name]], urls=listed)


def stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` below the checkpoint folder and read it back; returns (table, path).

    The staged table cuts the lineage: later actions read it instead of
    re-running the parse, and it survives the loss of the executors that
    computed it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


# ------------------------------------------------------------------ beers

def beer_export_tables(frontier: DataFrame, captures: DataFrame,
                       parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(beer profile rows, rejects) for the ``beers`` list."""
    listed, pages = listed_pages(frontier, captures, "beers")
    p = parsed if parsed is not None else E.parsed_beer_pages(captures, pages)
    rows = E.beer_fields(p).select(*E.BEER_COLUMNS)
    problem = E.profile_problem(p)
    bad = _rejects(p.filter(problem.isNotNull()), "beers", "parse", problem)
    return rows, _no_page(listed, pages, "beers").unionByName(bad)


# ------------------------------------------------------------------ breweries

def brewery_export_tables(frontier: DataFrame, captures: DataFrame,
                          parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(brewery rows, rejects) for the ``breweries`` list; the closing slash is kept as given."""
    listed, pages = listed_pages(frontier, captures, "breweries")
    p = parsed if parsed is not None else E.parsed_brewery_pages(captures, pages)
    rows = E.brewery_fields(p).select(*E.BREWERY_COLUMNS)
    problem = E.profile_problem(p)
    bad = _rejects(p.filter(problem.isNotNull()), "breweries", "parse", problem)
    return rows, _no_page(listed, pages, "breweries").unionByName(bad)


# ------------------------------------------------------------------ members

def user_export_tables(frontier: DataFrame, captures: DataFrame,
                       parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(member profile rows, rejects) for the ``members`` list."""
    listed, pages = listed_pages(frontier, captures, "members")
    p = parsed if parsed is not None else E.parsed_member_pages(captures, pages)
    rows = E.member_fields(p).select(*E.USER_COLUMNS)
    failed = p.filter(F.col("error").isNotNull()).groupBy("url").agg(F.min("error").alias("error"))
    bad = _rejects(failed, "members", "parse", F.col("error"))
    return rows, _no_page(listed, pages, "members").unionByName(bad)


# ------------------------------------------------------------------ reviews

def _pager_reason() -> Column:
    return (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.col("has_content"), F.lit("missing #baContent"))
        .when(~F.col("has_pager_div"), F.lit("missing pager div"))
        .otherwise(F.lit("pager without numeric start"))
    )


def review_export_tables(frontier: DataFrame, captures: DataFrame,
                         parsed_beers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``review_tables`` of the ``beers`` list, with ``parsed_listed_beers`` when the caller has them."""
    pb = parsed_beers if parsed_beers is not None else parsed_listed_beers(frontier, captures)
    return review_tables(listed_urls(frontier, "beers").select("url", "seq"), pb, _parsed_reviews_of(pb, captures))


def _parsed_reviews_of(parsed_beers: DataFrame, captures: DataFrame) -> DataFrame:
    return E.parsed_review_pages(E.planned_captures(captures, E.offsets_from(parsed_beers)))


def review_tables(listed: DataFrame, parsed_beers: DataFrame, parsed_reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(review rows before any budget, rejects) for the beers ``listed`` (``url, seq``).

    The rows carry ``page_url`` and ``seq`` (the beer's first frontier position)
    besides the export columns, for the byte budget.  Rejects
    use the list name ``reviews``: beers without a page or whose pager cannot
    be read, and planned review pages without a page or failing to parse.
    """
    pager_ok = F.col("error").isNull() & F.col("has_content")
    pager_bad = parsed_beers.filter(~pager_ok | E.pager_offset(parsed_beers).isNull())
    offsets = E.offsets_from(parsed_beers).filter(F.col("last_offset").isNotNull()).join(
        listed.select(F.col("url").alias("beer_url"), "seq"), "beer_url")
    planned = E.on_planned_pages(parsed_reviews, offsets)
    rows = E.review_fields(planned, "seq").select(
        "beer_url", "user_url", "score", "rdev",
        resolve_review_date(F.col("date_raw"), F.col("scrap_time")).alias("date"),
        "review", "scrap_time", "review_order", "date_raw",
        F.col("url").alias("page_url"), "seq",
    )
    page_bad = planned.filter(F.col("error").isNotNull() | F.col("start").isNull())
    page_bad = page_bad.groupBy("url").agg(
        F.coalesce(F.min("error"), F.lit("start parameter is not a whole number")).alias("reason")
    )
    plan = E.review_page_frontier(offsets).select(F.col("page_url").alias("url"))
    no_review_page = plan.join(parsed_reviews.select("url"), "url", "left_anti")
    rejects = (
        _no_page(listed, parsed_beers, "reviews")
        .unionByName(_rejects(pager_bad, "reviews", "parse", _pager_reason()))
        .unionByName(_rejects(no_review_page, "reviews", "fetch", F.lit("no page")))
        .unionByName(_rejects(page_bad, "reviews", "parse", F.col("reason")))
    )
    return rows, rejects


def page_sizes(rows: DataFrame) -> DataFrame:
    """``page_url, seq, start, rows, bytes, bytes_before`` for the pages of review rows.

    A page's size is the sum of its rows' CSV line bytes; ``bytes_before`` is
    the total of all pages before it in (beer ``seq``, ``start``) order.  The
    running total has two levels so that no task holds a long stretch of
    pages: beer totals are summed in blocks of ``SEQ_BLOCK`` frontier
    positions, and a beer's pages in blocks of ``START_BLOCK`` start offsets,
    which spreads a beer with very many review pages over many tasks.
    """
    text = rows.select("page_url", F.col("seq").cast("long").alias("seq"),
                       *text_columns(rows, REVIEW_EXPORT_COLUMNS))
    # One row per page; it feeds both levels, so it is computed once.
    pages = materialize(
        text.groupBy("page_url", "seq")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(csv_line_bytes(REVIEW_EXPORT_COLUMNS)).cast("long").alias("bytes"))
        .withColumn("start", E.start_offset(F.col("page_url")))
    )
    beers = pages.groupBy("seq").agg(F.sum("bytes").cast("long").alias("beer_bytes"))
    beers_before = running_total(
        beers, [], ["seq"], F.floor(F.col("seq") / SEQ_BLOCK),
        value=F.col("beer_bytes"), out="beer_before", inclusive=False,
    ).select("seq", "beer_before")
    within = running_total(
        pages, ["seq"], ["start", "page_url"], F.floor(F.col("start") / START_BLOCK),
        value=F.col("bytes"), out="page_before", inclusive=False,
    )
    return within.join(beers_before, "seq", "inner").select(
        "page_url", "seq", "start", "rows", "bytes",
        (F.col("beer_before") + F.col("page_before")).cast("long").alias("bytes_before"),
    )


def export_size_budget(rows: DataFrame, budget: int) -> DataFrame:
    """``page_url, rows, bytes, bytes_before`` for the leading pages within ``budget`` bytes.

    A page is kept when all earlier pages total at most ``budget``, so the
    page that crosses it is kept.  ``budget = 0`` keeps every page.
    """
    if budget < 0:
        raise ValueError("budget must be >= 0")
    sizes = page_sizes(rows)
    if budget > 0:
        sizes = sizes.filter(F.col("bytes_before") <= budget)
    return sizes.select("page_url", "rows", "bytes", F.col("bytes_before").cast("long"))


def within_budget(rows: DataFrame, budget: int) -> DataFrame:
    """The review rows of the pages ``export_size_budget`` keeps (all rows when 0)."""
    if budget == 0:
        return rows
    kept = export_size_budget(rows, budget).select("page_url")
    return rows.join(kept, "page_url", "left_semi")


# ------------------------------------------------------------------ running exports

def _write_export(rows: DataFrame, rejects: DataFrame, out_dir: str, compression: str | None) -> None:
    write_csv(rows, f"{out_dir}/data", compression)
    rejects.select(*REJECT_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/rejects")


def export_beers(frontier: DataFrame, captures: DataFrame, out_dir: str,
                 compression: str | None = "gzip") -> DataFrame:
    """Write the beer export and its rejects below ``out_dir``; return the rows read back."""
    spark = captures.sparkSession
    _, pages = listed_pages(frontier, captures, "beers")
    parsed, tmp = stage(E.parsed_beer_pages(captures, pages), "beer-pages")
    rows, rejects = beer_export_tables(frontier, captures, parsed)
    _write_export(rows, rejects, out_dir, compression)
    files.remove_own(spark, tmp)
    return read_csv_typed(spark, f"{out_dir}/data", rows.schema)


def export_breweries(frontier: DataFrame, captures: DataFrame, out_dir: str,
                     compression: str | None = "gzip") -> DataFrame:
    """Write the brewery export and its rejects below ``out_dir``; return the rows read back."""
    spark = captures.sparkSession
    _, pages = listed_pages(frontier, captures, "breweries")
    parsed, tmp = stage(E.parsed_brewery_pages(captures, pages), "brewery-pages")
    rows, rejects = brewery_export_tables(frontier, captures, parsed)
    _write_export(rows, rejects, out_dir, compression)
    files.remove_own(spark, tmp)
    return read_csv_typed(spark, f"{out_dir}/data", rows.schema)


def export_users(frontier: DataFrame, captures: DataFrame, out_dir: str,
                 compression: str | None = "gzip") -> DataFrame:
    """Write the member export (``extra`` as JSON text) and its rejects; return the rows read back."""
    spark = captures.sparkSession
    _, pages = listed_pages(frontier, captures, "members")
    parsed, tmp = stage(E.parsed_member_pages(captures, pages), "member-pages")
    rows, rejects = user_export_tables(frontier, captures, parsed)
    _write_export(rows, rejects, out_dir, compression)
    files.remove_own(spark, tmp)
    return read_csv_typed(spark, f"{out_dir}/data", rows.schema)


def staged_review_parses(frontier: DataFrame, captures: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Parse the listed beer pages and their planned review pages once each, staged."""
    _, beer_pages = listed_pages(frontier, captures, "beers")
    pb, p1 = stage(E.parsed_beer_pages(captures, beer_pages), "beer-pages")
    pr, p2 = stage(_parsed_reviews_of(pb, captures), "review-pages")
    return pb, pr, [p1, p2]


def export_reviews(frontier: DataFrame, captures: DataFrame, out_dir: str, budget: int = 0,
                   compression: str | None = "gzip") -> DataFrame:
    """Write all review rows of the listed beers (within ``budget`` bytes when > 0) and rejects."""
    spark = captures.sparkSession
    pb, pr, tmp = staged_review_parses(frontier, captures)
    rows, rejects = review_tables(listed_urls(frontier, "beers").select("url", "seq"), pb, pr)
    kept = within_budget(rows, budget).select(*REVIEW_EXPORT_COLUMNS)
    _write_export(kept, rejects, out_dir, compression)
    for path in tmp:
        files.remove_own(spark, path)
    return read_csv_typed(spark, f"{out_dir}/data", kept.schema)


# ------------------------------------------------------------------ run reports

def parsed_listed_beers(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """The parsed pages of the listed beers, computed once (they feed two exports)."""
    _, pages = listed_pages(frontier, captures, "beers")
    return materialize(E.parsed_beer_pages(captures, pages))


def list_rejects(frontier: DataFrame, captures: DataFrame, parsed_beers: DataFrame | None = None) -> DataFrame:
    """Rejects of the beer, brewery and member exports: one row per listed URL that failed."""
    _, beers = beer_export_tables(frontier, captures, parsed_beers)
    _, breweries = brewery_export_tables(frontier, captures)
    _, members = user_export_tables(frontier, captures)
    return beers.unionByName(breweries).unionByName(members).select(*REJECT_COLUMNS)


def reject_table(frontier: DataFrame, captures: DataFrame, out_path: str) -> DataFrame:
    """Write every export's rejects to one Parquet table at ``out_path`` and return it.

    Beer pages are parsed once for the beer export and the review export.
    """
    spark = captures.sparkSession
    pb, pr, tmp = staged_review_parses(frontier, captures)
    _, reviews = review_tables(listed_urls(frontier, "beers").select("url", "seq"), pb, pr)
    (list_rejects(frontier, captures, pb).unionByName(reviews.select(*REJECT_COLUMNS))
     .write.mode("errorifexists").parquet(out_path))
    for path in tmp:
        files.remove_own(spark, path)
    return spark.read.parquet(out_path)


def run_summary(frontier: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row ``requested, processed, failed, share_processed`` for an export run.

    ``requested`` counts distinct (list, normalised URL) pairs of the
    frontier; ``failed`` the rejects among them.
    """
    requested = frontier.select("list_name", collapse_slashes(F.col("url")).alias("url")).distinct()
    failed = rejects.select("list_name", "url").distinct().join(requested, ["list_name", "url"], "left_semi")
    flagged = requested.join(failed.withColumn("_failed", F.lit(1)), ["list_name", "url"], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count("_failed").alias("failed"),
    ).select(
        "requested",
        (F.col("requested") - F.col("failed")).alias("processed"),
        "failed",
        F.when(F.col("requested") > 0, (F.col("requested") - F.col("failed")) / F.col("requested"))
        .alias("share_processed"),
    )


def crawl_run_report(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """Per list: URLs requested, with a page, parsed by the list's reader, rejected, share parsed."""
    listed = listed_urls(frontier).select("list_name", "url")
    pages = best_pages(captures).select("url", "kind")
    with_page = listed.join(pages, "url", "inner")
    parsed = None
    for fn, list_name in ((beer_export_tables, "beers"), (brewery_export_tables, "breweries"),
                          (user_export_tables, "members")):
        rows, _ = fn(frontier, captures)
        key = "beer_url" if list_name == "beers" else ("user_url" if list_name == "members" else "url")
        part = rows.select(F.lit(list_name).alias("list_name"), F.col(key).alias("url"))
        parsed = part if parsed is None else parsed.unionByName(part)
    flags = (
        listed.join(with_page.select("list_name", "url", F.lit(1).alias("_page")), ["list_name", "url"], "left")
        .join(parsed.distinct().withColumn("_parsed", F.lit(1)), ["list_name", "url"], "left")
    )
    return flags.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count("_page").alias("with_page"),
        F.count("_parsed").alias("parsed"),
    ).select(
        "list_name", "requested", "with_page", "parsed",
        (F.col("requested") - F.col("parsed")).alias("rejected"),
        (F.col("parsed") / F.col("requested")).alias("share_processed"),
    )


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name below the checkpoint folder for one export run."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:6]}")
