"""Catalog and review collection: index -> listings -> beers -> review pages.

Each level only visits the pages planned from the level before: listing
pages come from the declared counts, beer links from those listing pages,
review pages from each beer page's pager.  Listing and review pages are
parsed where the log is scanned and their rows joined to the plan, so page
bodies are never shuffled; nearly all captured pages are planned ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid import BASE_URL
from hopgrid.functions.urls import join_base
from hopgrid.operators import entities as E
from hopgrid.session import materialize
from hopgrid.sources.captures import best_pages, fetched_pages

CATALOG_COLUMNS = ["beer_url", "style_url", "style", "global_style"]


def planned_listings(captures: DataFrame, base: str = BASE_URL,
                     declared: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Listing URLs of the styles in the taxonomy, from their declared counts.

    ``index`` holds the style index page when the caller has read it.
    """
    taxonomy = E.style_taxonomy(captures, base, index)
    declared = declared if declared is not None else E.style_declared_counts(captures)
    plan = E.listing_page_frontier(declared)
    return plan.join(taxonomy, "style_url", "inner")


def beer_catalog(captures: DataFrame, base: str = BASE_URL, plan: DataFrame | None = None,
                 listings: DataFrame | None = None) -> DataFrame:
    """``beer_url, style_url, style, global_style`` for every beer link on planned listing pages.

    ``plan`` is the result of ``planned_listings`` when the caller has it, and
    ``listings`` holds the listing pages when the caller has read them.
    """
    plan = (plan if plan is not None else planned_listings(captures, base)).select(
        F.col("listing_url").alias("url"), "style_url", "style", "global_style"
    )
    links = E.beer_links(captures, base, listings).withColumnRenamed("listing_url", "url")
    return links.join(plan, "url").select(*CATALOG_COLUMNS)


def beer_catalog_rejects(captures: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Planned listing URLs without a page."""
    plan = planned_listings(captures, base).select(F.col("listing_url").alias("url"))
    pages = best_pages(captures, ["listing"]).select("url")
    return plan.join(pages, "url", "left_anti").select(
        "url", F.lit("fetch").alias("stage"), F.lit("no page").alias("reason")
    )


def reviews_by_beer(captures: DataFrame, parsed_beers: DataFrame | None = None) -> DataFrame:
    """All rating blocks on the planned review pages of every captured beer.

    ``parsed_beers`` is the output of ``parsed_beer_pages`` when the caller has it.
    """
    parsed = parsed_beers if parsed_beers is not None else E.parsed_beer_pages(captures)
    offsets = E.offsets_from(parsed).filter(F.col("last_offset").isNotNull())
    rows = E.parsed_review_pages(E.planned_captures(captures))
    return E.review_fields(E.on_planned_pages(rows, offsets)).select(*E.REVIEW_COLUMNS)


def crawl_plan(captures: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Every URL a full crawl needs, at its lowest level, and whether it has a page.

    Level 1 is the style index; 2 the planned listing pages; 3 the beers of
    the catalog; 4 their planned review pages and brewery pages; 5 the
    members who wrote reviews on level-4 pages.  The levels are fixed by the
    site's structure, so the plan is five joins, not a loop.
    """
    from hopgrid.functions.urls import brewery_url_of_beer

    pages = best_pages(captures).select("url", "kind")
    index_url = base + "/beer/style/"
    spark = captures.sparkSession
    level1 = spark.createDataFrame([(index_url, "index", 1)], "url string, kind string, level int")
    # Counts, catalog and pagers each feed several levels: parse once.
    declared = materialize(E.style_declared_counts(captures))
    level2 = E.listing_page_frontier(declared).select(
        F.col("listing_url").alias("url"), F.lit("listing").alias("kind"), F.lit(2).alias("level")
    )
    catalog = materialize(
        beer_catalog(captures, base, planned_listings(captures, base, declared)).select(F.col("beer_url").alias("url")).distinct())
    level3 = catalog.select("url", F.lit("beer").alias("kind"), F.lit(3).alias("level"))
    beer_pages = fetched_pages(captures, ["beer"], urls=catalog)
    offsets = materialize(E.offsets_from(E.parsed_beer_pages(captures, beer_pages)).filter(
        F.col("last_offset").isNotNull()
    ))
    review_plan = E.review_page_frontier(offsets).select(F.col("page_url").alias("url"))
    level4 = review_plan.select("url", F.lit("review").alias("kind"), F.lit(4).alias("level")).unionByName(
        catalog.select(brewery_url_of_beer(F.col("url"), base).alias("url"))
        .filter(F.col("url").isNotNull())
        .select("url", F.lit("brewery").alias("kind"), F.lit(4).alias("level"))
    )
    reviews = E.review_fields(E.on_planned_pages(E.parsed_review_pages(E.planned_captures(captures)), offsets))
    level5 = reviews.filter(F.col("user_url").isNotNull()).select(
        join_base(base, F.col("user_url")).alias("url"), F.lit("user").alias("kind"), F.lit(5).alias("level")
    )
    everything = level1.unionByName(level2).unionByName(level3).unionByName(level4).unionByName(level5)
    lowest = everything.groupBy("url").agg(F.min_by("kind", "level").alias("kind"), F.min("level").alias("level"))
    return lowest.join(pages.select("url", F.lit(True).alias("has_page")), "url", "left").select(
        "url", "kind", F.col("level").cast("int"), F.coalesce("has_page", F.lit(False)).alias("has_page")
    )


def review_page_coverage(captures: DataFrame, parsed_beers: DataFrame | None = None) -> DataFrame:
    """Per beer with a readable pager: review pages planned, captured and parsed, and rows found.

    ``complete`` is true when every planned page was captured and parsed.
    Pages are counted per beer with partial aggregation, so a beer with very
    many review pages is reduced before the shuffle.
    """
    parsed = parsed_beers if parsed_beers is not None else E.parsed_beer_pages(captures)
    offsets = materialize(E.offsets_from(parsed).filter(F.col("last_offset").isNotNull()))
    # Every page has one row without a position or with position 0.
    page, ok = F.coalesce("pos", F.lit(0)) == 0, F.col("error").isNull()
    found = E.on_planned_pages(E.parsed_review_pages(E.planned_captures(captures)), offsets).groupBy(
        F.col("planned_beer").alias("beer_url")).agg(
        F.count_if(page).alias("captured_pages"), F.count_if(page & ok).alias("parsed_pages"), F.count("pos").alias("rows"))
    return offsets.join(found, "beer_url", "left").select(
        "beer_url",
        F.expr(f"last_offset div {E.PAGE_SIZE} + 1").alias("planned_pages"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("captured_pages", "parsed_pages", "rows")],
    ).withColumn("complete", F.col("parsed_pages") == F.col("planned_pages"))


def build_beer_catalog(captures: DataFrame, rejects_path: str, base: str = BASE_URL) -> DataFrame:
    """The beer catalog, with planned listing URLs that have no page written to ``rejects_path``.

    The listing plan (index and first listing pages parsed) is computed once
    and feeds both the rejects and the catalog.
    """
    plan = materialize(planned_listings(captures, base))
    pages = best_pages(captures, ["listing"], urls=plan.select(F.col("listing_url").alias("url")))
    (plan.select(F.col("listing_url").alias("url"))
     .join(pages.select("url"), "url", "left_anti")
     .select("url", F.lit("fetch").alias("stage"), F.lit("no page").alias("reason"))
     .write.mode("errorifexists").parquet(rejects_path))
    return beer_catalog(captures, base, plan)
