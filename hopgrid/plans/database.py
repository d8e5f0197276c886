"""A linked database of styles, beers, breweries, members and reviews from one crawl.

Six tables and a table of rejected pages are written below a folder and
become visible together (``hopgrid.sources.manifest``).  A run that fails or
is stopped leaves the folder's tables as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgrid import BASE_URL
from hopgrid.functions.dates import resolve_review_date
from hopgrid.functions.urls import member_id
from hopgrid.operators import audit
from hopgrid.operators import entities as E
from hopgrid.operators.extract import pages_of_kind
from hopgrid.plans import catalog as C
from hopgrid.session import materialize, scratch_path
from hopgrid.sources import files, manifest

TABLES = ("styles", "catalog", "beers", "breweries", "members", "reviews")

# Kinds of pages that list the beers of each style, and those of the other tables.
LISTINGS = ("index", "listing")
PROFILES = ("beer", "brewery", "user", "review")


class CountMismatch(Exception):
    """Styles list another number of beers than they declare."""


def _first_number(beer_url: str) -> Column:
    """A beer's brewery id: the first number after ``profile/``; NULL without one."""
    return F.nullif(F.regexp_extract(beer_url, "profile/([0-9]+)", 1), F.lit("")).try_cast("bigint")


def _orphans(table: DataFrame, **references: tuple[Column, DataFrame, str]) -> DataFrame:
    """``rows, orphans`` of ``table``: all rows, and those with a reference that is NULL or leads nowhere.

    Each reference is a value, the table it leads to and the column it must
    match.  Rows are counted per combination of values before the joins, so
    a value that very many rows hold is one row there.
    """
    counted = table.select(*(value.alias(name) for name, (value, _, _) in references.items())).groupBy(*references).agg(
        F.count(F.lit(1)).alias("rows"))
    for name, (_, target, column) in references.items():
        keys = target.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        counted = counted.join(keys.withColumn(f"has_{name}", F.lit(True)), name, "left")
    broken = F.lit(False)
    for name in references:
        broken = broken | F.col(f"has_{name}").isNull()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    return counted.agg(total("rows").alias("rows"), total(F.when(broken, F.col("rows"))).alias("orphans"))


def link_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows, orphans`` of each of the six tables."""
    references = {
        "catalog": {"style": (F.col("style_url"), tables["styles"], "style_url"), "beer": (F.col("beer_url"), tables["beers"], "beer_url")},
        "beers": {"brewery": (_first_number("beer_url"), tables["breweries"], "brewery_id")},
        "reviews": {"beer": (F.col("beer_url"), tables["beers"], "beer_url"), "member": (F.col("user_id"), tables["members"], "user_id")},
    }
    report = None
    for name in TABLES:
        counts = _orphans(tables[name], **references.get(name, {})) if name in references else tables[name].agg(
            F.count(F.lit(1)).alias("rows"), F.lit(0).cast("long").alias("orphans"))
        row = counts.select(F.lit(name).alias("table_name"), "rows", "orphans")
        report = row if report is None else report.unionByName(row)
    return report


def _read_pages(captures: DataFrame, path: str, kinds: tuple[str, ...], base: str) -> dict[str, DataFrame]:
    """The pages of each of ``kinds``, read in one pass over the log and stored at ``path``."""
    read = E.read_log(captures, kinds, base)
    read.write.partitionBy("kind").parquet(path)
    stored = captures.sparkSession.read.schema(read.schema).parquet(path)
    return {kind: pages_of_kind(stored, kind) for kind in kinds}


def harvest_database(captures: DataFrame, folder: str, strict: bool = False, base: str = BASE_URL) -> DataFrame:
    """Build the six tables below ``folder`` and report their rows and broken links.

    Tables of an earlier run are replaced; ``read_table`` reads them.  Pages
    that can't be read go to the table ``rejects``.  With ``strict`` the run
    raises ``CountMismatch``, and writes nothing there, if a style's listing
    pages link another number of beers than the style declares.  Each page is
    parsed once, and rows with broken links stay in their tables.

    One pass over the log reads the pages of all kinds.  A strict run reads
    the index and the listings first, so that it can stop before the rest.
    """
    spark = captures.sparkSession
    before, _ = manifest.latest(spark, folder)
    staged = scratch_path(spark, "pages")

    pages = _read_pages(captures, f"{staged}/first", LISTINGS if strict else LISTINGS + PROFILES, base)
    declared = materialize(E.style_declared_counts(captures, pages["listing"]))
    catalog = materialize(C.beer_catalog(
        captures, base, C.planned_listings(captures, base, declared, pages["index"]), pages["listing"]))
    if strict:
        wrong = audit.catalog_reconciliation(declared, catalog).filter(~F.col("matches")).orderBy("style_url")
        if found := wrong.take(5):
            examples = "; ".join(f"{r['style_url']} declares {r['declared']}, links {r['found']}" for r in found)
            files.remove_own(spark, staged)
            raise CountMismatch(f"{wrong.count()} styles: {examples}")
        pages |= _read_pages(captures, f"{staged}/rest", PROFILES, base)

    beers, breweries = E.parsed_beer_pages(captures, pages["beer"]), E.parsed_brewery_pages(captures, pages["brewery"])
    members = E.parsed_member_pages(captures, pages["user"])
    offsets = E.offsets_from(beers).filter(F.col("last_offset").isNotNull())
    review_pages = E.parsed_review_pages(E.on_planned_pages(E.planned_captures(captures, pages=pages["review"]), offsets))
    tables = {
        "styles": E.style_taxonomy(captures, base, pages["index"]),
        "catalog": catalog.distinct(),
        "beers": E.beer_fields(beers).select(*E.BEER_COLUMNS),
        "breweries": E.brewery_fields(breweries).select(*E.BREWERY_COLUMNS),
        "members": E.member_fields(members).select(*E.USER_COLUMNS),
        "reviews": E.review_fields(review_pages).select(
            *E.REVIEW_COLUMNS, member_id(F.col("user_url")).alias("user_id"),
            resolve_review_date(F.col("date_raw"), F.col("scrap_time")).alias("date")),
    }
    problem = E.profile_problem(beers)
    rejects = {
        "styles": E.style_taxonomy_rejects(captures, base, pages["index"]),
        "catalog": E.style_declared_counts_rejects(captures, pages["listing"]),
        "beers": beers.filter(problem.isNotNull()).select("url", F.lit("parse").alias("stage"), problem.alias("reason")),
        "breweries": E.brewery_problems(breweries), "members": E.member_problems(members), "reviews": E.review_page_problems(review_pages),
    }
    all_rejects = None
    for name, rows in rejects.items():
        rows = rows.select(F.lit(name).alias("table_name"), "url", "stage", "reason")
        all_rejects = rows if all_rejects is None else all_rejects.unionByName(rows)

    run = f"run-{uuid.uuid4().hex[:12]}"
    write = lambda name, rows: rows.write.mode("errorifexists").parquet(f"{folder}/{run}/{name}")
    for name, rows in tables.items():
        write(name, rows)
    write("rejects", all_rejects)
    files.remove_own(spark, staged)
    write("report", link_report({name: spark.read.parquet(f"{folder}/{run}/{name}") for name in TABLES}).coalesce(1))
    manifest.publish(spark, folder, {"run": run}, after=before)
    return read_table(spark, folder, "report")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables that the last whole run wrote below ``folder``, its ``rejects`` or its ``report``."""
    _, content = manifest.latest(spark, folder)
    if not content:
        raise FileNotFoundError(f"no database has been written to {folder}")
    return spark.read.parquet(f"{folder}/{content['run']}/{name}")
