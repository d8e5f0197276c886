"""Extraction jobs: captured pages -> typed style, beer, review, member and brewery tables.

Each job selects the captures of one kind (``fetched_pages``), runs the page
reader of ``pages`` where the log is scanned, keeps each URL's first capture
(``extract_first_records``) and finishes with native column expressions:
casts, regexes, URL building and date resolution.
Every job has a ``*_rejects`` companion with ``url, stage, reason`` rows for
the pages that could not be read.

A plan that needs several of these tables reads the log once (``read_log``)
and gives each job the ``pages`` of its kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgrid import BASE_URL
from hopgrid.functions.dates import resolve_review_date
from hopgrid.functions.text import clean
from hopgrid.functions.urls import (
    brewery_id,
    collapse_slashes,
    join_base,
    member_id,
    strip_query,
    whole_number,
)
from hopgrid.operators import pages as readers
from hopgrid.operators.extract import extract_first_records, extract_records, first_records_by_kind
from hopgrid.sources.captures import fetched_pages

BEER_LINK = r"beer/profile/(.+)/(.+)/$"
DECIMAL = "decimal(7,2)"


def _reject(df: DataFrame, stage: str, reason: Column) -> DataFrame:
    return df.select("url", F.lit(stage).alias("stage"), reason.alias("reason"))


def start_offset(url: Column) -> Column:
    """The ``start`` query parameter as a whole number; 0 when absent, NULL when malformed.

    Read from the text, as crawled URLs may hold characters that no valid URL has.
    """
    found = r"^[^?#]*\?(?:[^#]*&)?start=([^&#]*)"
    return F.when(url.rlike(found), whole_number(F.regexp_extract(url, found, 1))).otherwise(F.lit(0).cast("bigint"))


# ------------------------------------------------------------------ style index

INDEX_FIELDS = "href string, style string, global_style string"


def _is_index(url: Column, base: str) -> Column:
    return url == base + "/beer/style/"


def _index_rows(captures: DataFrame, base: str, pages: DataFrame | None) -> DataFrame:
    pages = pages if pages is not None else fetched_pages(captures, ["index"])
    return extract_first_records(pages.filter(_is_index(F.col("url"), base)), readers.read_style_index, INDEX_FIELDS)


def style_taxonomy(captures: DataFrame, base: str = BASE_URL, pages: DataFrame | None = None) -> DataFrame:
    """``style_url, style, global_style``; a URL listed twice keeps its last occurrence."""
    rows = _index_rows(captures, base, pages).filter(F.col("pos").isNotNull() & F.col("href").isNotNull())
    return (
        rows.select(
            join_base(base, F.col("href")).alias("style_url"),
            F.struct(clean(F.col("style")).alias("style"),
                     clean(F.col("global_style")).alias("global_style")).alias("s"),
            "pos",
        )
        .groupBy("style_url")
        .agg(F.max_by("s", "pos").alias("s"))
        .select("style_url", "s.style", "s.global_style")
    )


def style_taxonomy_rejects(captures: DataFrame, base: str = BASE_URL, pages: DataFrame | None = None) -> DataFrame:
    """The style index page, if it could not be read."""
    rows = _index_rows(captures, base, pages)
    return _reject(rows.filter(F.col("error").isNotNull()), "parse", F.col("error"))


# ------------------------------------------------------------------ listings

def _listing_pages(captures: DataFrame) -> DataFrame:
    return fetched_pages(captures, ["listing"])


def _style_of_listing(url: Column) -> Column:
    before = strip_query(url)
    return F.when(before.endswith("/"), before).otherwise(F.concat(before, F.lit("/")))


LISTING_FIELDS = "header string, href string"


def _listing_records(html: str) -> list[dict]:
    """A listing page's header, then its links."""
    page = readers.read_listing(html)
    return [{"header": page["header"]}, *({"href": h} for h in page["hrefs"])]


def _declared_rows(captures: DataFrame, pages: DataFrame | None) -> DataFrame:
    pages = (pages if pages is not None else _listing_pages(captures)).withColumns(
        {"style_url": _style_of_listing(F.col("url")), "start": start_offset(F.col("url"))}
    ).filter(F.col("start").isNotNull())
    first = pages.groupBy("style_url").agg(F.min(F.struct("start", "url")).alias("first")).select("first.url")
    rows = extract_first_records(
        pages.join(first, "url", "left_semi"),
        lambda html: {"header": readers.read_listing(html)["header"]},
        "header string",
        keep=("url", "fetched_at", "attempt", "style_url"),
    ).filter(F.coalesce("pos", F.lit(0)) == 0)
    digits = F.regexp_replace(F.trim(F.regexp_extract(F.col("header"), r"out of([^)]*)", 1)), ",", "")
    return rows.withColumn(
        "declared", F.when(F.col("header").contains("out of"), whole_number(digits))
    )


def style_declared_counts(captures: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``style_url, declared`` read from each style's listing page with the smallest start."""
    return _declared_rows(captures, pages).filter(F.col("declared").isNotNull()).select("style_url", "declared")


def style_declared_counts_rejects(captures: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    bad = _declared_rows(captures, pages).filter(F.col("declared").isNull())
    return _reject(bad, "parse", F.coalesce(F.col("error"), F.lit("no declared count in listing header")))


def listing_page_frontier(declared: DataFrame, page_size: int = 50) -> DataFrame:
    """``style_url, start, listing_url`` for starts 0, 50, ... strictly below the count."""
    starts = F.when(
        F.col("declared") > 0,
        F.sequence(F.lit(0).cast("bigint"), (F.col("declared") - 1).cast("bigint"), F.lit(page_size).cast("bigint")),
    )
    return declared.select("style_url", F.explode(starts).alias("start")).select(
        "style_url", "start", F.concat("style_url", F.lit("?start="), F.col("start").cast("string")).alias("listing_url")
    )




def beer_links(captures: DataFrame, base: str = BASE_URL, pages: DataFrame | None = None) -> DataFrame:
    """``listing_url, beer_url`` for every beer link on every listing page, repeats kept."""
    rows = extract_first_records(
        pages if pages is not None else _listing_pages(captures),
        lambda html: [{"href": h} for h in readers.read_listing(html)["hrefs"]],
        "href string",
    )
    return rows.filter(F.col("href").rlike(BEER_LINK)).select(
        F.col("url").alias("listing_url"), join_base(base, F.col("href")).alias("beer_url")
    )


# ------------------------------------------------------------------ beer pages

BEER_FIELDS = (
    "name string, image_url string, has_content boolean, added_raw string, brewery string, "
    "brewery_location string, style string, abv_raw string, availability string, notes string, "
    "has_pager_div boolean, pager_has_b boolean, pager_last_href string, pager_has_link boolean, "
    "counts_text string"
)


def parsed_beer_pages(captures: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Raw reader output for each beer's page (``url, fetched_at, attempt`` kept)."""
    pages = pages if pages is not None else fetched_pages(captures, ["beer"])
    return extract_first_records(pages, readers.read_beer, BEER_FIELDS)


def parsed_beer_captures(pages: DataFrame, *also: str) -> DataFrame:
    """``parsed_beer_pages`` for every capture given, not only a beer's first, with the columns ``also``."""
    return extract_records(pages, readers.read_beer, BEER_FIELDS, keep=("url", "fetched_at", "attempt", *also))


def profile_problem(p: DataFrame) -> Column:
    return (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("name").isNull(), F.lit("missing .titleBar h1"))
        .when(F.col("image_url").isNull(), F.lit("missing #baContent image"))
    )


BEER_COLUMNS = ["beer_url", "name", "image_url", "added_by", "added_on", "brewery",
                "brewery_location", "style", "abv", "availability", "notes"]


def beer_fields(parsed: DataFrame, *also: str) -> DataFrame:
    """Typed beer profile columns, and those of ``also``, from ``parsed_beer_pages`` rows that parsed."""
    good = parsed.filter(profile_problem(parsed).isNull())
    return good.select(
        F.col("url").alias("beer_url"),
        clean(F.col("name")).alias("name"),
        clean(F.col("image_url")).alias("image_url"),
        clean(F.nullif(F.regexp_extract(F.col("added_raw"), r"\(Added by: (.+) on \d", 1), F.lit(""))).alias("added_by"),
        F.nullif(F.regexp_extract(F.col("added_raw"), r" on (\d{2}-\d{2}-\d{4})\)", 1), F.lit("")).alias("added_on"),
        clean(F.col("brewery")).alias("brewery"),
        clean(F.col("brewery_location")).alias("brewery_location"),
        clean(F.col("style")).alias("style"),
        clean(F.col("abv_raw")).try_cast(DECIMAL).alias("abv"),
        clean(F.col("availability")).alias("availability"),
        clean(F.col("notes")).alias("notes"),
        "fetched_at",
        "attempt",
        *also,
    )


def beer_profiles(captures: DataFrame) -> DataFrame:
    """One typed profile row per beer page that has a name and an image."""
    return beer_fields(parsed_beer_pages(captures)).select(*BEER_COLUMNS)


def beer_profiles_rejects(captures: DataFrame) -> DataFrame:
    p = parsed_beer_pages(captures)
    return _reject(p.filter(profile_problem(p).isNotNull()), "parse", profile_problem(p))


def pager_offset(p: DataFrame) -> Column:
    start = whole_number(F.nullif(F.regexp_extract(F.col("pager_last_href"), r"start=(\d+)", 1), F.lit("")))
    return (
        F.when(~F.col("has_content") | ~F.col("has_pager_div"), F.lit(None).cast("bigint"))
        .when(~F.col("pager_has_b"), F.lit(0).cast("bigint"))
        .otherwise(start)
    )


def offsets_from(parsed: DataFrame) -> DataFrame:
    """``beer_url, last_offset`` (NULL when the pager cannot be read) for pages with content."""
    return parsed.filter(F.col("error").isNull() & F.col("has_content")).select(
        F.col("url").alias("beer_url"), pager_offset(parsed).alias("last_offset")
    )


def review_last_offsets(captures: DataFrame) -> DataFrame:
    """``beer_url, last_offset``: start of the last review page, 0 without a pager."""
    return offsets_from(parsed_beer_pages(captures)).filter(F.col("last_offset").isNotNull())


def review_last_offsets_rejects(captures: DataFrame) -> DataFrame:
    p = parsed_beer_pages(captures)
    bad = p.filter(F.col("error").isNotNull() | ~F.col("has_content") | pager_offset(p).isNull())
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.col("has_content"), F.lit("missing #baContent"))
        .when(~F.col("has_pager_div"), F.lit("missing pager div"))
        .otherwise(F.lit("pager without numeric start"))
    )
    return _reject(bad, "parse", reason)


def _count_after(label: str) -> tuple[Column, Column]:
    text = F.col("counts_text")
    has = text.contains(label)
    digits = F.regexp_extract(text, label + r"([0-9][0-9,]*)", 1)
    value = F.when(~has, F.lit(0).cast("bigint")).otherwise(
        whole_number(F.nullif(F.regexp_replace(digits, ",", ""), F.lit("")))
    )
    return has, value


def _rating_counts(parsed: DataFrame) -> DataFrame:
    _, ratings = _count_after("Ratings: ")
    _, reviews = _count_after("Reviews: ")
    return parsed.filter(F.col("error").isNull()).select(
        F.col("url").alias("beer_url"),
        F.col("counts_text"),
        F.when(F.col("counts_text").isNotNull(), ratings).alias("nb_ratings"),
        F.when(F.col("counts_text").isNotNull(), reviews).alias("nb_reviews"),
    )


def beer_rating_counts(captures: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """``beer_url, nb_ratings, nb_reviews`` claimed by each beer page; an absent label is 0."""
    c = _rating_counts(parsed if parsed is not None else parsed_beer_pages(captures))
    return c.filter(F.col("nb_ratings").isNotNull() & F.col("nb_reviews").isNotNull()).select(
        "beer_url", "nb_ratings", "nb_reviews"
    )


def rating_count_anomalies(counts: DataFrame) -> DataFrame:
    """Beers whose page claims fewer ratings than written reviews."""
    return counts.filter(F.col("nb_ratings") < F.col("nb_reviews")).select(
        "beer_url", "nb_ratings", "nb_reviews"
    )


# ------------------------------------------------------------------ review pages

REVIEW_FIELDS = "user_url string, score string, rdev string, review string, date_raw string"
REVIEW_COLUMNS = ["beer_url", "user_url", "score", "rdev", "review", "review_order", "date_raw", "scrap_time"]


def review_order_keys(captures: DataFrame) -> DataFrame:
    """``page_url, beer_url, start`` for every captured review URL with a whole-number start."""
    urls = captures.filter(F.col("kind") == "review").select(
        collapse_slashes(F.col("url")).alias("page_url")
    ).distinct()
    return urls.select(
        "page_url", strip_query(F.col("page_url")).alias("beer_url"), start_offset(F.col("page_url")).alias("start")
    ).filter(F.col("start").isNotNull())


def _with_review_keys(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns({"beer_url": strip_query(F.col("url")), "start": start_offset(F.col("url"))})


def parsed_review_pages(pages: DataFrame) -> DataFrame:
    """Reader output for each URL's review page, with ``beer_url`` and ``start``."""
    return _with_review_keys(extract_first_records(pages, readers.read_reviews, REVIEW_FIELDS))


def parsed_review_captures(pages: DataFrame, *also: str) -> DataFrame:
    """``parsed_review_pages`` for every capture given, not only a URL's first, with the columns ``also``."""
    return _with_review_keys(
        extract_records(pages, readers.read_reviews, REVIEW_FIELDS, keep=("url", "fetched_at", "attempt", *also)))


def review_fields(parsed: DataFrame, *also: str) -> DataFrame:
    """Typed review rows (plus ``url`` of the page and the columns ``also``) from ``parsed_review_pages``."""
    rows = parsed.filter(F.col("error").isNull() & F.col("pos").isNotNull() & F.col("start").isNotNull())
    return rows.select(
        "beer_url",
        clean(F.col("user_url")).alias("user_url"),
        clean(F.col("score")).try_cast(DECIMAL).alias("score"),
        clean(F.col("rdev")).try_cast(DECIMAL).alias("rdev"),
        clean(F.col("review")).alias("review"),
        (F.col("start") + F.col("pos")).alias("review_order"),
        clean(F.col("date_raw")).alias("date_raw"),
        F.col("fetched_at").alias("scrap_time"),
        "url",
        "attempt",
        *also,
    )


def review_page_problems(parsed: DataFrame) -> DataFrame:
    """``url, stage, reason`` for review pages that failed to parse."""
    bad = parsed.filter(F.col("error").isNotNull() | F.col("start").isNull())
    reason = F.coalesce(F.col("error"), F.lit("start parameter is not a whole number"))
    return _reject(bad.dropDuplicates(["url"]), "parse", reason)


def review_rows(captures: DataFrame) -> DataFrame:
    """One row per rating block on every captured review page."""
    return review_fields(parsed_review_pages(fetched_pages(captures, ["review"]))).select(*REVIEW_COLUMNS)


def user_keys(reviews: DataFrame) -> DataFrame:
    """``beer_url, review_order, user_url, user_id`` for review rows."""
    return reviews.select("beer_url", "review_order", "user_url", member_id(F.col("user_url")).alias("user_id"))


def review_timestamps(reviews: DataFrame) -> DataFrame:
    """``beer_url, review_order, date_raw, scrap_time, date`` with dates resolved."""
    return reviews.select(
        "beer_url", "review_order", "date_raw", "scrap_time",
        resolve_review_date(F.col("date_raw"), F.col("scrap_time")).alias("date"),
    )


# Reviews on a page; the form of the URLs that a beer's review pages are planned
# under; pages (or blocks of them) that one row of a plan expands into at a time.
PAGE_SIZE = 25
PLANNED_PAGE = r"^(.*)\?hideRatings=N&start=(0|[1-9][0-9]*)$"
PLAN_BLOCK = 1 << 15


def review_page_frontier(offsets: DataFrame) -> DataFrame:
    """``beer_url, start, page_url`` for starts 0, 25, ... up to and including the last offset.

    A beer's plan is cut into blocks that are dealt over the tasks before
    they are expanded, so a beer with very many pages is not one task's work.
    Jobs that only need the planned pages' rows use ``on_planned_pages``.
    """
    plan = offsets.filter(F.col("last_offset") >= 0).select(
        "beer_url", F.expr(f"last_offset div {PAGE_SIZE}").alias("last"), F.lit(0).cast("bigint").alias("page"))
    for block in (PLAN_BLOCK ** 3, PLAN_BLOCK ** 2, PLAN_BLOCK, 1):
        if block == 1:
            plan = plan.repartition("beer_url", "page")
        end = F.least(F.col("last"), F.col("page") + (block * PLAN_BLOCK - 1))
        plan = plan.select("beer_url", "last", F.explode(F.sequence("page", end, F.lit(block).cast("bigint"))).alias("page"))
    return plan.select("beer_url", (F.col("page") * PAGE_SIZE).alias("start")).select(
        "beer_url", "start",
        F.concat("beer_url", F.lit("?hideRatings=N&start="), F.col("start").cast("string")).alias("page_url"),
    )


def planned_beer(url: Column) -> Column:
    """The beer whose plan a review page URL belongs to ('' for URLs of another form)."""
    return F.regexp_extract(url, PLANNED_PAGE, 1)


def planned_captures(captures: DataFrame, beers: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Review captures whose URL has the form of a planned one, of all beers or those of ``beers`` (``beer_url``)."""
    pages = (pages if pages is not None else fetched_pages(captures, ["review"])).filter(F.col("url").rlike(PLANNED_PAGE))
    if beers is None:
        return pages
    return pages.join(beers.select("beer_url"), planned_beer(pages["url"]) == beers["beer_url"], "left_semi")


def on_planned_pages(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """The ``rows`` whose ``url`` is in ``review_page_frontier(offsets)``, with ``planned_beer``
    and the other columns of ``offsets``.

    Tells a planned page by its start offset, so no plan is expanded and a
    pager with an absurd offset costs nothing.
    """
    start = F.regexp_extract("url", PLANNED_PAGE, 2).try_cast("bigint")
    return (
        rows.withColumns({"planned_beer": planned_beer(F.col("url")), "planned_start": start})
        .filter(F.col("planned_start") % PAGE_SIZE == 0)
        .join(offsets.withColumnRenamed("beer_url", "planned_beer"), "planned_beer")
        .filter(F.col("planned_start") <= F.col("last_offset"))
        .drop("planned_start")
    )


# ------------------------------------------------------------------ members

MEMBER_FIELDS = "user_name string, join_date string, label string, value string"
KNOWN_LABELS = {"Gender:": "gender", "Occupation:": "occupation", "Location:": "location", "Birthday:": "birthday"}
DROPPED_LABELS = ("Home page:", "Content:")
USER_COLUMNS = ["user_url", "user_id", "user_name", "join_date", "occupation", "location", "gender",
                "birth_year", "content", "home_page", "extra"]


def _member_records(html: str) -> list[dict]:
    m = readers.read_member(html)
    head = {"user_name": m["user_name"], "join_date": m["join_date"]}
    if not m["pairs"]:
        return [dict(head, label=None, value=None)]
    return [dict(head, **p) for p in m["pairs"]]


def parsed_member_pages(captures: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    pages = pages if pages is not None else fetched_pages(captures, ["user"])
    return extract_first_records(pages, _member_records, MEMBER_FIELDS)


def parsed_member_captures(pages: DataFrame, *also: str) -> DataFrame:
    """``parsed_member_pages`` for every capture given, not only a member's first, with the columns ``also``."""
    return extract_records(pages, _member_records, MEMBER_FIELDS, keep=("url", "fetched_at", "attempt", *also))


def _last_of_each_label(entries: Column) -> Column:
    """A map from sorted (label, pos, value) entries; a label's last value wins."""
    last = F.filter(entries, lambda e, i: ~F.get(entries, i + 1)["label"].eqNullSafe(e["label"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["label"], e["value"])))


def member_fields(parsed: DataFrame, *also: str) -> DataFrame:
    """Typed member profiles, and the columns ``also`` that tell captures apart, from ``parsed_member_pages`` rows that parsed."""
    label, value = F.col("label"), clean(F.col("value"))
    other = label.isNotNull() & ~label.isin(*KNOWN_LABELS, *DROPPED_LABELS)
    wide = parsed.filter(F.col("error").isNull()).groupBy("url", "fetched_at", *also).agg(
        F.first("user_name").alias("user_name"), F.first("join_date").alias("join_date"),
        *[F.max_by(value, F.when(label == known, F.col("pos"))).alias(name) for known, name in KNOWN_LABELS.items()],
        F.array_sort(F.collect_list(F.when(other, F.struct(label, F.col("pos"), value.alias("value"))))).alias("others"),
    ).withColumn("extra", _last_of_each_label(F.col("others")))
    birth = F.nullif(F.regexp_extract(F.col("birthday"), r", (\d+) \(", 1), F.lit(""))
    return wide.select(
        F.col("url").alias("user_url"),
        member_id(F.col("url")).alias("user_id"),
        clean(F.col("user_name")).alias("user_name"),
        clean(F.col("join_date")).alias("join_date"),
        "occupation", "location", "gender",
        whole_number(birth).cast("int").alias("birth_year"),
        F.lit(None).cast("string").alias("content"),
        F.lit(None).cast("string").alias("home_page"),
        "extra",
        "fetched_at",
        *also,
    )


def user_profiles(captures: DataFrame) -> DataFrame:
    """One typed profile row per member page with its heading, join block and info list."""
    return member_fields(parsed_member_pages(captures)).select(*USER_COLUMNS)


def user_attribute_pivot(captures: DataFrame) -> DataFrame:
    """``user_url, gender, occupation, location, birth_year, extra``: last value of a label wins."""
    fields = F.lit(None).cast("string")
    pairs = extract_first_records(fetched_pages(captures, ["user"]), readers.read_member_pairs, "label string, value string")
    return member_fields(pairs.withColumns({"user_name": fields, "join_date": fields})).select(
        "user_url", "gender", "occupation", "location", "birth_year", "extra"
    )


def member_problems(parsed: DataFrame) -> DataFrame:
    return _reject(parsed.filter(F.col("error").isNotNull()).dropDuplicates(["url"]), "parse", F.col("error"))


# ------------------------------------------------------------------ breweries

BREWERY_FIELDS = (
    "name string, image_url string, city string, address string, region string, country string, "
    "postal_code string, phone string, website string"
)
BREWERY_COLUMNS = ["url", "brewery_id", "name", "image_url", "city", "address", "region", "country",
                   "postal_code", "phone", "website"]


def parsed_brewery_pages(captures: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    pages = pages if pages is not None else fetched_pages(captures, ["brewery"])
    return extract_first_records(pages, readers.read_brewery, BREWERY_FIELDS)


def parsed_brewery_captures(pages: DataFrame, *also: str) -> DataFrame:
    """``parsed_brewery_pages`` for every capture given, not only a brewery's first, with the columns ``also``."""
    return extract_records(pages, readers.read_brewery, BREWERY_FIELDS, keep=("url", "fetched_at", "attempt", *also))


def brewery_fields(parsed: DataFrame, *also: str) -> DataFrame:
    """Typed brewery profiles, and the columns ``also``, from ``parsed_brewery_pages`` rows that parsed."""
    good = parsed.filter(profile_problem(parsed).isNull())
    return good.select(
        "url",
        brewery_id(F.col("url")).alias("brewery_id"),
        *[clean(F.col(c)).alias(c) for c in BREWERY_COLUMNS[2:]],
        "fetched_at",
        *also,
    )


def brewery_profiles(captures: DataFrame) -> DataFrame:
    """One typed row per brewery page that has a name and an image."""
    return brewery_fields(parsed_brewery_pages(captures)).select(*BREWERY_COLUMNS)


def brewery_problems(parsed: DataFrame) -> DataFrame:
    return _reject(parsed.filter(profile_problem(parsed).isNotNull()), "parse", profile_problem(parsed))


# ------------------------------------------------------------------ whole logs

# The reader and the fields of each kind of page.
PAGE_READERS = {
    "index": (readers.read_style_index, INDEX_FIELDS),
    "listing": (_listing_records, LISTING_FIELDS),
    "beer": (readers.read_beer, BEER_FIELDS),
    "brewery": (readers.read_brewery, BREWERY_FIELDS),
    "user": (_member_records, MEMBER_FIELDS),
    "review": (readers.read_reviews, REVIEW_FIELDS),
}


def read_log(captures: DataFrame, kinds: Sequence[str] = tuple(PAGE_READERS), base: str = BASE_URL) -> DataFrame:
    """The style index, planned review pages and all other pages of ``kinds``, read in one pass (``first_records_by_kind``)."""
    url, kind = F.col("url"), F.col("kind")
    needed = F.when(kind == "index", _is_index(url, base)).when(kind == "review", url.rlike(PLANNED_PAGE)).otherwise(F.lit(True))
    return first_records_by_kind(fetched_pages(captures, kinds).filter(needed), {k: PAGE_READERS[k] for k in kinds})
