"""Jobs over a folder of tables.

Each function takes a session and the folder holding the input tables
(``<folder>/<name>.parquet``) and returns the job's DataFrame with default
parameters.  They are the entry points a scheduler or notebook calls; the
operators they compose live in ``operators``, ``plans`` and ``streaming``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hopgrid.operators import addressmatch, audience, audit, bestsellers, calibration, effects, entities, geocode, nearest, ranking, recommend, sampling, similar, vocabulary
from hopgrid.operators import pages as page_readers
from hopgrid.operators.extract import extract_first_records as read_first
from hopgrid.operators import frontier as frontier_jobs
from hopgrid.plans import archive, catalog, changes, database, export, history, restartable, upsert
from hopgrid.session import materialize
from hopgrid.sources import captures as capture_source
from hopgrid.sources import csvfiles
from hopgrid.sources.tables import read_table, table_path
from hopgrid.streaming import captures as capture_streams


def _rankings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rankings")


# ------------------------------------------------------------------ rankings

def evaluate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Member count, MAP@10, mean NDCG and the mean NDCG of a random order, in one row."""
    return ranking.evaluate_rankings(_rankings(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision at 10 for every member's list, divided by min(10, list length)."""
    return ranking.average_precision(_rankings(spark, folder), 10)


def mean_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average precision at 10 over all members."""
    return ranking.mean_average_precision(_rankings(spark, folder), 10)


def map_at_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average precision at cutoffs 1, 3, 5, 10 and 20 from one pass."""
    return ranking.map_at_cutoffs(_rankings(spark, folder))


def dcg(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted cumulative gain of each member's list in predicted order."""
    return ranking.dcg(_rankings(spark, folder))


def ideal_dcg(spark: SparkSession, folder: str) -> DataFrame:
    """DCG each member's grades would reach in descending order."""
    return ranking.ideal_dcg(_rankings(spark, folder))


def random_dcg(spark: SparkSession, folder: str) -> DataFrame:
    """Exact expected DCG of each member's list under a uniformly random order."""
    return ranking.random_dcg(_rankings(spark, folder))


def ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """DCG, ideal DCG and their ratio per member (exponential gain)."""
    return ranking.ndcg(_rankings(spark, folder))


def mean_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG over members where the top-ranked item earns its grade."""
    return ranking.mean_ndcg(_rankings(spark, folder))


def mean_random_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean random-order DCG over the ideal DCG with grade gain at rank 1."""
    return ranking.mean_random_ndcg(_rankings(spark, folder))


def running_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative hits per member in predicted rank order, on every row."""
    return ranking.running_hits(_rankings(spark, folder))


def list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's list length on every row of the rankings."""
    return ranking.list_sizes(_rankings(spark, folder))


def top_n_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """The first 10 items of each member's list by supplied rank."""
    return ranking.top_n_per_member(_rankings(spark, folder), 10)


def ranks_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The top 10 items of each member by predicted score, ranked."""
    return ranking.ranks_from_scores(_rankings(spark, folder), 10)


def ideal_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's position when a member's grades are sorted descending."""
    return ranking.ideal_ranks(_rankings(spark, folder))


def validate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: repeated rows, bad grades, duplicate items, rank gaps; valid or not.

    The rows of invalid members are written to a quarantine table below the
    checkpoint folder.
    """
    return ranking.validate_and_quarantine(_rankings(spark, folder),
                                           export.fresh_run_dir(spark, "quarantine"))


def ranking_metrics_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """Every ranking metric of a member in one row, with the random-order baseline."""
    return ranking.ranking_metrics_per_member(_rankings(spark, folder))


def ndcg_by_list_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG against random-order NDCG by band of list length."""
    return ranking.ndcg_by_list_length(_rankings(spark, folder))


def approx_mean_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """MAP@10 and mean NDCG from a hash sample of members, within 0.01 with probability 0.99."""
    return sampling.approx_mean_ndcg(_rankings(spark, folder))


def compare_with_bestsellers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG of the recommended order and of plain best-seller order, and how certain their difference is."""
    return bestsellers.compare_with_bestsellers(_rankings(spark, folder))


def purchase_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of recommender scores with their purchase probability, which rises with the score."""
    return calibration.purchase_probability(_rankings(spark, folder))


# ------------------------------------------------------------------ pages

def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every link of every captured page (its best capture), via the generic page reader."""
    pages = capture_source.fetched_pages(_captures(spark, folder))
    return read_first(pages, page_readers.read_links, "href string, text string",
                      keep=("url", "kind", "fetched_at", "attempt")).drop("fetched_at", "attempt")


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed URL with its page body, or NULLs when it has no usable capture."""
    return capture_source.page_scan(read_table(spark, folder, "frontier"), _captures(spark, folder))


def url_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each captured URL is reachable: a 200 at its first or second attempt."""
    return audit.url_availability(_captures(spark, folder))


def style_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """One row per style of the style index page, with its parent group."""
    return entities.style_taxonomy(_captures(spark, folder))


def style_declared_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of beers each style's first listing page claims."""
    return entities.style_declared_counts(_captures(spark, folder))


def declared_beer_total(spark: SparkSession, folder: str) -> DataFrame:
    """The total number of beers all styles claim."""
    return audit.declared_beer_total(entities.style_declared_counts(_captures(spark, folder)))


def listing_page_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing page URL a style needs, from its declared count."""
    return entities.listing_page_frontier(entities.style_declared_counts(_captures(spark, folder)))


def beer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every beer link on every captured listing page, repeats kept."""
    return entities.beer_links(_captures(spark, folder))


def beer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every beer link on the planned listing pages, with its style and group.

    Planned listing URLs without a page are written to a rejects table below
    the checkpoint folder.
    """
    return catalog.build_beer_catalog(_captures(spark, folder), export.fresh_run_dir(spark, "catalog-rejects"))


def catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per style, beer links found against the count it declares."""
    cap = _captures(spark, folder)
    declared = materialize(entities.style_declared_counts(cap))
    found = catalog.beer_catalog(cap, plan=catalog.planned_listings(cap, declared=declared))
    return audit.catalog_reconciliation(declared, found)


def review_last_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Start offset of each beer's last review page (0 without a pager)."""
    return entities.review_last_offsets(_captures(spark, folder))


def review_page_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Every review page URL of each beer, from its last offset."""
    return entities.review_page_frontier(entities.review_last_offsets(_captures(spark, folder)))


def beer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One typed profile row per captured beer page."""
    return entities.beer_profiles(_captures(spark, folder))


def beer_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of ratings and written reviews each beer page claims."""
    return entities.beer_rating_counts(_captures(spark, folder))


def rating_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Beers whose page claims fewer ratings than written reviews."""
    return entities.rating_count_anomalies(entities.beer_rating_counts(_captures(spark, folder)))


def review_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each captured review page keyed by beer URL and start offset."""
    return entities.review_order_keys(_captures(spark, folder))


def review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rating block on every captured review page."""
    return entities.review_rows(_captures(spark, folder))


def user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric member id of every extracted review row."""
    return entities.user_keys(entities.review_rows(_captures(spark, folder)))


def review_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Review date strings resolved against each page's capture time."""
    return entities.review_timestamps(entities.review_rows(_captures(spark, folder)))


def reviews_by_beer(spark: SparkSession, folder: str) -> DataFrame:
    """All rating blocks on the planned review pages of every captured beer."""
    return catalog.reviews_by_beer(_captures(spark, folder))


def beer_review_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each beer's extracted ratings and reviews against the counts its page claims."""
    cap = _captures(spark, folder)
    parsed = materialize(entities.parsed_beer_pages(cap))
    return audit.beer_review_reconciliation(entities.beer_rating_counts(cap, parsed),
                                            catalog.reviews_by_beer(cap, parsed))


def member_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: reviews, beers, reviews with text, mean score, first and last date."""
    return audit.member_review_activity(catalog.reviews_by_beer(_captures(spark, folder)))


def style_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per style: beers catalogued, beers rated, ratings and mean score."""
    cap = _captures(spark, folder)
    return audit.style_score_summary(catalog.beer_catalog(cap), catalog.reviews_by_beer(cap))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile score per beer."""
    return audit.approx_score_quantiles(catalog.reviews_by_beer(_captures(spark, folder)))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct reviewers per style."""
    cap = _captures(spark, folder)
    return audit.approx_distinct_reviewers(catalog.beer_catalog(cap), catalog.reviews_by_beer(cap))


def review_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per beer: review pages planned, captured and parsed, and rows found."""
    return catalog.review_page_coverage(_captures(spark, folder))


def brewery_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per brewery: profile, coordinates, beers catalogued and rated, ratings, mean score."""
    cap = _captures(spark, folder)
    breweries = materialize(entities.brewery_profiles(cap))
    coordinates = geocode.brewery_coordinates(breweries, read_table(spark, folder, "geocoder_responses"))
    return audit.brewery_catalog_summary(catalog.beer_catalog(cap), catalog.reviews_by_beer(cap),
                                         breweries, coordinates)


def beer_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per beer: spread of scores and mean absolute rating deviation."""
    return audit.beer_rating_spread(catalog.reviews_by_beer(_captures(spark, folder)))


def brewery_geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per brewery country: breweries with a request, a stored response and coordinates."""
    breweries = materialize(entities.brewery_profiles(_captures(spark, folder)))
    coordinates = geocode.brewery_coordinates(breweries, read_table(spark, folder, "geocoder_responses"))
    return audit.brewery_geocode_coverage(coordinates, breweries)


def beer_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per beer and week of the review date: ratings, written reviews and mean score."""
    return audit.beer_score_trend(catalog.reviews_by_beer(_captures(spark, folder)))


def member_style_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and style: ratings and mean score against the style's mean."""
    cap = _captures(spark, folder)
    return audit.member_style_preferences(catalog.beer_catalog(cap), catalog.reviews_by_beer(cap))


def recommend_beers(spark: SparkSession, folder: str, cutoff: str = "2014-09-01 00:00:00", n: int = 10) -> DataFrame:
    """Each member's ``n`` best beers not yet rated, learned from ratings before ``cutoff``, with later ratings as outcomes."""
    return recommend.recommend_beers(recommend.member_ratings(catalog.reviews_by_beer(_captures(spark, folder))), cutoff, n)


def beer_adjusted_scores(spark: SparkSession, folder: str, regularisation: float = 10.0) -> DataFrame:
    """Per beer: ratings, mean score, and the score corrected for how its reviewers rate in general."""
    reviews = catalog.reviews_by_beer(_captures(spark, folder))
    return effects.adjusted_scores(recommend.member_ratings(reviews), regularisation)


def similar_beers(spark: SparkSession, folder: str, n: int = 10, least_common: int = 3) -> DataFrame:
    """The ``n`` beers most like each beer in taste, by at least ``least_common`` members who rated both."""
    reviews = catalog.reviews_by_beer(_captures(spark, folder))
    return similar.similar_beers(recommend.member_ratings(reviews), n, least_common)


def review_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's latest rating of each beer over all crawls, with the times it was first and last seen."""
    return archive.review_archive(_captures(spark, folder))


def match_brewery_addresses(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """The captured brewery whose address shares most words with each given address, if ``least`` of them or more."""
    return addressmatch.match_brewery_addresses(
        read_table(spark, folder, "addresses"), entities.brewery_profiles(_captures(spark, folder)), least)


def style_vocabulary(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` words per style that set its reviews apart from all others."""
    cap = _captures(spark, folder)
    return vocabulary.style_vocabulary(catalog.beer_catalog(cap), materialize(catalog.reviews_by_beer(cap).select("beer_url", "review")), n)


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first rating: how many members still rate beers in each later month."""
    return audience.member_retention(materialize(recommend.member_ratings(catalog.reviews_by_beer(_captures(spark, folder)))))


def style_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Per style, gender and decade of birth: members, ratings, mean score and affinity to the style."""
    cap = _captures(spark, folder)
    ratings = materialize(recommend.member_ratings(catalog.reviews_by_beer(cap)))
    return audience.style_audience(materialize(catalog.beer_catalog(cap)), ratings, materialize(entities.user_profiles(cap)))


def beer_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each beer's profile, with the time span in which it was current."""
    return history.beer_profile_history(_captures(spark, folder))


def harvest_database(spark: SparkSession, folder: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Six linked tables from the crawl, written below ``target`` (by default a fresh folder); rows and broken links of each."""
    return database.harvest_database(_captures(spark, folder), target or export.fresh_run_dir(spark, "database"), strict)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One typed profile row per captured member page."""
    return entities.user_profiles(_captures(spark, folder))


def user_attribute_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Member profile labels as one wide row per member; unknown labels in a map."""
    return entities.user_attribute_pivot(_captures(spark, folder))


def brewery_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per captured brewery page."""
    return entities.brewery_profiles(_captures(spark, folder))


def crawl_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL a full crawl needs, level by level, and whether it was captured."""
    return catalog.crawl_plan(_captures(spark, folder))


# ------------------------------------------------------------------ frontier

def brewery_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """The brewery page URL of each listed beer."""
    return frontier_jobs.brewery_frontier(read_table(spark, folder, "frontier"))


def brewery_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric id of each listed brewery URL."""
    return frontier_jobs.brewery_keys(read_table(spark, folder, "frontier"))


# ------------------------------------------------------------------ geocoding

def geocode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoder request URL of every address (Google, Mapbox map id or API key)."""
    return geocode.geocode_requests(read_table(spark, folder, "addresses"))


def geocode_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude of the first candidate of each stored response."""
    return geocode.geocode_coordinates(read_table(spark, folder, "geocoder_responses"))


def geocode_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Request URL and coordinates of every address from the stored responses."""
    return geocode.geocode_addresses(
        read_table(spark, folder, "addresses"), read_table(spark, folder, "geocoder_responses")
    )


def brewery_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every captured brewery from the stored Google responses."""
    return geocode.brewery_coordinates(
        entities.brewery_profiles(_captures(spark, folder)), read_table(spark, folder, "geocoder_responses")
    )


def nearest_breweries(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` breweries nearest to every geocoded address, with their distances."""
    return nearest.nearest_breweries(geocode_addresses(spark, folder), brewery_coordinates(spark, folder), n)


# ------------------------------------------------------------------ exports
#
# Each export run writes below a fresh folder of the shared checkpoint folder
# (``spark.checkpoint.dir``); the returned DataFrame reads the written files.

def _frontier(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frontier")


def export_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows as export text: outer white space stripped, NULL as ''."""
    return csvfiles.export_text(entities.review_rows(_captures(spark, folder)))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows written as gzip CSV and read back as text."""
    rows = entities.review_rows(_captures(spark, folder))
    out = export.fresh_run_dir(spark, "csv-export")
    csvfiles.write_csv(rows, out)
    return csvfiles.read_csv_text(spark, out, rows.columns)


def export_beers(spark: SparkSession, folder: str) -> DataFrame:
    """Listed beers exported as gzip CSV, with a rejects table; returns the rows read back."""
    return export.export_beers(_frontier(spark, folder), _captures(spark, folder),
                               export.fresh_run_dir(spark, "export-beers"))


def export_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """Listed breweries exported as gzip CSV, with a rejects table; returns the rows read back."""
    return export.export_breweries(_frontier(spark, folder), _captures(spark, folder),
                                   export.fresh_run_dir(spark, "export-breweries"))


def export_users(spark: SparkSession, folder: str) -> DataFrame:
    """Listed members exported as gzip CSV, with a rejects table; returns the rows read back."""
    return export.export_users(_frontier(spark, folder), _captures(spark, folder),
                               export.fresh_run_dir(spark, "export-users"))


def export_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """All review rows of the listed beers exported as gzip CSV, with rejects."""
    return export.export_reviews(_frontier(spark, folder), _captures(spark, folder),
                                 export.fresh_run_dir(spark, "export-reviews"))


def export_size_budget(spark: SparkSession, folder: str, budget: int = 0) -> DataFrame:
    """The leading review pages of the export within ``budget`` bytes of CSV (0: no limit), with their sizes."""
    frontier, cap = _frontier(spark, folder), _captures(spark, folder)
    rows, _ = export.review_export_tables(frontier, cap, parsed_beers=export.parsed_listed_beers(frontier, cap))
    return export.export_size_budget(rows, budget)


def reject_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL the exports could not load or parse, written as one table."""
    return export.reject_table(_frontier(spark, folder), _captures(spark, folder),
                               export.fresh_run_dir(spark, "rejects"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """URLs requested, processed and failed by an export run, in one row."""
    frontier, cap = _frontier(spark, folder), _captures(spark, folder)
    return export.run_summary(frontier, export.list_rejects(frontier, cap))


def crawl_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per frontier list: URLs requested, with a page, parsed, rejected, share parsed."""
    return export.crawl_run_report(_frontier(spark, folder), _captures(spark, folder))


def export_reviews_restartable(spark: SparkSession, folder: str) -> DataFrame:
    """The review export run in committed steps, so a stopped run can resume."""
    return restartable.export_reviews_restartable(
        _frontier(spark, folder), _captures(spark, folder),
        export.fresh_run_dir(spark, "export-reviews-restartable"),
    )


def export_changes(spark: SparkSession, folder: str, target: str | None = None,
                   since: datetime = datetime(2014, 9, 15), until: datetime | None = None) -> DataFrame:
    """Beers, breweries and members that changed after ``since``, written below ``target`` (by default a fresh folder)."""
    return changes.export_changes(_captures(spark, folder), target or export.fresh_run_dir(spark, "changes"), since, until)


# ------------------------------------------------------------------ incremental tables

def beer_profiles_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Beer captures merged week by week (by ``fetched_at``) into a fresh beers table."""
    return upsert.merge_by_week(_captures(spark, folder), export.fresh_run_dir(spark, "beers-table"))


# ------------------------------------------------------------------ streams
#
# Each job streams the capture log from its file(s) until everything present
# is processed (``availableNow``), then returns the maintained table.  The
# sink and the stream checkpoint live below the shared checkpoint folder.

# Files of the capture log per micro-batch: a large backlog is worked off in
# bounded batches; results do not depend on where batches are cut.
STREAM_FILES_PER_TRIGGER = 1000


def _stream_run(spark: SparkSession, folder: str, name: str):
    run = export.fresh_run_dir(spark, name)
    stream = capture_streams.capture_stream(spark, table_path(folder, "captures"),
                                            max_files_per_trigger=STREAM_FILES_PER_TRIGGER)
    return run, stream


def streaming_url_availability(spark: SparkSession, folder: str) -> DataFrame:
    """URL reachability maintained from the capture log read as a stream."""
    run, stream = _stream_run(spark, folder, "stream-availability")
    capture_streams.start_url_availability(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return capture_streams.current_url_availability(spark, f"{run}/table")


def streaming_crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fetches, URLs, successes and failures per page kind, from a stream."""
    run, stream = _stream_run(spark, folder, "stream-progress")
    capture_streams.start_crawl_progress(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return capture_streams.current_crawl_progress(spark, f"{run}/table")


def streaming_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review table kept current from review page captures read as a stream."""
    run, stream = _stream_run(spark, folder, "stream-reviews")
    capture_streams.start_reviews(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return capture_streams.current_reviews(spark, f"{run}/table")
