"""hopgrid: Spark jobs for beer-review site captures and recommendation quality.

The package turns a fetch log of captured web pages into typed style, beer,
brewery, member and review tables, plans and audits the crawl, exports clean
CSV with a rejects table, attaches coordinates from stored geocoder responses,
and scores ranked recommendation lists (MAP, DCG, NDCG and the exact expected
NDCG of a random order) for any number of members.

Every public job is a plain ``DataFrame -> DataFrame`` function; the modules
are grouped as:

* ``sources``   -- reading tables, resolving URLs to captured pages, CSV
  text and files, and folder commits on the cluster's file system
* ``functions`` -- column expressions (URLs, dates, text) and the per-page
  HTML helper that runs inside executors
* ``operators`` -- extraction, ranking, sampling, geocoding and audit jobs
* ``plans``     -- multi-step jobs: catalog, crawl plan, exports, the
  restartable review export and the beer-profile upsert
* ``streaming`` -- incremental versions of the review and fetch-log jobs
* ``jobs``      -- one function per job over a folder of tables; also run
  from the command line with ``python -m hopgrid JOB INPUT OUTPUT``
"""

BASE_URL = "https://www.brewtally.example"

__all__ = ["BASE_URL"]
