"""Incremental jobs over a stream of captures.

The capture log arrives as Parquet files; ``capture_stream`` reads them as a
Structured Streaming source in file order.  Late rows are never dropped (no
watermark), because every job here must end with exactly the result of the
batch job over the whole log.

Sinks are *update logs*: each micro-batch writes its changed rows to a
staging folder that is renamed to ``<sink>/batch_id=<n>`` once written.  A
micro-batch replayed after a restart finds its folder committed and skips
the write, so nothing is lost or written twice; the current table is the
latest row per key over the committed batches.  Writes cost the size of the
batch, not of the table.  Every ``COMPACT_EVERY`` batches the log's latest rows
are merged into a snapshot, published by a manifest, and readers take it and
the few batches since, so reading doesn't cost the whole history.

* ``url_availability`` -- a streaming aggregation per URL (update mode);
* ``crawl_progress`` -- a streaming aggregation per (kind, day, URL) whose
  sets of fetch times make exact repeats count once; the daily totals are
  summed from the latest per-URL rows;
* ``reviews`` -- each micro-batch parses its review pages; the current
  table keeps, per page, the rows of its latest status-200 capture.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopgrid.operators import audit
from hopgrid.operators import entities as E
from hopgrid.sources import files, manifest
from hopgrid.sources.captures import fetched_pages


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The capture log at ``path`` (a Parquet file or folder) as a streaming DataFrame.

    A file source watches a folder; a single file is streamed as the one
    matching file of its folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


# ------------------------------------------------------------------ update-log sink

def commit_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<sink>/batch_id=<n>`` exactly once."""
    spark = df.sparkSession
    final = f"{sink}/batch_id={batch_id}"
    if files.exists(spark, final):
        return
    staging = f"{sink}/_staging/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    if not files.rename(spark, staging, final) and not files.exists(spark, final):
        raise RuntimeError(f"could not commit batch {batch_id} to {sink}")


def _log(spark: SparkSession, sink: str) -> tuple[DataFrame | None, int]:
    """The rows to read with their ``batch_id``, a snapshot and the batches after it, and the last batch's number."""
    _, compacted = manifest.latest(spark, f"{sink}/_compacted")
    last = compacted.get("through", -1)
    found = [spark.read.parquet(f"{sink}/_compacted/{compacted['snapshot']}")] if compacted else []
    numbers = sorted(int(n[len("batch_id="):]) for n in files.child_names(spark, sink) if n.startswith("batch_id="))
    if tail := [n for n in numbers if n > last]:
        found.append(spark.read.option("basePath", sink).parquet(*(f"{sink}/batch_id={n}" for n in tail)))
        last = tail[-1]
    return (found[0] if len(found) == 1 else found[0].unionByName(found[1])) if found else None, last


def _latest(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return log.groupBy(*keys).agg(F.max_by(F.struct(*columns, "batch_id"), "batch_id").alias("r")).select(
        *keys, *(F.col(f"r.{c}") for c in (*columns, "batch_id") if c not in keys))


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    """Per key, the row of the highest committed batch; None before any batch."""
    log, _ = _log(spark, sink)
    return None if log is None else _latest(log, keys, columns).drop("batch_id")


#: Batches after which a log's latest rows are merged.
COMPACT_EVERY = 50


def compact(spark: SparkSession, sink: str, keys: Sequence[str], columns: Sequence[str]) -> None:
    """Merge the latest rows of the log into a snapshot.

    A compaction that is stopped leaves the log as it was.  Batches that a
    snapshot covers are not deleted; remove them when no reader uses them.
    """
    before, _ = manifest.latest(spark, f"{sink}/_compacted")
    log, last = _log(spark, sink)
    if log is not None:
        snapshot = f"snapshot-{uuid.uuid4().hex[:12]}"
        _latest(log, keys, columns).write.parquet(f"{sink}/_compacted/{snapshot}")
        manifest.publish(spark, f"{sink}/_compacted", {"snapshot": snapshot, "through": last}, after=before)


def _commit_and_compact(df: DataFrame, sink: str, batch_id: int, keys: Sequence[str], columns: Sequence[str]) -> None:
    commit_batch(df, sink, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        compact(df.sparkSession, sink, keys, columns)


def _run(stream_df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ url availability

AVAILABILITY_COLUMNS = ["url", "reachable", "attempts", "last_status", "first_fetched_at"]


def availability_updates(captures: DataFrame) -> DataFrame:
    """Streaming aggregation per stored URL; exact repeats change no aggregate."""
    return captures.groupBy("url").agg(
        F.bool_or(F.col("attempt").isin(1, 2) & (F.col("status") == 200)).alias("reachable"),
        F.size(F.collect_set("attempt")).cast("long").alias("attempts"),
        F.max_by("status", F.struct("attempt", "fetched_at")).alias("last_status"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def start_url_availability(captures: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep URL reachability at ``sink`` current from a capture stream."""
    return _run(availability_updates(captures), lambda df, n: _commit_and_compact(df, sink, n, ["url"], AVAILABILITY_COLUMNS), checkpoint,
                output_mode="update", available_now=available_now)


def current_url_availability(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_rows(spark, sink, ["url"], AVAILABILITY_COLUMNS)


# ------------------------------------------------------------------ crawl progress

PROGRESS_KEYS = ["kind", "day", "url"]
PROGRESS_COLUMNS = [*PROGRESS_KEYS, "fetches", "ok"]


def progress_updates(captures: DataFrame) -> DataFrame:
    """Streaming aggregation per (kind, day, url): distinct fetch times, all and status 200."""
    return captures.groupBy("kind", F.to_date("fetched_at").alias("day"), "url").agg(
        F.collect_set("fetched_at").alias("fetches"),
        F.collect_set(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("ok"),
    ).select("kind", "day", "url", F.size("fetches").cast("long").alias("fetches"),
             F.size("ok").cast("long").alias("ok"))


def start_crawl_progress(captures: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-URL daily fetch counts at ``sink`` current from a capture stream."""
    return _run(progress_updates(captures), lambda df, n: _commit_and_compact(df, sink, n, PROGRESS_KEYS, PROGRESS_COLUMNS), checkpoint,
                output_mode="update", available_now=available_now)


def current_crawl_progress(spark: SparkSession, sink: str) -> DataFrame | None:
    """``kind, day, fetches, urls, ok, failed`` from the latest per-URL counts."""
    per_url = latest_rows(spark, sink, PROGRESS_KEYS, PROGRESS_COLUMNS)
    if per_url is None:
        return None
    return per_url.groupBy("kind", "day").agg(
        F.sum("fetches").cast("long").alias("fetches"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("ok").cast("long").alias("ok"),
    ).select("kind", "day", "fetches", "urls", "ok", (F.col("fetches") - F.col("ok")).alias("failed"))


# ------------------------------------------------------------------ reviews

def _review_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    parsed = E.parsed_review_captures(fetched_pages(batch, ["review"])).dropDuplicates(
        ["url", "fetched_at", "attempt", "pos"])
    staged = f"{sink}/_parsed/{batch_id}-{uuid.uuid4().hex[:12]}"
    parsed.write.parquet(staged)
    p = batch.sparkSession.read.parquet(staged)
    commit_batch(
        p.select("url", "fetched_at", "attempt",
                 (F.col("error").isNotNull() | F.col("start").isNull()).alias("failed")).distinct(),
        f"{sink}/pages", batch_id,
    )
    commit_batch(E.review_fields(p), f"{sink}/rows", batch_id)
    commit_batch(E.review_page_problems(p), f"{sink}/rejects", batch_id)
    files.remove_own(batch.sparkSession, staged)


def start_reviews(captures: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the review table at ``sink`` current from a capture stream."""
    return _run(captures, lambda df, n: _review_batch(df, sink, n), checkpoint, available_now=available_now)


def current_reviews(spark: SparkSession, sink: str) -> DataFrame | None:
    """Per review page, the rows of its latest status-200 capture (ties: lowest attempt)."""
    if not files.child_names(spark, f"{sink}/pages"):
        return None
    pages = spark.read.parquet(f"{sink}/pages")
    winner = pages.groupBy("url").agg(
        F.max(F.struct(F.col("fetched_at"), (-F.col("attempt")).alias("neg_attempt"))).alias("w")
    ).select("url", F.col("w.fetched_at").alias("fetched_at"), (-F.col("w.neg_attempt")).alias("attempt"))
    rows = spark.read.parquet(f"{sink}/rows").withColumnRenamed("scrap_time", "fetched_at")
    kept = rows.join(winner, ["url", "fetched_at", "attempt"], "left_semi").withColumnRenamed(
        "fetched_at", "scrap_time")
    return kept.dropDuplicates(["beer_url", "review_order"]).select(*E.REVIEW_COLUMNS)


def current_review_rejects(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/rejects").select("url", "stage", "reason").distinct()


# Reference SQL (DuckDB, over a view ``captures``) for the results the two
# streaming aggregates must end with.
URL_AVAILABILITY_SQL = audit.URL_AVAILABILITY_SQL

CRAWL_PROGRESS_SQL = """
SELECT kind, CAST(fetched_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(DISTINCT url) AS BIGINT) AS urls,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS failed
FROM (SELECT DISTINCT url, fetched_at, kind, status FROM captures) AS fetches
GROUP BY kind, CAST(fetched_at AS DATE)
"""
