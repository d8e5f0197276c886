"""Streaming jobs end with the batch result, across micro-batches and a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from hopgrid.functions.urls import collapse_slashes
from hopgrid.operators import entities as E
from hopgrid.streaming import captures as S

CHUNKS = 4


def _split_log(folder, sf="0.01"):
    """The capture log cut into files in its own row order (late rows stay last)."""
    table = pq.read_table(os.path.join(data_dir(sf), "captures.parquet"))
    step = -(-table.num_rows // CHUNKS)
    paths = []
    for k in range(CHUNKS):
        path = os.path.join(folder, f"part-{k}.parquet")
        paths.append((path, table.slice(k * step, step)))
    return paths


def _stream_twice(spark, scratch, start, current):
    """Stream the first half of the files, stop, add the rest, restart; return the table."""
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    parts = _split_log(src)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for path, chunk in parts[:2]:
        pq.write_table(chunk, path)
    start(S.capture_stream(spark, src, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    for path, chunk in parts[2:]:
        pq.write_table(chunk, path)
    start(S.capture_stream(spark, src, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    log = os.path.join(sink, "pages") if os.path.isdir(os.path.join(sink, "pages")) else sink
    batches = [n for n in os.listdir(log) if n.startswith("batch_id=")]
    assert len(batches) == CHUNKS
    return current(spark, sink)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compacted_log_reads_its_tail_only(spark, scratch, monkeypatch):
    plain = _rows(_stream_twice(spark, f"{scratch}/plain", S.start_crawl_progress, S.current_crawl_progress))
    monkeypatch.setattr(S, "COMPACT_EVERY", 3)
    assert _rows(_stream_twice(spark, f"{scratch}/compacted", S.start_crawl_progress, S.current_crawl_progress)) == plain
    log, last = S._log(spark, f"{scratch}/compacted/sink")
    assert last == CHUNKS - 1
    assert {name.rsplit("/", 2)[1].split("-")[0] for name in log.inputFiles()} == {"snapshot", f"batch_id={CHUNKS - 1}"}
    S.compact(spark, f"{scratch}/compacted/sink", S.PROGRESS_KEYS, S.PROGRESS_COLUMNS)
    assert _rows(S.current_crawl_progress(spark, f"{scratch}/compacted/sink")) == plain


def test_crawl_progress_stream_equals_batch(spark, scratch):
    got = _stream_twice(spark, scratch, S.start_crawl_progress, S.current_crawl_progress)
    captures = spark.read.parquet(os.path.join(data_dir("0.01"), "captures.parquet"))
    want = (
        captures.dropDuplicates(["url", "fetched_at"])
        .groupBy("kind", F.to_date("fetched_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("url").alias("urls"),
             F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
             F.count(F.when(F.col("status") != 200, 1)).alias("failed"))
    )
    assert _rows(got) == _rows(want)


def test_review_stream_keeps_latest_capture_per_page(spark, scratch):
    got = _stream_twice(spark, scratch, S.start_reviews, S.current_reviews)
    captures = spark.read.parquet(os.path.join(data_dir("0.01"), "captures.parquet"))
    pages = captures.filter((F.col("status") == 200) & (F.col("kind") == "review")).select(
        collapse_slashes(F.col("url")).alias("url"), "fetched_at", "attempt", "html")
    w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), "attempt")
    latest = pages.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    want = E.review_fields(E.parsed_review_pages(latest)).select(*E.REVIEW_COLUMNS)
    assert got.count() == got.select("beer_url", "review_order").distinct().count()
    assert _rows(got) == _rows(want)
