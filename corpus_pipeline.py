"""Clean a corpus of documents and pack it into training windows.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the folder with the tables ``labels`` and
``benchmark``; all but the last return documents with the same columns.
``run`` applies them to the folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgrid.llm import contamination, linechunks, queries, simhash, toxicity
from hopgrid.llm.common import staged
from hopgrid.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    scored = model.score(docs.select(others.alias("row"), "text"))
    columns = (F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones hold; ``n_chars`` follows the text."""
    found = linechunks.without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        found = found.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or one without id if none has any.

    Each row is judged by its own text, so of repeated rows one stays, and of
    two texts under one id only the one that is a duplicate goes.
    """
    numbered = staged(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    groups = simhash.near_duplicates(numbered.select(F.col("number").alias("doc_id"), "row.text"), size=3, max_distance=3)
    ids = numbered.select("number", F.col("row.doc_id").alias("id"))
    kept = groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")).alias("first"))
    return numbered.join(staged(kept.select("first.number"), "kept-documents"), "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training window for every document left."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
