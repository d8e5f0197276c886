"""The operators of this subpackage applied to a folder of tables.

Every function takes a session and the folder, reads whole tables and returns
the whole result.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgrid.llm import (
    bytepairs, centroids, chat, contamination, lexical, linechunks, packing, simhash, suffixes, tokenfile, toxicity, unigram, vectors,
)
from hopgrid.llm.common import staged
from hopgrid.session import scratch_path
from hopgrid.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the output back and digest each one's turns and generated text."""
    return chat.conversation_digests(chat.format_conversations(conversations))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a text of the benchmark, with the share of its words found."""
    return contamination.contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document as hexadecimal digits, and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), size=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram pieces in every document."""
    vocabulary = unigram.sentencepiece_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return unigram.with_token_counts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files, read them back and describe each document's."""
    docs = read_table(spark, sf_dir, "documents")
    return tokenfile.token_file_digests(docs, _tokenizer("byte_bpe_50k.json"), scratch_path(spark, "token-files"))


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place in a window of 2,048 tokens for every document, near copies and sources kept apart."""
    docs = read_table(spark, sf_dir, "documents")
    # Texts stand for themselves here, as ids can be missing or repeat.
    near = simhash.near_duplicates(docs.select(F.xxhash64("text").alias("doc_id"), "text"), size=3, max_distance=3)
    return pack_documents(docs, clusters=near.select(F.col("doc_id").alias("cluster"), "component_id").distinct())


def pack_documents(docs: DataFrame, capacity: int = 2048, clusters: DataFrame | None = None) -> DataFrame:
    """Pack ``doc_id, text, source`` by token counts.

    Texts with equal hashes are one cluster, or those with equal
    ``component_id`` where ``clusters`` names one for each hash ``cluster``.
    """
    vocabulary = unigram.sentencepiece_vocabulary(_tokenizer("piece_bpe_32k.model"))
    texts = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text")
    counted = unigram.with_token_counts(texts, vocabulary, into="length")
    if clusters is not None:
        counted = staged(counted, "token-counts").join(staged(clusters, "clusters"), "cluster", "left")
        counted = counted.select("doc_id", "source", F.col("component_id").alias("cluster"), "length")
    return packing.pack(counted, capacity)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is toxic, from a model that saw two thirds of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).select(
        "doc_id", (toxicity.remainder(F.col("doc_id")) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and how many lines went."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return linechunks.without_repeated_passages(docs)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of each vector whose id is divisible by 20."""
    held = read_table(spark, sf_dir, "embeddings")
    return vectors.nearest_vectors(held.where("vec_id % 20 = 0"), held, k=20)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    left = suffixes.without_repeats(read_table(spark, sf_dir, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return left.select(
        "doc_id", (F.octet_length("text") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that match each text of the benchmark best, by their terms."""
    return lexical.search(read_table(spark, sf_dir, "benchmark"), read_table(spark, sf_dir, "documents"), k=10)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector of 64 components in one of 8 clusters, after 10 rounds."""
    return centroids.clusters_with_inertia(read_table(spark, sf_dir, "embeddings"), k=8, rounds=10, dimensions=64)


def byte_pair_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the text read back from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    return bytepairs.encoded_and_decoded(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
