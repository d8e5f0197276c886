"""Ranked search, centroid clustering and byte-level BPE against plain versions; all rows are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgrid.llm import bytepairs, centroids, lexical

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return bytepairs.Codec(file.read())


@pytest.fixture(scope="module")
def reference(codec):
    return tiktoken.Encoding("own", pat_str=bytepairs.WORDS, mergeable_ranks=codec.ranks, special_tokens={})


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


ODD_TEXTS = [
    None, "", " ", "  a", "\n\n a\x00b", "a" * 5000, " " * 3000, "ab" * 120, "".join(map(chr, range(1, 0x800))), "it's 'll 　 \x1c y\x85 z",
    "<|endoftext|>", "漢字かな交じり文" * 40, "🍺" * 70,
]


def test_token_ids_equal_those_of_the_tokenizer_library(codec, reference):
    found = codec.encode(ODD_TEXTS)
    assert found == [as_bytes(reference.encode_ordinary(text or "")) for text in ODD_TEXTS]
    assert codec.decode(found) == [(text or "").encode() for text in ODD_TEXTS]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'sab1é漢"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=5))
def test_any_text_is_read_back(codec, reference, texts):
    found = codec.encode(texts)
    assert found == [as_bytes(reference.encode_ordinary(text)) for text in texts]
    assert codec.decode(found) == [text.encode() for text in texts]


def test_queries_and_heap_contract_alike(codec):
    chosen = random.Random(5)
    words = ["".join(chosen.choices("etaoin", k=n)).encode() for n in range(1, 120)]
    assert list(codec._query(words)) == [as_bytes(codec._contract(word)) for word in words]


def test_tokens_of_a_table_keep_other_columns(spark):
    rows = [(1, "One text.", "x", 1), (1, "One text.", "x", 1), (2, None, None, 2), (None, "", "y", 3), (3, "long words " * 50_000, "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, `a.b` int")
    found = bytepairs.decoded(bytepairs.encoded(docs, RANKS), RANKS)
    assert sorted(found.columns) == ["a.b", "decoded", "doc_id", "ids", "text"]
    assert sorted((r["a.b"], bytes(r["decoded"]).decode()) for r in found.collect()) == sorted((r[3], r[1] or "") for r in rows)
    both = bytepairs.encoded_and_decoded(docs, RANKS)
    assert both.exceptAll(found.select(*(f"`{c}`" for c in both.columns))).count() == 0
    assert bytepairs.encoded_and_decoded(docs.limit(0), RANKS).count() == 0


def plain_search(items, docs, k):
    """Scores of every document for every item, straight from the definition."""
    split = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = [(i, Counter(w.translate(lower) for w in split.findall(text or ""))) for i, text in docs]
    counted = [(i, words) for i, words in counted if words]
    total = sum(sum(words.values()) for _, words in counted)
    holding = Counter(word for _, words in counted for word in words)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, words in counted:
            m = 25 + 75 * sum(words.values()) * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 8 * m))
                for w in (w.translate(lower) for w in split.findall(text or "")) if w in words
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    chosen = random.Random(11)
    word = lambda: f"w{int(chosen.expovariate(0.06))}"
    docs = [(n, " ".join(word() for _ in range(chosen.choice([1, 5, 40, 300])))) for n in range(900)]
    docs += [(900, None), (901, ""), (902, "W1 w1,É É_é"), (902, "W1 w1,É É_é"), (None, "w1 w2 w3"), (903, "w7 " * 50_000), (904, "-- !")]
    items = [(n, " ".join(word() for _ in range(chosen.choice([1, 8, 60])))) for n in range(40)] + [(98, "é É"), (99, None), (100, "unheard of")]
    monkeypatch.setattr(lexical, "BUCKET", 64)
    named = spark.createDataFrame([(i, t, 7, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(3)
    searched = spark.createDataFrame(items + items[:3], "item_id long, text string")
    assert sorted(map(tuple, lexical.search(searched, named, 10).collect())) == plain_search(items, docs, 10)
    monkeypatch.setattr(lexical, "ITEM_BYTES", 500)  # several blocks of items
    assert sorted(map(tuple, lexical.search(searched, named, 3).collect())) == plain_search(items, docs, 3)
    assert lexical.search(searched.limit(0), named).count() == lexical.search(searched, named.limit(0)).count() == 0


def test_buckets_are_pruned(spark):
    """Most documents never get an exact score."""
    chosen = random.Random(3)
    weights = np.array([1000 - n for n in range(50)])
    import pyarrow as pa

    lists = [sorted(chosen.sample(range(50), 1 + n % 20)) for n in range(4000)]
    table = pa.table({
        "doc_id": pa.array(range(4000)), "n": pa.array([len(terms) for terms in lists]),
        "terms": pa.array(lists, pa.list_(pa.int32())), "times": pa.array([[1] * len(terms) for terms in lists], pa.list_(pa.int64())),
    })
    item, scored = lexical.Item({n: 1 for n in range(10)}, weights, 5), 0
    for bucket in lexical.Impacts(table, weights, 4000, int(sum(map(len, lists)))).buckets():
        scored += len(bucket.candidates(item, item.least))
        item.search(bucket, np.zeros(50, np.int64))
    assert 5 <= scored < 4000 * 0.7


def plain_clusters(rows, k, rounds):
    vectors = np.floor(1024 * np.array([v for _, v in rows], float)).astype(np.int64)
    order = sorted((n for n in range(len(rows)) if rows[n][0] is not None),
                   key=lambda n: (hashlib.sha256(f"3:{rows[n][0]}".encode()).hexdigest(), vectors[n].tolist()))
    middle = vectors[order[:k]].copy()
    for moving in [True] * rounds + [False]:
        apart = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for c in range(len(middle)) if moving else ():
            if (nearest == c).any():
                middle[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    return [(rows[n][0], int(nearest[n]), int(apart[n, nearest[n]])) for n in range(len(rows))], middle.tolist()


@pytest.mark.parametrize("step", [0.5, 0.001])
def test_clusters_equal_plain_rounds(spark, step, monkeypatch):
    """With coarse components whole blocks share subvectors, with fine ones hardly any do."""
    monkeypatch.setattr(centroids, "VECTORS", 100)
    chosen = np.random.default_rng(2)
    rows = [(n, (np.round(chosen.normal(size=12) / step) * step).tolist()) for n in range(350)]
    rows += [(7, rows[7][1]), (None, [0.0] * 12), (1000, [1.0] * 12), (1001, [1.0] * 12)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 11), (2003, [1.0] * 11 + [None]), (2004, [math.nan] * 12), (2005, [math.inf] * 12), (2006, [1e30] * 12)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found, middle = centroids.cluster(table, k=5, rounds=4, dimensions=12)
    expected, expected_middle = plain_clusters(rows, 5, 4)
    assert middle == expected_middle
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    found = centroids.clusters_with_inertia(table, k=8, rounds=2, dimensions=2).collect()
    assert sorted((r["vec_id"], r["distance"], r["inertia"]) for r in found) == [(1, 0, 0), (2, 0, 0)]
    assert centroids.clusters_with_inertia(table.limit(0), k=8, rounds=2, dimensions=2).count() == 0


def test_blocks_hold_vectors_without_loss():
    vectors = np.repeat(np.arange(40).reshape(4, 10), 50, axis=0)
    vectors[:, 9] = np.arange(200)
    blocks = list(centroids.dictionary_blocks(vectors))
    assert max(width for _, width, _, _ in blocks) == 8
    assert (np.hstack([entries[codes] for _, _, codes, entries in blocks]) == vectors).all()
