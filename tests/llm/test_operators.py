"""The operators on Spark, with rows that are missing, empty, repeated or oddly named; all are made up."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hopgrid.llm import chat, contamination, linechunks, packing, queries, simhash, suffixes, tokenfile, toxicity, unigram, vectors
from hopgrid.session import scratch_path

PASSAGE = " ".join(f"This is sentence {n} of a passage that two texts share." for n in range(9))
TEXTS = [
    (1, "Alpha begins. " + PASSAGE), (2, "Other words here.\n" + PASSAGE + "\nThe end."), (2, "Other words here.\n" + PASSAGE + "\nThe end."),
    (3, None), (4, ""), (None, "No id at all, but a text."), (5, "Alpha begins. " + PASSAGE), (6, "x" * 3000), (7, "short one"), (8, " \n "),
]
SCHEMA = "doc_id long, text string, source string, key_id string, key_text string, `a.b` int, size int, removed_lines string, place int"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, None, "k", None, 1, None, "r", 2) for i, t in TEXTS], SCHEMA)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_chat_round_trip_with_control_strings(spark):
    said = r"\### assistant: </turn> ok"
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (1, 1, "assistant", said), (2, None, None, None), (None, 0, "a: b\n", "x\n")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in queries.chat_digests(table).collect()}
    turns = f"user\n{said}\nassistant\n{said}\nassistant\n{said}\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (3, 2 * len(said))
    assert found[1]["loss_sha256"] == hashlib.sha256((said + said).encode()).hexdigest()
    assert found[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest() and found[None]["n_turns"] == 1
    cut = chat.format_conversations(table, segment_chars=10)
    assert cut.where("conv_id = 1").count() > 1
    assert sorted(map(str, chat.conversation_digests(cut).collect())) == sorted(map(str, found.values()))
    assert queries.chat_digests(table.limit(0)).count() == 0


def test_long_plain_turns_are_read_back_across_segments(spark):
    """Each text fills a segment, whose last turn has no end mark yet."""
    said = ["plain words " * 2000, "more of them " * 2000]
    table = spark.createDataFrame([(1, 0, "user", said[0]), (1, 1, "assistant", said[1])], "conv_id long, turn int, role string, text string")
    cut = chat.format_conversations(table, segment_chars=1000)
    found = chat.conversation_digests(cut).first()
    assert cut.count() > 1 and found["n_turns"] == 2
    assert found["turns_sha256"] == hashlib.sha256(f"user\n{said[0]}\nassistant\n{said[1]}\n".encode()).hexdigest()


def test_near_duplicates(docs, none):
    found = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert len(found) == len(TEXTS)
    groups = {d: c for d, _, c in found if d}
    assert groups == {1: 1, 2: groups[2], 3: 3, 4: 3, 5: 1, 6: 6, 7: 7, 8: 3}
    assert {f for d, f, _ in found if d in (3, 4, 8)} == {0}
    assert simhash.near_duplicates(none).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 7)]
    found = simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}}
    assert len(found) == 41 + 61


def test_crowded_anchors_are_split_without_losing_links(spark, monkeypatch):
    prints = [(i, (i * 7919) % 64) for i in range(64)]  # all within six bits
    table = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "BLOCK", 4)
    found = simhash.connected_components(simhash.links(table)).collect()
    assert {r["component"] for r in found} == {0} and len(found) == 64


def test_token_files_round_trip(spark, docs, none):
    path = queries._tokenizer("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    got = sorted(map(tuple, tokenfile.token_file_digests(docs, path, scratch_path(spark, "files")).collect()), key=lambda r: r[1])
    expected, start = [], 0
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] or 0, r[1] or "")):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    assert tokenfile.token_file_digests(none, path, scratch_path(spark, "files")).count() == 0


def test_repeated_strings_go_once_each(docs, none):
    found = {}
    for r in suffixes.without_repeats(docs).collect():
        found.setdefault(r["doc_id"], []).append((bytes(r["text"]).decode(), len(r["removed"])))
    assert found[1] == [(TEXTS[0][1], 0)] and found[5] == [("", 1)] and found[3] == found[4] == [("", 0)]
    assert found[6] == [("x", 1)]
    assert len(found[2]) == 2 and all(PASSAGE not in text and "Other words" in text for text, _ in found[2])
    assert suffixes.without_repeats(none).count() == 0


@pytest.mark.parametrize("bound", [0, 2000, 1 << 18])
def test_a_frequent_line_is_spread_without_losing_repeats(spark, monkeypatch, bound):
    monkeypatch.setattr(suffixes, "CROWDED_BYTES", bound)
    line = "This made-up notice stands in each and every one of the texts."
    around = lambda n: hashlib.sha256(str(n).encode()).hexdigest()
    texts = [around(n) + line + around(-n % 7 - 9) + "ab" * (n % 5 * 40) for n in range(60)]
    texts += [texts[3], around("x") + texts[4][20:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    crowded = suffixes._recurring(docs.select(F.col("text").cast("binary")), 100)[2]
    assert crowded.any() == (bound < 1 << 18)
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at:at + 100])
        expected[n] = "".join(c for at, c in enumerate(text) if at not in gone)
    assert {r["doc_id"]: bytes(r["text"]).decode() for r in suffixes.without_repeats(docs).collect()} == expected


def test_repeated_passages_leave_the_rest_alone(docs, none):
    found = linechunks.without_repeated_passages(docs)
    assert set(found.columns) == set(docs.columns)
    kept = {}
    for r in found.collect():
        kept.setdefault(r["doc_id"], []).append((r["text"], r["removed_lines"]))
    assert kept[1] == [(TEXTS[0][1], 0)] and kept[7] == [("short one", 0)] and kept[3] == [(None, 0)] and kept[8] == [(" \n ", 0)]
    assert len(kept[2]) == 2 and all(lines >= 6 and len(text) < len(TEXTS[1][1]) / 2 for text, lines in kept[2])
    assert kept[5][0][1] >= 9
    assert linechunks.without_repeated_passages(none).count() == 0


def test_short_passages_go_whole_whatever_stands_around_them(spark):
    texts, expected = [], {}
    for n in range(40):
        size = 2 + n % 4
        passage = " ".join(f"Passage {n} has a sentence {k} with just enough words in it." for k in range(size))
        texts += [(n, f"Opening {n} here. {passage} Closing {n} there."), (100 + n, f"Other start {n}!\n{passage}\nOther end {n}.")]
        expected |= {n: (texts[-2][1], 0), 100 + n: (f"Other start {n}!\nOther end {n}.", size)}
    line = "The same line of eleven words comes again and again here."
    texts.append((200, "\n".join([line] * 6)))
    expected[200] = (f"{line}\n{line}\n", 4)
    found = linechunks.without_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()} == expected


def test_passages_under_one_hash_are_told_apart_by_their_text(spark):
    pieces = [(1, 0, 0, 2, 7, "a"), (2, 0, 0, 2, 7, "b"), (3, 0, 4, 6, 7, "b"), (4, 0, 0, 3, 8, "c"), (5, 0, 1, 4, 8, "c")]
    pieces = spark.createDataFrame(pieces, "key_id long, key_text long, start int, end int, hash long, passage string")
    found = {r["key_id"]: [tuple(s) for s in r["removed_lines"]] for r in linechunks.repeated_lines(pieces).collect()}
    assert found == {3: [(4, 6)], 5: [(1, 4)]}


def test_contaminated_documents_and_the_rest(spark, docs, none):
    tests = [(1, PASSAGE), (0, PASSAGE.upper()), (2, "too short"), (3, None), (None, PASSAGE), (4, "words that no text has at all in it")]
    tests = spark.createDataFrame(tests, "item_id long, text string")
    found = contamination.contaminated(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 0), (2, 0), (5, 0)]
    clean = contamination.without_contaminated(docs, tests)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS) - 4
    assert contamination.contaminated(none, tests).count() == contamination.contaminated(docs, tests.limit(0)).count() == 0


def test_token_counts_and_packing_keep_all_rows(docs, none):
    vocabulary = unigram.sentencepiece_vocabulary(queries._tokenizer("piece_bpe_32k.model"))
    counted = unigram.with_token_counts(docs, vocabulary)
    assert counted.count() == len(TEXTS) and counted.where("doc_id in (3, 4)").agg({"n_tokens": "max"}).first()[0] == 0
    packed = queries.pack_documents(docs, capacity=50).collect()
    assert sum(r["length"] for r in packed) == counted.agg({"n_tokens": "sum"}).first()[0]
    assert {r["doc_id"] for r in packed} == {i for i, _ in TEXTS}
    assert queries.pack_documents(none).count() == 0
    with pytest.raises(ValueError, match="capacity"):
        packing.pack(docs, 0)


def test_near_copies_get_windows_of_their_own(spark, tmp_path):
    texts = [(1, PASSAGE, "a"), (2, PASSAGE.upper(), "b"), (None, PASSAGE.lower(), "c"), (4, PASSAGE, "d"), (4, None, "e")]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.packed_windows(spark, str(tmp_path)).where("length > 0").collect()
    assert len(packed) == len({r["bin_id"] for r in packed}) == 4


def test_nearest_vectors_ignore_unusable_ones(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0]),
            (8, [1.0]), (9, [-1.0, 2.0]), (None, [5.0, 5.0]), (10, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, vectors.nearest_vectors(table.where("vec_id in (1, 4, 8)"), table, k=2).collect()))
    assert found == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)]
    assert vectors.nearest_vectors(table.limit(0), table).count() == vectors.nearest_vectors(table, table.limit(0)).count() == 0


def test_toxicity_learns_from_two_thirds_and_scores_all(spark, docs, none):
    rng = np.random.default_rng(3)
    words = [f"word{n}" for n in range(200)]
    made = [(i, " ".join(rng.choice(words, 40)) + (" you gribbelfing" + "abc"[i % 3] if i % 4 == 0 else "")) for i in range(600)]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(texts, labels)
    found = model.score(texts).where(toxicity.remainder(F.col("doc_id")) == 1).collect()
    right = sum((r["toxicity"] >= toxicity.THRESHOLD) == (r["doc_id"] % 4 == 0) for r in found)
    assert right >= 0.95 * len(found)
    scored = model.score(docs)
    assert scored.columns == [*docs.columns, "toxicity"] and scored.where("toxicity between 0 and 1").count() == len(TEXTS)
    assert toxicity.train(none, labels).score(docs).count() == len(TEXTS)


def test_pipeline_stages_keep_columns_and_take_effect(spark, tmp_path):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in TEXTS if i] + [(20, "A text of its own, which nothing else repeats.", "en", "s", 46)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nothing like this stands in any document")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {1, 20} <= packed and not {4, 8} & packed


def test_near_duplicates_go_row_by_row(spark, tmp_path):
    copy, other = "one two three four five six seven", "nothing of the kind stands in this text at all"
    rows = [(1, copy), (1, copy), (2, copy), (2, other), (None, other), (None, "a text without an id"), (None, "a text without an id"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(rows)], "doc_id long, text string, number int, `row.id` string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    left = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    assert left == sorted([(1, copy), (2, other), (None, "a text without an id"), (3, None)], key=str)


def test_pipeline_of_no_documents(spark, tmp_path):
    tables = {"documents": "doc_id long, text string, source string", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
