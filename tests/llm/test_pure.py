"""The operators' plain parts against brute force, on made-up rows."""

import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from hopgrid.llm import contamination, linechunks, packing, simhash, suffixes, templates, tokenfile, unigram, vectors
from hopgrid.llm.common import rows


def test_template_marks_generated_text_and_folds_constants():
    template = templates.Template("{% if 1 == 1 %}a{{ 'b' ~ 'c' | upper }}{% else %}x{% endif %}{% for m in messages %}{% generation %}{{ m.text }}{% endgeneration %};{% endfor %}")
    assert template.tree[0] == ("text", ("const", "abC"))
    assert template.render([{"text": "hi"}, {"text": None}]) == ("abChi;;", [(3, 5)])


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{% if x %}", "{{ x.__class__() }}", "{{ x | eval }}", "{% endif %}", "{{ }}"])
def test_template_refuses_what_it_does_not_know(source):
    with pytest.raises(templates.TemplateError):
        templates.Template(source)


def test_template_reads_keys_only():
    assert templates.Template("{{ x.__class__ }}|{{ x.a.b }}").render([], x="text")[0] == "|"


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=40), st.integers(1, 3))
def test_suffix_array_is_sorted(data, letters):
    text = bytes(97 + b % letters for b in data)
    assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=60), st.integers(1, 2), st.integers(1, 40))
def test_suffixes_that_start_alike_share_a_rank(data, letters, length):
    text = bytes(97 + b % letters for b in data)
    order, ranks = suffixes.sorted_suffixes(text, length)
    starts = [text[i:i + length] for i in range(len(text))]
    assert [starts[i] for i in order] == sorted(starts)
    assert all((ranks[i] == ranks[j]) == (starts[i] == starts[j]) for i in range(len(text)) for j in range(i))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=50), max_size=5), st.integers(1, 12))
def test_fragments_show_every_earlier_string(texts, length):
    groups, expected, found, seen, base = {}, set(), set(), set(), 0
    for text in map(str.encode, texts):
        for key, a, b, _ in zip(*(column.tolist() for column in suffixes.fragments(text, length)), strict=True):
            groups.setdefault(key, []).append((base + a, text[a:b]))
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                expected.update(range(base + i, base + i + length))
            seen.add(text[i:i + length])
        base += len(text) + 1
    for pieces in groups.values():
        for (at, _), spans in zip(pieces, suffixes.repeated_spans(pieces, length), strict=True):
            found.update(i for a, b in spans for i in range(at + a, at + b))
    assert found == expected


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=3000), st.integers(1, 4))
def test_token_blocks_decode_whole_and_from_checkpoints(ids, stretch):
    ids = np.array(ids * stretch * 30, np.uint32)
    table = tokenfile.FrequencyTable(np.bincount(ids, minlength=301))
    data, marks = table.encode(ids)
    assert (table.decode(data, len(ids), marks) == ids).all()
    if len(marks) > 1:
        step = marks[1]["step"] * tokenfile.LANES
        assert (table.decode(data, len(ids), marks, 0, 1) == ids[:step]).all()
        assert (table.decode(data, len(ids), marks, 1) == ids[step:]).all()


VOCABULARY = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -1.5), ("▁a", -3.0), ("aba", -3.0)]


@settings(max_examples=300, deadline=None)
@given(st.text("ab cé▁", max_size=20), st.booleans())
def test_piece_counts_equal_the_tokenizer(text, by_bytes):
    vocabulary = VOCABULARY + [(f"<0x{b:02X}>", -9.0) for b in range(256)] * by_bytes
    model = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=by_bytes))
    model.pre_tokenizer = pre_tokenizers.Metaspace()
    assert unigram.PieceCounter(vocabulary).count(text) == len(model.encode(text).ids)


@settings(max_examples=200, deadline=None)
@given(st.text("ab▁", max_size=30))
def test_words_of_known_characters_count_as_with_unknown_ones(word):
    counter = unigram.PieceCounter(VOCABULARY)
    quick = counter.count_word(word)
    counter.single = set()
    assert quick == counter.count_word(word)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text("ab cé▁", max_size=70), max_size=8), st.booleans(), st.booleans())
def test_words_side_by_side_count_as_one_by_one(texts, by_bytes, whole):
    vocabulary = [(piece, score * 2 if whole else score / 3) for piece, score in VOCABULARY]
    vocabulary += [(f"<0x{b:02X}>", -9.0) for b in range(256)] * by_bytes
    counter = unigram.PieceCounter(vocabulary)
    one_by_one = []
    counter.counts.function = lambda word: one_by_one.append(word) or counter.count_word("▁" + word)
    together = counter.count_all(texts)
    assert all(len(word) >= 64 or "c" in word or "é" in word for word in one_by_one)
    counter.counts.clear()
    assert together == [counter.count(text) for text in texts]


def test_words_are_counted_once_and_long_ones_are_not_remembered():
    counter = unigram.PieceCounter(VOCABULARY)
    counted = []
    counter.counts.function = lambda word: counted.append(word) or 1
    assert counter.count(" ab ba ab▁ba " + "a" * 64) == 5
    assert counted == ["ab", "ba", "a" * 64] and set(counter.counts) == {"ab", "ba"}


def test_control_and_byte_pieces_count_as_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = unigram.sentencepiece_vocabulary(path)
    assert not {"<s>", "</s>", "<unk>"} & {piece for piece, _ in vocabulary}
    counter = unigram.PieceCounter(vocabulary)
    assert counter.count("old</s>price") == counter.count("old") + counter.count_word("</s>price")
    assert counter.count_word("</s>") > 1 and counter.count_word("<0x41>") > 1


def test_word_cache_gives_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = tokenfile.Encoder(file.read())
    texts = ["a  \nb \n c   d\t e", " lead", "trail ", "  ", "", None, "it's 12  34 ..  !! 　x  y Ġ Ġa <|endoftext|> z",
             "a...b. ... c.", "x?!y?! z?! z .. c. c", " , é. ß, ÿ! a1. 1. it's. 's. á. \n. .a. A.\n\nB. C .D"]
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == whole


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["p", "q", None]), st.integers(0, 25)), max_size=30))
def test_packing_places_every_token_once_and_keeps_conflicts_apart(items):
    items = [(i, *item) for i, item in enumerate(items)]
    packed = list(packing.pack_shard(items, 10))
    for i, source, cluster, length in items:
        pieces = sorted((start, size) for j, start, size, _, _ in packed if j == i)
        assert pieces and sum(size for _, size in pieces) == length
        assert all(a + size == b for (a, size), (b, _) in pairwise(pieces))
    bins = {}
    for i, _, size, number, place in packed:
        bins.setdefault(number, []).append((place, size, *items[i][1:3]))
    for held in bins.values():
        held.sort(key=lambda h: h[:2])
        assert sum(size for _, size, _, _ in held) <= 10 and all(a + s <= b for (a, s, *_), (b, *_) in pairwise(held))
        for column in (2, 3):
            named = [h[column] for h in held if h[column] is not None]
            assert len(named) == len(set(named))


def test_tiles_cover_reordered_passages_without_overlap():
    test = "one two three four five six seven eight nine ten eleven twelve".split()
    text = "so seven eight nine ten eleven twelve and then one two three four five six end".split()
    found = contamination.tiles(test, [text])
    assert sorted(found) == [(0, 0, 9, 6), (6, 0, 1, 6)]
    assert contamination.tiles(test, [test[:4], test[8:]]) == []


def test_line_chunks_keep_every_character_and_cut_passages_alike():
    passage = " ".join(f"Sentence number {n} of a passage." for n in range(12))
    a, b = f"Start here.\n{passage}\nEnd.", f"Quite other words. And more. {passage} Nothing."
    assert "".join(a[x:y] for x, y, _ in linechunks.chunks(a)) == a
    shared = {line for *_, line in linechunks.chunks(a)} & {line for *_, line in linechunks.chunks(b)}
    assert len(shared) == 12
    assert linechunks.chunks("") == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 25), max_size=12))
def test_shortest_passages_make_up_every_longer_one(sizes):
    lines = [" ".join("w" * size) for size in sizes]
    found = linechunks.shortest_passages(lines)
    for a in range(len(lines)):
        for b in range(a + 1, len(lines) + 1):
            inside = {n for x, y in found if a <= x and y <= b for n in range(x, y)}
            assert inside == (set(range(a, b)) if b - a >= linechunks.LINES and sum(sizes[a:b]) >= linechunks.WORDS else set())


def test_anchors_bring_all_near_halves_together():
    rng = np.random.default_rng(1)
    patterns = simhash._patterns(2)
    values = rng.integers(0, 1 << 31, 200, dtype=np.uint64)
    for value in values:
        other = value ^ np.uint64(1 << int(rng.integers(31)))
        near = [set((v ^ patterns[int(simhash._syndromes(np.array([v]))[0])]).tolist()) for v in (value, other)]
        assert near[0] & near[1]


def test_tile_search_equals_full_search_with_ties():
    rng = np.random.default_rng(2)
    held = rng.normal(size=(300, 16))
    held[50:90] = held[49]
    ids = rng.permutation(300)
    q, v, score = vectors.nearest_in_tile(ids[:60], held[:60], ids, held, 7)
    for i in range(60):
        exact = (held * held[i]).sum(axis=1)
        best = [j for j in np.lexsort((ids, -exact)) if j != i][:7]
        assert v[q == ids[i]].tolist() == ids[best].tolist() and np.allclose(score[q == ids[i]], exact[best])


def test_few_texts_of_a_batch_are_python_values_at_once():
    batch = pa.RecordBatch.from_pydict({"n": range(10_000), "text": ["x" * 1000] * 10_000})
    tracemalloc.start()
    numbers = [n for n, _ in rows(iter([batch]))]
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert numbers == list(range(10_000)) and most < 3_000_000
