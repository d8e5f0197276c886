"""Counting the pieces of a unigram tokenizer without making them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character of a word; the best way to reach a character is kept as its score
and its number of pieces only.  The rules are those of the ``tokenizers``
library's ``Unigram`` model behind a ``Metaspace`` pre-tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from math import inf, isfinite

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, slices

#: What an unknown character scores below the vocabulary's lowest score.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers; beyond it, it starts afresh.
REMEMBERED = 1 << 18
#: Words from this length on are counted one by one and not remembered.
LONG = 64
#: Words counted side by side, and the most entries of the table that they need.
TOGETHER, TABLE = 1 << 13, 1 << 24
SPACE = "▁"


class Remembered(dict):
    """Results of a function of a word, kept for words of usual length."""

    def __init__(self, function: Callable[[str], int]):
        super().__init__()
        self.function = function

    def __missing__(self, word: str) -> int:
        found = self.function(word)
        if len(word) < LONG:
            self[word] = found
        return found


class SideBySide:
    """Counts the pieces of many words at once, taking the next character of each of them in one step.

    The automaton is a table of the state that follows each state and
    character.  Every character can stand alone: it costs ``scores`` and makes
    ``pieces`` pieces.
    """

    def __init__(self, vocabulary: dict[str, float], unknown: float):
        self.scores = np.full(0x110000, unknown)
        self.pieces = np.ones(0x110000, np.int32)
        for first in (0x80, 0x800, 0x10000):  # an unknown character is as many pieces as UTF-8 bytes
            self.pieces[first:] += 1
        singles = [ord(piece) for piece in vocabulary if len(piece) == 1]
        self.scores[singles] = [vocabulary[chr(code)] for code in singles]
        self.pieces[singles] = 1
        longer = {piece: score for piece, score in vocabulary.items() if len(piece) > 1}
        if all(score.is_integer() for score in vocabulary.values()):  # sums are exact
            longer = {piece: score for piece, score in longer.items() if not self._beaten(piece, vocabulary)}
        self.classes = np.zeros(0x110000, np.int32)
        letters = sorted(set().union(*longer))
        self.classes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        self._build(longer, {letter: n for n, letter in enumerate(letters, 1)})

    @staticmethod
    def _beaten(piece: str, vocabulary: dict[str, float]) -> bool:
        """Whether two pieces always score better in place of this one."""
        return any(vocabulary.get(piece[:cut], -inf) + vocabulary.get(piece[cut:], -inf) > vocabulary[piece] for cut in range(1, len(piece)))

    def _build(self, longer: dict[str, float], classes: dict[str, int]) -> None:
        children, ends = [{}], {}
        for piece, score in longer.items():
            state = 0
            for letter in piece:
                follows = children[state].setdefault(classes[letter], len(children))
                if follows == len(children):
                    children.append({})
                state = follows
            ends[state] = len(piece), score
        self.fits = len(children) * (len(classes) + 1) <= TABLE
        if not self.fits:
            return
        self.next = np.zeros((len(children), len(classes) + 1), np.int32)
        # The longest piece that ends in a state, as the state that spells it, and the next shorter one.
        self.longest, self.shorter = np.zeros((2, len(children)), np.int32)
        self.sizes, self.gains = np.zeros(len(children), np.int32), np.zeros(len(children))
        for state, (size, score) in ends.items():
            self.sizes[state], self.gains[state] = size, score
        reached, suffix = [0], [0] * len(children)
        for state in reached:  # grows while it is read: shorter beginnings first
            back = suffix[state]
            self.next[state] = self.next[back]
            for letter, follows in children[state].items():
                suffix[follows] = int(self.next[back, letter]) if state else 0
                self.next[state, letter] = follows
                reached.append(follows)
            self.shorter[state] = self.longest[back]
            self.longest[state] = state if state in ends else self.longest[back]

    def count(self, words: list[str]) -> list[int]:
        """Pieces of each word; the longest word must come first, and so on."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        scores = np.zeros((lengths[0] + 1, len(words)))
        pieces = np.zeros(scores.shape, np.int32)
        states = np.zeros(len(words), np.int32)
        for place, left in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0])).tolist(), 1):
            code = codes[starts[:left] + (place - 1)]
            states = self.next[states[:left], self.classes[code]]
            best, count = np.full(left, -inf), np.zeros(left, np.int32)
            at = np.flatnonzero(self.longest[states])
            found = self.longest[states[at]]
            while len(at):  # longest first, so an equal score never replaces a longer piece
                start = place - self.sizes[found]
                score = self.gains[found] + scores[start, at]
                better = score > best[at]
                best[at[better]] = score[better]
                count[at[better]] = pieces[start[better], at[better]] + 1
                found = self.shorter[found]
                at, found = at[found > 0], found[found > 0]
            alone = scores[place - 1, :left] + self.scores[code]
            scores[place, :left] = np.maximum(alone, best)
            pieces[place, :left] = np.where(alone > best, pieces[place - 1, :left] + self.pieces[code], count)
        return pieces[lengths, np.arange(len(words))].tolist()


class PieceCounter:
    """Counts the pieces of texts for a vocabulary of ``(piece, score)``.

    A word's best split has the highest sum of scores, added from its start.
    Of equal sums that end at the same character, the one whose last piece is
    longest stays.  A character that is no piece is unknown; unknown
    characters in a row are one piece, or one for each UTF-8 byte where the
    vocabulary has all of ``<0x00>`` to ``<0xFF>``; those stand for bytes and
    never match text.
    """

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        bytes_ = {f"<0x{byte:02X}>" for byte in range(256)}
        self.by_bytes = bytes_ <= {piece for piece, _ in vocabulary}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and not (self.by_bytes and piece in bytes_):
                self.automaton.add_word(piece, (len(piece), score))
        if len(self.automaton):
            self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        # A word of these characters alone has no unknown ones.
        self.single = {piece for piece in self.automaton if len(piece) == 1} if isfinite(self.unknown) else set()
        self.counts = Remembered(lambda word: self.count_word(SPACE + word))
        pieces = {piece: score for piece, (_, score) in self.automaton.items()}
        self.together = SideBySide(pieces, self.unknown) if isfinite(self.unknown) else None

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; 0 if it is empty or missing."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        return sum(map(self.counts.__getitem__, self._words(text)))

    def count_all(self, texts: Sequence[str | None]) -> list[int]:
        """``count`` of each text, where all new words are counted side by side."""
        split = [self._words(text) for text in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        if self.together and self.together.fits:
            new = set().union(*split).difference(self.counts)
            new = [SPACE + word for word in new if len(word) < LONG]
            if not self.by_bytes:  # there, unknown characters in a row are one piece
                new = [word for word in new if self.single.issuperset(word)]
            new.sort(key=len, reverse=True)
            for first in range(0, len(new), TOGETHER):
                part = new[first:first + TOGETHER]
                self.counts.update(zip([word[1:] for word in part], self.together.count(part), strict=True))
        return [sum(map(self.counts.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str | None) -> list[str]:
        if not text:
            return []
        if SPACE in text:
            text = text.replace(SPACE, " ")
        return text[text[0] == " ":].split(" ")

    def count_word(self, word: str) -> int:
        """Viterbi over one word, keeping score, pieces and whether the last one is unknown."""
        if self.single and self.single.issuperset(word):
            return self._count_known(word)
        scores, pieces, strange = [0.0], [0], [False]
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        end, found = next(matches, (-1, None))
        for at, char in enumerate(word):
            best, start = None, at
            single = False
            while end == at:  # longest first, so an equal score never replaces a longer piece
                length, score = found
                single = single or length == 1
                score += scores[at + 1 - length]
                if best is None or score > best:
                    best, start = score, at + 1 - length
                end, found = next(matches, (-1, None))
            if not single and (best is None or self.unknown + scores[at] > best):
                scores.append(self.unknown + scores[at])
                strange.append(True)
                pieces.append(pieces[at] + (len(char.encode()) if self.by_bytes else not strange[at]))
            else:
                scores.append(best)
                strange.append(False)
                pieces.append(pieces[start] + 1)
        return pieces[-1]

    def _count_known(self, word: str) -> int:
        """``count_word`` where each character is a piece, so that every place can be reached."""
        # The last item stands for the place before the word, which is at -1.
        scores, pieces = [-inf] * len(word) + [0.0], [0] * (len(word) + 1)
        for end, (length, score) in self.automaton.iter(word):  # longest first, as above
            start = end - length
            score += scores[start]
            if score > scores[end]:
                scores[end] = score
                pieces[end] = pieces[start] + 1
        return pieces[len(word) - 1]


@lru_cache(maxsize=1)
def counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter for all tasks of a Python worker."""
    return PieceCounter(vocabulary)


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without those that never stand for text, like ``</s>``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


def with_token_counts(docs: DataFrame, vocabulary: Sequence[tuple[str, float]], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Every row of ``docs`` without its text, with the number of pieces of its whole text in ``into``.

    Missing and empty texts have 0 pieces.  The vocabulary is a model's, not the corpus's, and travels with the tasks.
    """
    vocabulary = tuple(vocabulary)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, into)]
    source = docs.select(*kept, F.col(text).alias(into))
    schema = docs.select(*kept, F.lit(0).cast("long").alias(into)).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_all = counter(vocabulary).count_all
        for batch in slices(batches):
            counts = pa.array(count_all(batch.column(batch.num_columns - 1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], batch.schema.names)

    return map_batches(source, write, schema)
