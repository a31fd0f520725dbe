"""Counting the tokens that a unigram tokenizer would give, without building them.

Every word is cut into vocabulary pieces so that the sum of their scores is greatest. An Aho-Corasick
automaton lists all pieces that end at each character, and dynamic programming carries the best score
and its number of pieces. Ties go as in the ``tokenizers`` library: the piece that starts first wins.
A character without a piece of its own is unknown; neighbouring unknown characters are one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
# A task forgets the words it has counted when it knows this many.
KNOWN_WORDS = 500_000


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file with log-probabilities that fall with rank as word use does.

    Files made by merging store ranks, not probabilities; Zipf's law turns one into the other.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -math.log(rank + 2.0)) for rank, i in enumerate(ids)]


class UnigramCounter:
    """Counts tokens of words under a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        if len(self.automaton):
            self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word, which starts with the word-start sign."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for last, piece in self.automaton.iter(word):
                ending[last].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ending, 1):
            best, count, strange = -math.inf, 0, False
            # The automaton lists longer pieces first, so the earliest start is met first.
            for length, score in pieces:
                total = score + scores[end - length]
                if total > best:
                    best, count, strange = total, counts[end - length] + 1, False
            if not pieces or pieces[-1][0] > 1:
                total = self.unknown + scores[end - 1]
                if total > best:
                    best, count, strange = total, counts[end - 1] + (not unknown[end - 1]), True
            scores.append(best)
            counts.append(count)
            unknown.append(strange)
        return counts[-1]

    def text(self, text: str) -> int:
        """Tokens of a whole text, split at white space."""
        total, known = 0, self.known
        for word in text.split():
            count = known.get(word)
            if count is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                count = known[word] = self.word(WORD_START + word)
            total += count
        return total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``n_tokens``, 0 for null and empty texts.

    Other columns are ignored. The vocabulary is a tokenizer's, so its size doesn't depend on the data.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(sent.value)
        for batch in batches:
            counts = [counter.text(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(counted, f"id {kind}, n_tokens long")
    return rows.withColumnRenamed("id", id_col)
