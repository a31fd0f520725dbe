"""Toxicity scores from two smoothed language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models of word pairs. A pair's probability falls back to the class's words, and
these fall back to one table for both classes: in about how many different contexts a word occurs. So an
expression that is rare in both classes says nothing about either. A document's value is the mean
difference of the two log-likelihoods per word, which a logistic curve turns into a score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.shingles import mix
from nestflow.llm.tables import FILTERED_JOINS, stored
from nestflow.session import new_work_dir, remove_dir

# Words of fewer documents are too rare to speak for a class.
LEAST_DOCUMENTS = 5
# A task merges the contexts it has met after so many words.
MOST_WORDS = 4_000_000
# A word's different contexts are counted by a HyperLogLog sketch of so many registers: 9 % standard error.
REGISTERS = 128
# Sketches leave a task in batches of so many words.
WORDS_AT_ONCE = 10_000
# Words and pairs whose preference for a class may be chance, or is slight, keep the shared estimate.
LEAST_DEVIATIONS = 4.0
LEAST_DIFFERENCE = 0.7
DISCOUNT = 0.75
_WORD = re.compile(r"[^\W_]+")


@dataclass
class ToxicityModel:
    """Log-likelihood differences of words and of frequent pairs, and the logistic curve."""

    words: dict[str, int]
    by_word: np.ndarray
    pairs: np.ndarray
    by_pair: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def value(self, text: str | None) -> float:
        """Mean difference per word; 0 for a text without words."""
        ids = _word_ids(self.words, text)
        if not len(ids) or not len(self.pairs):
            return 0.0
        before = np.concatenate(([0], ids[:-1]))
        keys = before * len(self.by_word) + ids
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return float(np.where(self.pairs[at] == keys, self.by_pair[at], self.by_word[ids]).mean())

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.value(text) + self.shift, -30, 30))))


class _Numbers(dict):
    """Numbers of known words; other words get a checksum above all of these."""

    def __missing__(self, word: str) -> int:
        return len(self) + 1 + zlib.crc32(word.encode("utf-8", "surrogatepass"))


class _Known(dict):
    """Numbers of known words; all others share 0."""

    def __missing__(self, word: str) -> int:
        return 0


def _word_ids(numbers: dict[str, int], text: str | None) -> np.ndarray:
    return np.fromiter(map(numbers.__getitem__, _WORD.findall((text or "").lower())), np.int64)


def _vocabulary(labelled: DataFrame, texts: DataFrame, folder: str) -> dict[str, int]:
    """Numbers from 1 for the words of labelled documents that enough of all ``texts`` hold; other words share 0."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                counts.update({*_WORD.findall((text or "").lower())})
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "documents"])

    everywhere, known = (rows.select("text").mapInArrow(held, "word string, documents long") for rows in (texts, labelled))
    common = everywhere.groupBy("word").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    words = stored(common.join(known.select("word").distinct(), "word", "left_semi").select("word"), folder).orderBy("word").toArrow()
    return {word: i for i, word in enumerate(words["word"].to_pylist(), 1)}


def _registers(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each word the sketch register that its context falls into and the rank it has there, in one number."""
    hashes = mix(before.astype(np.uint64) + np.uint64(1))
    register = (hashes % np.uint64(REGISTERS)).astype(np.int64)
    # The rank is the place of the first 1 among the upper 53 bits.
    rank = 54 - np.frexp((hashes >> np.uint64(11)).astype(np.float64))[1]
    return (ids * REGISTERS + register) * 64 + rank


def _highest_ranks(found: list[np.ndarray]) -> np.ndarray:
    """The highest rank of each register."""
    values = np.sort(np.concatenate(found))
    return values[np.append(values[1:] // 64 != values[:-1] // 64, True)[: len(values)]]


def _sketches(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each word with the ranks of all its registers, a byte for each."""
    words, row = np.unique(values // (64 * REGISTERS), return_inverse=True)
    for low in range(0, len(words), WORDS_AT_ONCE):
        part = slice(*np.searchsorted(row, (low, low + WORDS_AT_ONCE)))
        ranks = np.zeros((len(words[low : low + WORDS_AT_ONCE]), REGISTERS), np.uint8)
        ranks[row[part] - low, values[part] // 64 % REGISTERS] = values[part] % 64
        column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), len(ranks), [None, pa.py_buffer(ranks)])
        yield pa.RecordBatch.from_arrays([pa.array(words[low : low + WORDS_AT_ONCE]), column.cast(pa.binary())], ["word", "ranks"])


def _distinct(ranks: np.ndarray) -> np.ndarray:
    """How many different values each sketch has met."""
    empty = (ranks == 0).sum(axis=1)
    many = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2 / np.exp2(-ranks.astype(np.float64)).sum(axis=1)
    few = REGISTERS * np.log(REGISTERS / np.maximum(empty, 1))
    return np.where((many <= 2.5 * REGISTERS) & (empty > 0), few, many)


def _contexts(texts: DataFrame, vocabulary: dict[str, int], folder: str) -> np.ndarray:
    """After about how many different words each word of the vocabulary occurs in all texts.

    Every occurrence goes into its word's sketch, so tasks pass on one small row for each word
    instead of all pairs of words.
    """
    find, size = texts.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary) + 1

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers(find.value)
        found, rows = [np.zeros(0, np.int64)], 0
        for text in (text for batch in batches for text in batch.column(0)):
            ids = _word_ids(numbers, text.as_py())
            known = ids < size
            found.append(_registers(np.concatenate(([0], ids))[: len(ids)][known], ids[known]))
            rows += len(ids)
            if rows > MOST_WORDS:
                found, rows = [_highest_ranks(found)], 0
                if len(found[0]) > MOST_WORDS:
                    yield from _sketches(found.pop())
        yield from _sketches(_highest_ranks([np.zeros(0, np.int64), *found]))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ranks = np.zeros(0, np.int64), np.zeros((0, REGISTERS), np.uint8)
        for batch in batches:
            more = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, REGISTERS)
            words, ranks = np.concatenate((words, batch.column(0).to_numpy())), np.concatenate((ranks, more))
            order = np.argsort(words, kind="stable")
            words, first = np.unique(words[order], return_index=True)
            ranks = np.maximum.reduceat(ranks[order], first) if len(first) else ranks
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(_distinct(ranks))], ["word", "contexts"])

    sketches = texts.select("text").mapInArrow(followed, "word long, ranks binary").repartition("word")
    found = stored(sketches.mapInArrow(merged, "word long, contexts double"), folder).toArrow()
    return np.bincount(found["word"].to_numpy(), found["contexts"].to_numpy(), size)


def _pair_counts(labelled: DataFrame, vocabulary: dict[str, int], folder: str) -> DataFrame:
    """In how many documents of each class (``n0``, ``n1``) each pair of words occurs, by the words' numbers."""
    find, size = labelled.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary) + 1

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(find.value)
        for batch in batches:
            found: tuple[list, list] = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _word_ids(known, text.as_py())
                found[toxic].append(np.unique(np.concatenate(([0], ids))[: len(ids)] * size + ids))
            for toxic, pairs in enumerate(found):
                pairs, times = np.unique(np.concatenate(pairs), return_counts=True)
                columns = [pairs, times * (1 - toxic), times * toxic]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", "n0", "n1"])

    pairs = labelled.select("toxic", "text").distinct().mapInArrow(numbered, "pair long, n0 long, n1 long")
    pairs = pairs.groupBy("pair").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    return stored(pairs.select(F.expr(f"pair div {size}").alias("before"), (F.col("pair") % size).alias("word"), "n0", "n1"), folder)


def _prefers_a_class(counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether counts in the two classes differ by more than chance explains."""
    share = counts[1].sum() / max(counts[0].sum() + counts[1].sum(), 1)
    both = counts[0] + counts[1]
    return np.abs(counts[1] - both * share) > LEAST_DEVIATIONS * np.sqrt(np.maximum(both * share * (1 - share), 1e-9))


def _telling_pairs(pairs: DataFrame, share: float) -> DataFrame:
    """Frequent pairs whose counts differ between the classes by more than chance explains."""
    both = F.col("n0") + F.col("n1")
    chance = LEAST_DEVIATIONS * F.sqrt(F.greatest(both * share * (1 - share), F.lit(1e-9)))
    return pairs.where((both >= LEAST_DOCUMENTS) & (F.col("word") > 0) & (F.abs(F.col("n1") - both * share) > chance))


def _fit_pairs(labelled: DataFrame, texts: DataFrame, work: str) -> ToxicityModel:
    """The two models as differences of logarithms, for words and for frequent pairs.

    A word counts by how many different words it follows, a pair by its documents. What falls back
    to the table for both classes is smoothed by counts over all ``texts``. All pairs are counted and
    summed up by word in Spark; only sums by word and the telling pairs become part of the model.
    """
    vocabulary = _vocabulary(labelled, texts, f"{work}/vocabulary")
    size = len(vocabulary) + 1
    contexts = _contexts(texts, vocabulary, f"{work}/contexts") + 1.0
    pairs = _pair_counts(labelled, vocabulary, f"{work}/pairs")
    first = pairs.groupBy("before").agg(F.count("*").alias("pairs"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    second = pairs.groupBy("word").agg(F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1")).toArrow()
    spread, *after = (np.bincount(first["before"].to_numpy(), first[c].to_numpy(), size) for c in ("pairs", "n0", "n1"))
    followed = tuple(np.bincount(second["word"].to_numpy(), second[c].to_numpy(), size) for c in ("n0", "n1"))
    shared = contexts / contexts.sum()
    weight = DISCOUNT * spread / np.maximum(after[0] + after[1], 1)
    telling = _prefers_a_class(followed)
    telling[0] = False
    frequent = _telling_pairs(pairs, float(after[1].sum() / max(after[0].sum() + after[1].sum(), 1))).orderBy("before", "word").toArrow()
    before, word = frequent["before"].to_numpy(), frequent["word"].to_numpy()
    by_word, by_pair = [], []
    for n, total, times in zip((frequent["n0"].to_numpy(), frequent["n1"].to_numpy()), after, followed):
        own = (np.maximum(times - DISCOUNT, 0) + (DISCOUNT * (times > 0).sum() + 1) * shared) / (times.sum() + 1)
        by_word.append(np.log(own))
        by_pair.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[before] + weight[before] * own[word]))
    words = by_word[1] - by_word[0]
    words = np.where(telling & (np.abs(words) > LEAST_DIFFERENCE), words, 0.0)
    return ToxicityModel(_Known(vocabulary), words, before * size + word, by_pair[1] - by_pair[0])


def _fit_curve(valued: DataFrame) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton steps with a little shrinkage. Spark sums up each step."""
    scale = valued.agg(F.stddev_pop("value")).first()[0]
    if scale is None:
        return 1.0, 0.0
    scale, beta = scale or 1.0, np.zeros(2)
    x = F.col("value") / scale
    for _ in range(50):
        p = 1 / (1 + F.exp(-F.least(F.greatest(x * float(beta[0]) + float(beta[1]), F.lit(-30.0)), F.lit(30.0))))
        left, bend = F.col("toxic") - p, p * (1 - p)
        sums = valued.agg(*[F.sum(c) for c in (x * left, left, x * x * bend, x * bend, bend)]).first()
        hessian = np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) + np.eye(2) * 1e-2
        step = np.linalg.solve(hessian, np.array(sums[:2]) - 1e-2 * beta)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the models on labelled documents; ``labels`` has an id and ``toxic`` (0 or 1).

    How common words are is counted over all of ``docs``, and the classes are learned from all labelled
    ones. A quarter of these is left out of the counts and places the logistic curve. Labels that are
    null, or whose document is missing, are ignored; without any, every text scores one half.
    """
    work = new_work_dir(docs.sparkSession, "toxicity")
    ids = labels.select(F.col(f"`{id_col}`").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropna().distinct()
    # Stored and with a condition, the labels give a filter, so that only labelled texts are shuffled.
    ids = stored(ids, f"{work}/ids").where("toxic >= 0")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    labelled = stored(texts.join(ids, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(4))), f"{work}/labelled", FILTERED_JOINS)
    model = _fit_pairs(labelled.where("part > 0"), texts, work)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    valued = labelled.where("part = 0").select("toxic", "text").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([b.column(0), pa.array([sent.value.value(t.as_py()) for t in b.column(1)], pa.float64())], ["toxic", "value"])
            for b in batches
        ),
        "toxic int, value double",
    )
    model.slope, model.shift = _fit_curve(stored(valued, f"{work}/valued"))
    for step in ("ids", "labelled", "vocabulary", "contexts", "pairs", "valued"):
        remove_dir(docs.sparkSession, f"{work}/{step}")
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, from 0 to 1, higher for likelier toxic text.

    Null texts and texts without words get the score of a text that speaks for neither class.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(scored, f"id {kind}, score double")
    return rows.withColumnRenamed("id", id_col)
