"""Phrases whose words belong together, mined with few passes over the corpus (Toivonen's method).

A phrase can only be frequent if its parts are. A sample of the documents proposes frequent words
and pairs. One pass over all documents then counts every phrase whose parts are all proposed: the
proposals and their negative border, the smallest phrases that the sample does not propose. Where a
border phrase turns out frequent, longer phrases may have been missed, and another pass counts just
those whose parts are frequent by now. It ends when nothing new was frequent, so the result is exact
whatever the sample held; a poor sample only costs passes.

Most of the border is rare, so it is counted by hash alone, and the few frequent ones are counted
again by their text. Tasks look proposals up in a bit table of fixed size. If it fills up, as on a
very large corpus, more phrases are counted by text than needed, and none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestflow.llm.shingles import in_slices, mix
from nestflow.llm.tables import stored
from nestflow.llm.words import split_words
from nestflow.session import new_work_dir, remove_dir

BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
# One of so many documents is in the sample; what is seen there this often is proposed.
SAMPLE_OF = 8
PROPOSED_FROM = 2
# Counting takes many times the room of the text at hand, so tasks take little of it at once.
SLICE_BYTES = 1 << 20
# The bit table of proposals takes 32 MB.
TABLE_BITS = 28
_COUNTS = "lang string, phrase string, code long, times long"


class Proposals:
    """A set of phrase hashes in a fixed amount of memory; it may hold a few more than were added."""

    def __init__(self):
        self._bits = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        """Only the parts in use travel to the tasks."""
        slots = np.flatnonzero(self._bits).astype(np.int32)
        return slots, self._bits[slots]

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]):
        self.__init__()
        self._bits[state[0]] = state[1]

    def with_codes(self, codes: DataFrame) -> Proposals:
        """A copy with the hashes of a one-column table added. Spark combines them to one row per 64 bits."""
        code = F.col(codes.columns[0])
        slot = F.shiftrightunsigned(code, 64 - TABLE_BITS + 6).alias("slot")
        bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned({codes.columns[0]}, {64 - TABLE_BITS}) & 63))")
        rows = codes.groupBy(slot).agg(F.bit_or(bit).alias("bits")).toArrow()
        more = Proposals()
        more._bits[:] = self._bits
        more._bits[rows["slot"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
        return more

    def hold(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - TABLE_BITS)
        return (self._bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


class _Phrases:
    """Word runs of a batch of (language, text): hashes of words and pairs, and where runs go on."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = split_words(batch.column(1), BLANKS + BREAKS, lower=True)
        self._langs = pc.fill_null(batch.column(0), NO_LANGUAGE)
        names = self._langs.dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names.dictionary.to_pylist()]
        seeds = np.array(seeds, dtype=np.uint64)[names.indices.to_numpy()] if len(batch) else np.empty(0, np.uint64)
        self.one = mix(self.words.hashes ^ seeds[self.words.text])
        breaks = np.zeros(256, dtype=bool)
        breaks[list(BREAKS)] = True
        passed = np.concatenate(([0], np.cumsum(breaks[self.words.data], dtype=np.int64)))
        self.goes_on = (passed[self.words.starts[1:]] == passed[self.words.ends[:-1]]) & (np.diff(self.words.text) == 0)
        self.two = mix(self.one[:-1] * np.uint64(3) + mix(self.one[1:]))

    def named(self, at: np.ndarray, size: int, codes: np.ndarray) -> pa.RecordBatch:
        """The different phrases that start at some words, with how often they do."""
        first, times = np.unique(codes, return_index=True, return_counts=True)[1:]
        at = at[first]
        parts = [self.words.strings(at + k) for k in range(size)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
        return self._rows(self._langs.take(pa.array(self.words.text[at])), phrases, np.zeros(len(at), np.int64), times)

    def hashed(self, codes: np.ndarray) -> pa.RecordBatch:
        codes, times = np.unique(codes, return_counts=True)
        nothing = pa.nulls(len(codes), pa.string())
        return self._rows(nothing, nothing, codes.view(np.int64), times)

    def totals(self) -> pa.RecordBatch:
        """All words of each text's language, as counts of the empty phrase."""
        return self._rows(self._langs, pa.array([""] * len(self._langs), pa.string()), np.zeros(len(self._langs), np.int64), np.diff(self.words.bounds))

    @staticmethod
    def _rows(langs: pa.Array, phrases: pa.Array, codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs, phrases, pa.array(codes), pa.array(times)], ["lang", "phrase", "code", "times"])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words and pairs, by hash."""
    for batch in (part for whole in batches for part in in_slices(whole, 1, size=SLICE_BYTES)):
        found = _Phrases(batch)
        yield found.hashed(np.concatenate((found.one, found.two[found.goes_on])))


def _counted(batches: Iterator[pa.RecordBatch], tables: list[Proposals]) -> Iterator[pa.RecordBatch]:
    """Phrases whose parts are all in the last table, without those that earlier passes counted."""
    for batch in (part for whole in batches for part in in_slices(whole, 1, size=SLICE_BYTES)):
        found = _Phrases(batch)

        def eligible(table: Proposals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Pairs of proposed words, those that are proposed themselves, and triples of such pairs."""
            word = table.hold(found.one)
            pair = found.goes_on & word[:-1] & word[1:]
            proposed = pair & table.hold(found.two)
            return pair, proposed, proposed[:-1] & proposed[1:]

        pair, proposed, triple = eligible(tables[-1])
        if len(tables) == 1:
            yield found.totals()
            yield found.named(np.arange(len(found.one)), 1, found.one)
            yield found.hashed(found.two[pair & ~proposed])
            named = proposed
        else:
            pair_before, proposed_before, triple_before = eligible(tables[-2])
            triple = triple & ~triple_before
            named = pair & ~pair_before
            if len(tables) == 2:  # the first pass counted its border by hash only
                named |= proposed & ~proposed_before
        at = np.flatnonzero(named)
        yield found.named(at, 2, found.two[at])
        at = np.flatnonzero(triple)
        yield found.named(at, 3, mix(found.two[at] * np.uint64(5) + found.one[at + 2]))


def _codes(batches: Iterator[pa.RecordBatch], known: Proposals) -> Iterator[pa.RecordBatch]:
    """Hashes of given words and pairs that are not proposed yet."""
    for batch in batches:
        found = _Phrases(batch)
        single = np.diff(found.words.bounds) == 1
        first = found.words.bounds[:-1]
        codes = np.concatenate((found.one[first[single]], found.two[first[~single]]))
        yield pa.RecordBatch.from_arrays([pa.array(codes[~known.hold(codes)].view(np.int64))], ["code"])


def count_phrases(texts: DataFrame, least: int, folder: str) -> DataFrame:
    """Exact counts of all phrases of up to three words that occur ``least`` times in their language.

    ``texts`` has a language and a text. Also counts, as the empty phrase, all words of a language.
    """
    spark = texts.sparkSession
    total = F.sum("times").alias("times")
    sample = texts.sample(1 / SAMPLE_OF, seed=1).mapInArrow(_sampled, _COUNTS)
    seen = sample.groupBy("code").agg(total).where(F.col("times") >= PROPOSED_FROM)
    tables, passes = [Proposals().with_codes(seen.select("code"))], []
    while True:
        # Tasks need the last two tables; the number of tables tells them the pass.
        sent = spark.sparkContext.broadcast([None] * (len(tables) - 2) + tables[-2:])
        counts = texts.mapInArrow(lambda b, sent=sent: _counted(b, sent.value), _COUNTS).groupBy("lang", "phrase", "code").agg(total)
        counts = stored(counts.where((F.col("times") >= least) | (F.col("phrase") == "")), f"{folder}/pass-{len(passes)}")
        passes.append(counts.where("phrase is not null").select("lang", "phrase", "times"))
        short = passes[-1].where("phrase <> '' and phrase not like '% % %'").select("lang", "phrase")
        new = short.mapInArrow(lambda b, sent=sent: _codes(b, sent.value[-1]), "code long")
        new = stored(new.union(counts.where("phrase is null").select("code")), f"{folder}/border-{len(passes)}")
        if new.isEmpty():
            break
        tables.append(tables[-1].with_codes(new))
    counts = passes[0]
    for more in passes[1:]:
        counts = counts.union(more)
    return counts


def _cut(counts: DataFrame, phrases: DataFrame, words: int) -> DataFrame:
    """Phrases cut after their first ``words`` words, with the counts of both parts and the score."""
    left = F.substring_index("phrase", " ", words)
    right = F.expr(f"substr(phrase, length(substring_index(phrase, ' ', {words})) + 2)")
    cut = phrases.select("*", left.alias("left"), right.alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    # Squares of counts can pass 64 bits, so all factors are decimals.
    a, l, r = (F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r"))
    cut = cut.withColumns({"over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "under": l * r})
    return cut.select("lang", "phrase", "a", F.expr("over div under").alias("score"), F.lit(words).alias("cut"), "l", "r")


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, top: int = 2000, share: int = 50
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words belong together most.

    Phrases end at punctuation and line ends, A-Z count as a-z, and only phrases with ``least``
    occurrences take part. A phrase scores ``1000000 * a * a / (l * r)``, rounded down, with its own
    count ``a`` and those of its parts at the cut that scores lowest (ties: the first such cut). A
    phrase is left out if ``share`` percent of its occurrences lie in one longer phrase.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score. Ties rank by
    count, then by the phrase's bytes. Documents without a language count as ``und``; null and empty
    texts have no phrases; repeated rows count each time. Other columns of ``docs`` are ignored.
    """
    work = new_work_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    counts = stored(count_phrases(texts, least, work), f"{work}/counts")
    phrases = counts.where("phrase like '% %'").withColumnRenamed("times", "a")
    longer = phrases.where("phrase like '% % %'")

    scored = _cut(counts, phrases, 1).union(_cut(counts, longer, 2))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    inside = longer.select(
        "lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "a"
    )
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longest is null or 100 * longest < {share} * a"))
    ranked = kept.select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    found = ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    found = stored(found, f"{work}/found")
    remove_dir(docs.sparkSession, f"{work}/counts")
    return found
