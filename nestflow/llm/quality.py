"""Quality rules for documents: plain text measures, and likeness to trusted text.

The second rule compares two bags of hashed word n-grams: that of trusted documents and that of the
whole corpus. A document's score is the mean log-likelihood ratio of its n-grams under the two
multinomials, so long and short texts compare fairly. Documents below a fixed threshold go; nothing
is drawn at random, so every run decides alike.

Everything is built from Spark's own expressions. Arrays are bound to lambda variables (``_let``),
because a lambda that refers to an outer expression would evaluate it anew for every element.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
# Runs of letters, digits and underscores, and runs of other visible characters.
TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
BUCKETS = 10_000
TRUSTED_ROWS = 20_000
LEAST_SCORE = -0.25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        hashes = F.transform(windows, lambda w: w["hash"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(windows), F.lit(0)).otherwise(
            _let(F.sort_array(windows), lambda by_hash: _spanned(_starts(by_hash)))
        )

    def _starts(by_hash: Column) -> Column:
        alike = lambda w, k: F.coalesce(F.get(by_hash, k)["hash"] == w["hash"], F.lit(False))
        repeated = F.filter(by_hash, lambda w, k: alike(w, k - 1) | alike(w, k + 1))
        return F.sort_array(F.transform(repeated, lambda w: w["at"]))

    def _spanned(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
        step = lambda so_far, at: F.struct(
            (so_far["total"] + F.least(F.lit(3), at - so_far["last"])).alias("total"), at.alias("last")
        )
        return F.aggregate(starts, first, step, lambda end: end["total"])

    def windows(w: Column) -> Column:
        hashed = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), hashed)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(windows(words), covered))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    words = F.filter(F.split(text, WORD_BREAK), lambda word: word != "")

    def counted(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _words_in_repeats(w).cast("long").alias("n_repeat_words"),
        )

    return _let(words, counted)


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of the hashes of all tokens and of all pairs of neighbouring tokens."""
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))
    pair = lambda h, i, all_: F.pmod(F.when(i > 0, F.xxhash64(F.get(all_, i - 1), h)), F.lit(buckets))
    both = lambda all_: F.concat(
        F.transform(all_, lambda h: F.pmod(h, F.lit(buckets))),
        F.filter(F.transform(all_, lambda h, i: pair(h, i, all_)), lambda b: b.isNotNull()),
    )
    return _let(hashes, both)


def likeness_weights(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", trusted_rows: int = TRUSTED_ROWS
) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in all of ``docs``.

    ``trusted`` has one column of ids. At most ``trusted_rows`` of them, chosen by hash, describe the
    target; the corpus counts always cover every document.
    """
    ids = trusted.toDF("_id").where("_id is not null").distinct().orderBy(F.xxhash64("_id"), "_id").limit(trusted_rows)
    marked = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text")).join(
        F.broadcast(ids.withColumn("_trusted", F.lit(1))), "_id", "left"
    )
    grams = marked.select("_trusted", F.explode(ngram_buckets(F.col("_text"))).alias("bucket"))
    target, corpus = [1.0] * BUCKETS, [1.0] * BUCKETS
    for bucket, n, n_trusted in grams.groupBy("bucket").agg(F.count("*"), F.count("_trusted")).collect():
        corpus[bucket] += n
        target[bucket] += n_trusted
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(corpus)) - math.log(sum(target))
    return [math.log(t) - math.log(c) + shift for t, c in zip(target, corpus)]


def likeness(text: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 for a text without any."""
    # One string that Spark folds into an array constant, instead of thousands of literals.
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    total = lambda grams: F.try_divide(F.aggregate(grams, F.lit(0.0), lambda s, b: s + F.get(table, b.cast("int"))), F.size(grams))
    return F.coalesce(_let(ngram_buckets(text, len(weights)), total), F.lit(0.0))


def quality_verdict(text: Column, weights: list[float], least_score: float = LEAST_SCORE) -> Column:
    """A struct of the text measures, ``score``, ``base_failed`` and ``kept`` for a text.

    A text fails the base rules with fewer than 50 words, or if more than half of its words lie in
    repeated three-word windows. Others are kept if they score at least ``least_score``.
    """
    both = F.struct(text_measures(text).alias("m"), likeness(text, weights).alias("score"))

    def judged(row: Column) -> Column:
        m = row["m"]
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *[m[n].alias(n) for n in names],
            failed.alias("base_failed"),
            (~failed & (row["score"] >= least_score)).alias("kept"),
            row["score"].alias("score"),
        )

    return _let(both, judged)


def judge_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the fields of ``quality_verdict``.

    Other columns of ``docs`` are ignored. Without any trusted document all scores are 0, so only
    the base rules decide.
    """
    weights = likeness_weights(docs, trusted, id_col, text_col)
    judged = docs.select(F.col(f"`{id_col}`").alias(id_col), quality_verdict(F.col(f"`{text_col}`"), weights).alias("_v"))
    return judged.select(id_col, "_v.*")


def keep_good_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    weights = likeness_weights(docs, trusted, id_col, text_col)
    return docs.where(quality_verdict(F.col(f"`{text_col}`"), weights)["kept"])
