"""How the tokens of two tokenizers stand against each other, over a whole corpus.

Both tokenizers cut a text into tokens, and wherever two tokens end at the same byte, a group ends.
Tokens of the same group are linked. The corpus tells which links are usual: a pair of token ids counts
once for each document that links it.

Equal texts are common, so the documents are first shuffled by their full text. Each different text is
tokenized and aligned once, its pairs count as often as it has copies, and its measures are joined back
to the ids by a fingerprint. Within a text, the same holds for words: tokens of neither kind reach across
the blank before a word, so each different word of a batch is aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.shingles import in_slices, word_hashes
from nestflow.llm.tables import stored
from nestflow.llm.tokens import ByteTokenizer
from nestflow.llm.words import BYTE_VALUES, strings_between
from nestflow.session import new_work_dir

# Pair counts are sent to the tasks in blocks of at most so many pairs (24 bytes each).
PAIRS_PER_BLOCK = 2_000_000
_BLANK = "▁"
_MEASURES = "print binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class PieceTokenizer:
    """Encodes with a sentencepiece file, and knows each token's bytes.

    Pieces may only have blanks at their start, so that words can be encoded one by one.
    """

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        if any(_BLANK in piece.lstrip(_BLANK) for piece in pieces):
            raise ValueError(f"{path}: a piece has a blank after its first word")
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace(_BLANK, " ").encode() for i, piece in enumerate(pieces)
        ]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that start with a blank, which the model adds itself."""
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


class _Spelling:
    """The bytes of each token id as flat arrays."""

    def __init__(self, tokens: list[bytes]):
        self._sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self._sizes[ids]

    def spells(self, ids: np.ndarray, bounds: np.ndarray, raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the ids between ``bounds`` spell each text, whose bytes follow one another in ``raw``."""
        written = _sums(self._sizes[ids], bounds)
        same = written == lengths
        spelled = self._data[_spread(self._starts[ids], self._sizes[ids])][np.repeat(same, written)]
        wrong = spelled != raw[np.repeat(same, lengths)]
        same[np.repeat(np.arange(len(same))[same], lengths[same])[wrong]] = False
        return same


class Aligner:
    """Aligns the two tokenizations of many strings at once."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        self._bytes, self._pieces = ByteTokenizer(byte_tokenizer), PieceTokenizer(piece_tokenizer)
        left = [self._bytes.tokens.get(i, b"") for i in range(max(self._bytes.tokens) + 1)]
        self._spellings = _Spelling(left), _Spelling(self._pieces.tokens)
        self.right_ids = len(self._pieces.tokens)
        # Ids as text behind each of the three separators, padded with zero bytes.
        self._most = max(len(left), self.right_ids)
        self._written = np.array([f"{mark}{i}" for mark in ";,|" for i in range(self._most)], dtype="S")

    def _groups(self, left: np.ndarray, right: np.ndarray, group: tuple[np.ndarray, np.ndarray], texts: np.ndarray) -> list[bytes]:
        """All groups of each text as ``;a,a|b,b``; ``texts`` has the bounds of their tokens of both kinds."""
        codes = np.empty(len(left) + len(right), dtype=np.int64)
        earlier = np.searchsorted(group[1], group[0]), np.searchsorted(group[0], group[1], side="right")
        for ids, own, before, mark in ((left, group[0], earlier[0], 0), (right, group[1], earlier[1], 2)):
            first = np.diff(own, prepend=-1) != 0
            codes[np.arange(len(ids)) + before] = ids + self._most * np.where(first, mark, 1)
        sizes = np.char.str_len(self._written)[codes]
        data = self._written[codes].tobytes().replace(b"\0", b"")
        ends = np.concatenate(([0], np.cumsum(sizes)))[texts].tolist()
        return [data[i:j] for i, j in zip(ends[:-1], ends[1:])]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text (each starts with a blank): numbers of tokens, groups and links, its groups as
        text, and its linked pairs, which lie between its ``bounds``. All are empty if the tokens
        of either kind don't spell the text.
        """
        lengths = np.array([len(text.encode()) for text in texts], dtype=np.int64)
        raw, good = np.frombuffer("".join(texts).encode(), dtype=np.uint8), np.ones(len(texts), dtype=bool)
        sides = []
        for ids, spelling in zip((self._bytes.ordinary_ids(texts), self._pieces.ids(texts)), self._spellings):
            counts = np.array([len(own) for own in ids], dtype=np.int64)
            flat = np.fromiter((i for own in ids for i in own), dtype=np.int64, count=counts.sum())
            good &= spelling.spells(flat, np.concatenate(([0], np.cumsum(counts))), raw, lengths)
            sides.append((flat, counts))
        (left, n_a), (right, n_b) = ((flat[np.repeat(good, counts)], counts * good) for flat, counts in sides)
        left_ends, right_ends = (np.cumsum(s.sizes(ids)) for s, ids in zip(self._spellings, (left, right)))
        cuts = np.intersect1d(left_ends, right_ends, assume_unique=True)
        group = np.searchsorted(cuts, left_ends), np.searchsorted(cuts, right_ends)
        a, b = (np.bincount(g, minlength=len(cuts)) for g in group)
        token_bounds = np.concatenate(([0], np.cumsum(n_a)))
        group_bounds = np.append(group[0], len(cuts))[token_bounds]
        partners = b[group[0]]
        pairs = np.repeat(left, partners) * self.right_ids + right[_spread((np.cumsum(b) - b)[group[0]], partners)]
        links = _sums(a * b, group_bounds)
        return {
            "good": good,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(group_bounds),
            "n_links": links,
            "groups": self._groups(left, right, group, token_bounds + np.concatenate(([0], np.cumsum(n_b)))),
            "pairs": pairs,
            "bounds": np.concatenate(([0], np.cumsum(links))),
        }


def _word_starts(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Where both tokenizers surely start a new token: at texts, and at blanks before or after a visible ASCII character."""
    visible = np.zeros(256, dtype=bool)
    visible[33:127] = True
    cut = np.zeros(len(data), dtype=bool)
    before, here, after = data[:-2], data[1:-1], data[2:]
    cut[1:-1] = (here == 32) & (before != 32) & (visible[before] | visible[after])
    cut[limits[1:] - 1] = False
    cut[limits[:-1]] = True
    return np.flatnonzero(cut)


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Measures, groups and different pairs of each text."""
    aligner = Aligner(*paths)
    for batch in (part for whole in batches for part in in_slices(whole, 0)):
        empty, blank = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        texts = pc.binary_join_element_wise(empty, batch.column(0).cast(pa.large_string()), blank)
        limits = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
        starts = _word_starts(data[: limits[-1]], limits)
        ends = np.append(starts[1:], limits[-1])
        _, first, word = np.unique(word_hashes(data, starts, ends, BYTE_VALUES), return_index=True, return_inverse=True)
        found = aligner.align(strings_between(data, starts[first], ends[first]).to_pylist())
        bounds = np.searchsorted(starts, limits)
        good = _sums(~found["good"][word], bounds) == 0
        columns = {name: np.where(good, _sums(found[name][word], bounds), 0) for name in ("n_a", "n_b", "n_groups", "n_links")}
        groups = [
            b"".join([found["groups"][w] for w in word[i:j].tolist()])[1:] if ok else b"" for i, j, ok in zip(bounds[:-1], bounds[1:], good)
        ]
        sizes = np.diff(found["bounds"])[word] * np.repeat(good, np.diff(bounds))
        codes = found["pairs"][_spread(found["bounds"][:-1][word], sizes)]
        text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), sizes)
        most = int(codes.max(initial=0)) + 1
        codes, times = np.unique(text * most + codes, return_counts=True)
        offsets = pa.array(np.searchsorted(codes, np.arange(len(texts) + 1) * most), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(1),
                batch.column(2),
                *map(pa.array, columns.values()),
                pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups]),
                pa.ListArray.from_arrays(offsets, pa.array(codes % most)),
                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
            ],
            ["print", "copies", *columns, "groups", "pairs", "times"],
        )


def _rated(batches: Iterator[pa.RecordBatch], block: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per text: over its links whose pair is in the block, the sum of counts and how many are the best."""
    for batch in batches:
        pairs = batch.column(1).flatten().to_numpy()
        times = batch.column(2).flatten().to_numpy().astype(np.int64)
        at = np.minimum(np.searchsorted(block["pair"], pairs), max(len(block["pair"]) - 1, 0))
        times = np.where(block["pair"][at] == pairs, times, 0) if len(block["pair"]) else times * 0
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())))
        counts, best = (block[c][at] if len(pairs) else times for c in ("documents", "best"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(_sums(times * best, bounds)), pa.array(_sums(times * counts, bounds))], ["print", "n_best", "count_sum"]
        )


def align_tokenizers(
    docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align two tokenizations of every text: ``byte_tokenizer`` (A, a byte-level BPE file) and
    ``piece_tokenizer`` (B, a sentencepiece file).

    Returns one row per row of ``docs``: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is in as many documents as any pair with that A id), ``count_sum`` (the numbers of
    documents of all links' pairs added up) and ``groups_sha256`` (of the groups as text). Null and empty
    texts, and those that B does not keep byte for byte, have no tokens: zeros and an empty string.
    Repeated rows count each time. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "alignment")
    fingerprint = F.unhex(F.sha2("text", 256)).alias("print")
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select("text", fingerprint, "copies")
    paths = (byte_tokenizer, piece_tokenizer)
    measured = stored(texts.mapInArrow(lambda b: _aligned(b, paths), _MEASURES), f"{work}/measured")

    right_ids = len(PieceTokenizer(piece_tokenizer).tokens)
    counts = measured.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    counts = stored(counts.withColumn("left", F.expr(f"pair div {right_ids}")), f"{work}/counts")
    highest = counts.groupBy("left").agg(F.max("documents").alias("highest"))
    counts = counts.join(highest, "left").selectExpr("pair", "documents", "documents = highest as best")
    blocks = max(1, -(-counts.count() // PAIRS_PER_BLOCK))
    rated = None
    for block in range(blocks):
        own = counts.where(F.pmod(F.hash("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast({c: own[c].to_numpy() for c in own.column_names})
        some = measured.select("print", "pairs", "times").mapInArrow(
            lambda b, sent=sent: _rated(b, sent.value), "print binary, n_best long, count_sum long"
        )
        rated = some if rated is None else rated.union(some)
    rated = rated.groupBy("print").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    results = measured.drop("copies", "pairs", "times").join(rated.hint("merge"), "print")
    rows = docs.select("id", fingerprint).join(results.hint("merge"), "print", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return rows.select(F.col("id").alias(id_col), *numbers, F.coalesce("groups", F.lit("")).alias("groups_sha256"))
