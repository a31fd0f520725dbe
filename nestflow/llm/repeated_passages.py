"""Passages that stand earlier in the corpus, found by parsing documents relative to it.

As in relative Lempel-Ziv parsing, a document is written as factors: stretches that also stand in the
reference, here all text that comes before it. No single index could hold a large corpus, so the
reference is cut into small overlapping blocks, and every different block is indexed once, with the
first document that holds it.

- Blocks are cut where the text itself says so: each window of ``window`` words belongs to its
  smallest word run of ``ANCHOR`` words by hash, and neighbouring windows with the same run form a
  block. Equal passages are therefore cut alike, wherever they stand.
- A document's factors are its runs of blocks known from earlier documents. They are found by hash
  joins on blocks, each about a dozen words further on than the one before.
- Factors end at blocks that differ. Of these, only windows whose anchor other blocks have too can be
  known, and these are looked up one by one. So no repeated window is missed at a factor's boundary.

Everything is joined by hashes of 128 bits, one row per block or window, so a passage of a third of
all documents costs one row in each of them and never a pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.shingles import in_slices, mix
from nestflow.llm.tables import stored
from nestflow.llm.words import Words, split_words
from nestflow.session import new_work_dir, remove_dir

BLANKS = b" \t\n\x0b\x0c\r"
WINDOW = 20
ANCHOR = 5
_LAST_ID = 2**63 - 1


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each whole window of a text starts, and the hash of its anchor."""
    length = min(ANCHOR, window)
    starts = np.arange(max(0, len(words.starts) - window + 1))
    starts = starts[words.text[starts] == words.text[starts + window - 1]]
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    every = np.arange(len(words.starts) - length + 1)
    runs = words.run_hashes(every, every + length)
    choice = np.lib.stride_tricks.sliding_window_view(runs, window - length + 1)[starts].argmin(axis=1)
    return starts, starts + choice


def _blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the number of each window's block, and the blocks' anchors and hashes."""
    starts, anchors = _windows(words, window)
    if not len(starts):
        return starts, starts, np.empty(0, np.int64), np.empty(0, np.int64)
    turn = np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
    first = np.flatnonzero(turn)
    last = np.concatenate((first[1:], [len(starts)])) - 1
    at = anchors[first]
    anchor = words.run_hashes(at, at + min(ANCHOR, window)).view(np.int64)
    return starts, np.cumsum(turn) - 1, anchor, words.run_hashes(starts[first], starts[last] + window).view(np.int64)


def _rows(batch: pa.RecordBatch, texts: np.ndarray, anchor: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """One row per different (text, anchor, code), with the text's id."""
    order = np.lexsort((code, anchor, texts))
    texts, anchor, code = texts[order], anchor[order], code[order]
    new = np.ones(len(texts), dtype=bool)
    new[1:] = (np.diff(texts) != 0) | (anchor[1:] != anchor[:-1]) | (code[1:] != code[:-1])
    ids = batch.column(0).take(pa.array(texts[new]))
    return pa.RecordBatch.from_arrays([ids, pa.array(anchor[new]), pa.array(code[new])], ["id", "anchor", "code"])


def _block_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in in_slices(whole, 1)):
        words = split_words(batch.column(1), BLANKS)
        starts, number, anchor, code = _blocks(words, window)
        first = np.searchsorted(number, np.arange(len(anchor)))
        yield _rows(batch, words.text[starts[first]], anchor, code)


def _boundary_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the blocks whose anchors are listed beside the text."""
    for batch in (part for whole in batches for part in in_slices(whole, 1)):
        words = split_words(batch.column(1), BLANKS)
        starts, number, anchor, _ = _blocks(words, window)
        texts = words.text[starts]
        asked = _listed(batch.column(2), texts, anchor[number])
        starts, texts = starts[asked], texts[asked]
        yield _rows(batch, texts, anchor[number][asked], words.run_hashes(starts, starts + window).view(np.int64))


def _listed(lists: pa.Array, texts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code is in the list of its text."""
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists], dtype=np.int64)
    owner = np.repeat(np.arange(len(lists)), sizes).astype(np.uint64)
    wanted = mix(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ mix(owner))
    return np.isin(mix(codes.view(np.uint64) ^ mix(texts.astype(np.uint64))), wanted)


def _repeated(words: Words, window: int, blocks: pa.Array, windows: pa.Array) -> np.ndarray:
    """Which words are covered by a window that stands earlier, in this text or another."""
    starts, number, _, code = _blocks(words, window)
    if not len(starts):
        return np.zeros(len(words.starts), dtype=bool)
    texts = words.text[starts]
    hashes = words.run_hashes(starts, starts + window)
    within = mix(hashes ^ mix(texts.astype(np.uint64)))
    known = np.ones(len(starts), dtype=bool)
    known[np.unique(within, return_index=True)[1]] = False
    known |= _listed(blocks, texts, code[number]) | _listed(windows, texts, hashes.view(np.int64))
    cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
    cover[starts[known]] += 1
    np.subtract.at(cover, starts[known] + window, 1)
    return np.cumsum(cover)[:-1] > 0


def _spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Per text: its words, the repeated spans as word positions, and what is left of it."""
    for batch in (part for whole in batches for part in in_slices(whole, 1)):
        words = split_words(batch.column(1), BLANKS)
        gone = _repeated(words, window, batch.column(2), batch.column(3))
        strings = words.strings()
        spans, kept = [], []
        for low, high in zip(words.bounds[:-1], words.bounds[1:]):
            flags = np.concatenate(([0], gone[low:high].astype(np.int8), [0]))
            turns = np.flatnonzero(np.diff(flags)).reshape(-1, 2)
            spans.append([{"start": int(a), "end": int(b)} for a, b in turns])
            left = strings[low:high].filter(pa.array(~gone[low:high])) if len(turns) else strings[low:high]
            kept.append(" ".join(left.to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(np.diff(words.bounds)),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.string()),
            ],
            ["id", "n_words", "spans", "kept"],
        )


def _known(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every (anchor, code) with its first and last document, and per document the codes known before it."""
    first = stored(rows.groupBy("anchor", "code").agg(F.min("id").alias("first"), F.max("id").alias("last")), f"{folder}-first")
    shared = first.where("first < last").select("anchor", "code", "first")
    later = rows.join(shared.hint("merge"), ["anchor", "code"]).where("id > first")
    return first, stored(later.groupBy("id").agg(F.collect_set("code").alias("codes")), f"{folder}-known")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Find the words of each document that repeat earlier text for ``window`` words or more.

    "Earlier" means in a document with a smaller id, or before in the same document. Ids are whole
    numbers. Returns one row per row of ``docs``: the id, ``n_words``, ``spans`` (start and end of each
    repeated stretch, counted in words) and ``kept`` (the other words, joined by blanks).

    Null and empty texts have no words, and texts shorter than a window lose none. Rows that share an
    id are not earlier than each other, so repeated rows lose the same words. Rows without an id count
    as one document after all others. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "repeated-passages")
    key = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_LAST_ID))
    texts = docs.select(key.alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = "id long, anchor long, code long"

    blocks = stored(texts.mapInArrow(lambda b: _block_rows(b, window), kind), f"{work}/blocks")
    first, factors = _known(blocks, f"{work}/blocks")
    remove_dir(spark, f"{work}/blocks")
    open_anchors = first.groupBy("anchor").count().where("count > 1").select("anchor")
    ends = first.join(open_anchors.hint("merge"), "anchor").groupBy(F.col("first").alias("id")).agg(F.collect_set("anchor").alias("anchors"))
    ends = stored(ends, f"{work}/boundaries")
    windows = texts.join(ends.hint("merge"), "id").select("id", "text", "anchors")
    windows = stored(windows.mapInArrow(lambda b: _boundary_rows(b, window), kind), f"{work}/windows")
    singles = _known(windows, f"{work}/windows")[1]

    marks = factors.withColumnRenamed("codes", "blocks").join(singles.withColumnRenamed("codes", "windows"), "id", "full")
    marked = texts.join(marks.hint("merge"), "id", "left").select("id", "text", "blocks", "windows")
    found = marked.mapInArrow(
        lambda b: _spans(b, window), "id long, n_words long, spans array<struct<start: long, end: long>>, kept string"
    )
    own = F.when(F.col("id") < _LAST_ID, F.col("id")).cast(docs.schema[id_col].dataType)
    return found.select(own.alias(id_col), "n_words", "spans", "kept")
