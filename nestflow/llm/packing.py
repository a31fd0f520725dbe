"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized once, in parallel, into pieces of at most ``capacity`` tokens. Only the
number of pieces of each length (at most ``capacity`` numbers) goes to the driver, where
``bin_plan`` decides which lengths share a sequence. Each piece then finds its place from its rank
among the pieces of its length: tasks number their own pieces, and running totals per task make the
ranks global, so no task sees all pieces of a length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestflow.llm.bin_plan import Filling, plan_bins
from nestflow.llm.tables import stored
from nestflow.llm.tokens import ByteTokenizer
from nestflow.session import new_work_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Token pieces of each document, with their rank among this task's pieces of equal length."""
    tokenizer, seen, task = ByteTokenizer(tokenizer_path), Counter(), TaskContext.get().partitionId()
    for batch in batches:
        rows = []
        for row, text in enumerate(batch.column(1)):
            ids = np.array([*tokenizer.ids(text.as_py() or ""), END_OF_DOCUMENT], dtype="<u4")
            # Only the first piece of a cut document is short; the others are full sequences.
            start, end = 0, (len(ids) - 1) % capacity + 1
            for piece in range(-(-len(ids) // capacity)):
                rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end]), task, seen[end - start]))
                seen[end - start] += 1
                start, end = end, end + capacity
        source, *columns = (np.array(c, dtype=np.int64) for c in zip(*rows)) if rows else [np.empty(0, np.int64)] * 7
        names = ["id", "piece", "start", "length", "ids_crc32", "task", "rank"]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *map(pa.array, columns)], names)


def _places(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each run of equal-length pieces: where it starts, its first sequence, its offset there."""
    runs, used, sequence = [], Counter(), 0
    for filling in plan:
        offset = 0
        for length, count in filling.parts:
            runs.append((length, used[length], sequence, count, offset))
            used[length] += count * filling.times
            offset += length * count
        sequence += filling.times
    runs.sort()
    return dict(zip(("length", "first", "sequence", "count", "offset"), np.array(runs, dtype=np.int64).reshape(-1, 5).T))


def _placed(batches: Iterator[pa.RecordBatch], places: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    ends = np.searchsorted(places["length"], np.arange(places["length"].max(initial=0) + 2))
    for batch in batches:
        length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
        at = np.empty(len(length), dtype=np.int64)
        for n in np.unique(length):
            own = length == n
            at[own] = ends[n] + np.searchsorted(places["first"][ends[n] : ends[n + 1]], rank[own], side="right") - 1
        nth = rank - places["first"][at]
        columns = {name: batch[name] for name in ("id", "piece", "start", "length", "ids_crc32")}
        columns["sequence_id"] = pa.array(places["sequence"][at] + nth // places["count"][at])
        columns["offset"] = pa.array(places["offset"][at] + nth % places["count"][at] * length)
        yield pa.RecordBatch.from_pydict(columns)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Place every document's tokens, closed by an end token, in sequences of ``capacity`` tokens.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and ``offset``. A
    document is cut only if it is longer than a sequence. A null text counts as empty, so it is one
    end token; repeated rows are packed each; other columns are ignored.
    """
    work = new_work_dir(docs.sparkSession, "packing")
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        lambda b: _pieces(b, tokenizer_path, capacity),
        f"id {kind}, piece long, start long, length long, ids_crc32 long, task long, rank long",
    )
    pieces = stored(pieces, f"{work}/pieces")
    counts = stored(pieces.groupBy("length", "task").count(), f"{work}/counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_bins(histogram, capacity)))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        lambda b: _placed(b, places.value),
        f"id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return placed.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)
