"""Finding test items inside documents, allowing for a few character edits.

With an error budget of ``k`` edits, an item cut into ``k + 1`` pieces must keep at least one piece
untouched wherever it occurs. All pieces are searched at once with one Aho-Corasick automaton. Around
each hit the item is compared with Myers' bit-parallel edit distance, which advances a whole column
of the distance table per character. Case and the kind of white space don't count as edits.

Items are handled in blocks of bounded size, each searched in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
BLOCK_CHARACTERS = 2_000_000

Item = tuple[object, str]


def _plain(text: str) -> str:
    """Lower case and blanks for all white space, keeping every character's position."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in "\n\t\r\x0b\x0c\xa0":
        lower = lower.replace(space, " ")
    return lower


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edits between ``pattern`` and any part of ``text``, and the first end of such a part."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    more, less, edits = every, 0, len(pattern)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        across = (((match & more) + more) ^ more) | match | less
        up, down = less | ~(across | more) & every, more & across
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        # A vertical step keeps its place only where the character matches or an edit was just paid.
        steps = match | less
        more, less = down | ~(steps | up) & every, up & steps
        if edits < best[0]:
            best = (edits, end)
    return best


class ItemSearch:
    """Searches many items at once in one text after another."""

    def __init__(self, items: list[Item], error_share: float):
        self.items = [(key, _plain(text), int(len(text) * error_share)) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """(item key, edits, start, end) of the closest occurrence of each item within its budget."""
        text = _plain(text)
        begins: dict[int, set[int]] = {}
        for last, uses in self.automaton.iter(text):
            for number, piece_end in uses:
                begins.setdefault(number, set()).add(last + 1 - piece_end)
        for number, starts in begins.items():
            key, item, budget = self.items[number]
            best, seen_to = None, None
            for start in sorted(starts):
                if seen_to is not None and start <= seen_to:
                    continue  # the window before this one covers it
                seen_to = start + budget
                low = max(0, start - budget)
                edits, end = closest_end(item, text[low : start + len(item) + 2 * budget])
                if edits <= budget and (best is None or edits < best[0]):
                    best = (edits, low, low + end)
            if best:
                edits, low, end = best
                _, length = closest_end(item[::-1], text[low:end][::-1])
                yield key, edits, end - length, end


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Item]]:
    """Items with text, in blocks of bounded size; one block at a time is on the driver."""
    block, size = [], 0
    rows = items.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).where(F.length(F.trim(F.col(f"`{text_col}`"))) > 0)
    for key, text in rows.distinct().toLocalIterator():
        if block and size + len(text) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((key, text))
        size += len(text)
    if block:
        yield block


def _found(batches: Iterator[pa.RecordBatch], block: list[Item], share: float, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    search = ItemSearch(block, share)
    for batch in batches:
        rows = [
            (key.as_py(), *match)
            for key, text in zip(batch.column(0), batch.column(1))
            if text.is_valid
            for match in search.matches(text.as_py())
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def _clean(batches: Iterator[pa.RecordBatch], at: int, block: list[Item], share: float) -> Iterator[pa.RecordBatch]:
    search = ItemSearch(block, share)
    for batch in batches:
        texts = batch.column(at)
        yield batch.filter(pa.array([not t.is_valid or next(search.matches(t.as_py()), None) is None for t in texts], pa.bool_()))


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    error_share: float = ERROR_SHARE,
) -> DataFrame:
    """One row per document and test item found in it: ids, ``edits``, ``start_char``, ``end_char``.

    An item is found where its text occurs with at most ``error_share`` of its characters edited. The
    closest occurrence is reported, the first of equals. Items without text are ignored, null
    documents hold none, and repeated rows are reported each. Other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    whole = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("_text"))
    empty = whole.select(id_col).join(items.select(F.col(f"`{item_col}`").alias(item_col)).limit(0), F.lit(True), "left").limit(0)
    empty = empty.selectExpr("*", "0 as edits", "0 as start_char", "0 as end_char")
    schema = to_arrow_schema(empty.schema)
    parts = [
        whole.mapInArrow(lambda b, block=block: _found(b, block, error_share, schema), empty.schema)
        for block in _blocks(items, item_col, "text")
    ]
    return reduce(DataFrame.union, parts) if parts else empty


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no test item is found."""
    at = docs.columns.index(text_col)
    for block in _blocks(items, "item_id", "text"):
        docs = docs.mapInArrow(lambda b, block=block: _clean(b, at, block, error_share), docs.schema)
    return docs
