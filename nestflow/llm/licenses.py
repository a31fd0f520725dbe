"""Finding short license notices in documents, also when they were slightly altered.

Texts and notices are compared as lower-case words joined by single blanks, so punctuation and line
breaks don't matter. A notice that may have ``k`` edits is cut into ``k + 1`` seeds, one of which must
occur unchanged. Only around such seeds does the fuzzy matcher of ``regex`` look for the notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a license by themselves, as words in order.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as (label, wording that may have edits, wording that must follow exactly).
NOTICES = (
    ("mit", "released under the mit license", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", ""),
    ("apache-2", "licensed under the apache license version ", "2"),
    ("gpl-2", "licensed under the gnu general public license version ", "2"),
    ("gpl-3", "licensed under the gnu general public license version ", "3"),
    ("lgpl", "gnu lesser general public license", ""),
    ("mpl-2", "subject to the terms of the mozilla public license v ", "2"),
    ("bsd", "redistribution and use in source and binary forms", ""),
    ("cc-by-nc", "licensed under ", "cc by nc"),
    ("cc-by-sa", "licensed under ", "cc by sa"),
    ("cc-by", "licensed under ", "cc by 4 0"),
    ("public-domain", "dedicated to the public domain", ""),
    ("all-rights-reserved", "all rights reserved", ""),
)
EDITS_PER_CHARACTER = 0.1

# Bytes as they count for words: a-z, digits and non-ASCII stay, A-Z becomes a-z, others part words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


class NoticeSearch:
    """Searches all notices in one text after another."""

    def __init__(self, notices: tuple[tuple[str, str, str], ...] = NOTICES):
        self.patterns, seeds = [], {}
        for number, (label, loose, exact) in enumerate(notices):
            edits = int(len(loose) * EDITS_PER_CHARACTER)
            self.patterns.append(
                (label, len(loose) + len(exact), edits, regex.compile(rf"(?b)\b(?:{regex.escape(loose)}){{e<={edits}}}{regex.escape(exact)}\b"))
            )
            cuts = [len(loose) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(loose[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, uses)
        self.automaton.make_automaton()

    def notices(self, text: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, edits) of every notice in a text of blank-separated words."""
        found, seen_to = {}, {}
        for last, uses in self.automaton.iter(text):
            for number, seed_end in uses:
                label, length, edits, pattern = self.patterns[number]
                begin = last + 1 - seed_end
                if begin <= seen_to.get(number, -1):
                    continue  # the window searched before covers this seed
                match = pattern.search(text, max(0, begin - edits), begin + length + 2 * edits + 1)
                if match:
                    found[label, match.start(), match.end()] = sum(match.fuzzy_counts)
                    seen_to[number] = match.end() - seed_end
        return [(*place, edits) for place, edits in sorted(found.items(), key=lambda f: f[0][1:])]


def _phrase_places(words: bytes) -> Iterator[tuple[int, str]]:
    """(index of the first word, label) wherever a phrase's words stand in order."""
    for phrase, label in PHRASES.items():
        needle = f" {phrase} ".encode()
        at = words.find(needle)
        while at >= 0:
            yield words.count(b" ", 0, at), label
            at = words.find(needle, at + 1)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = NoticeSearch()
    schema = pa.schema(
        [
            ("n_words", pa.int64()),
            ("n_base", pa.int64()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("base_labels", pa.string()),
            ("labels", pa.string()),
            ("score", pa.float64()),
            ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64())]))),
        ]
    )
    for batch in batches:
        rows = []
        for value in batch.column(1):
            words = (value.as_py() or "").encode().translate(_WORD_BYTES).split()
            joined = b" " + b" ".join(words) + b" "
            places = sorted(_phrase_places(joined))
            plain = joined.decode()
            notices = search.notices(plain)
            likeness = [1 - edits / (end - start) for _, start, end, edits in notices] + [1.0] * bool(places)
            base = {label for _, label in places}
            rows.append(
                {
                    "n_words": len(words),
                    "n_base": len(places),
                    "first_word": places[0][0] if places else None,
                    "last_word": places[-1][0] if places else None,
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {n[0] for n in notices})),
                    "score": max(likeness, default=0.0),
                    "notices": [
                        {"label": label, "first_word": plain.count(" ", 0, start) - 1, "n_words": len(plain[start:end].split()), "edits": edits}
                        for label, start, end, edits in notices
                    ],
                }
            )
        found = pa.RecordBatch.from_pylist(rows, schema=schema)
        yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *schema.names])


def find_license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the license phrases and notices in its whole text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about exact phrases. ``labels`` adds
    those of the notices, ``score`` is the likeness of the closest one (1: exact, 0: none), and
    ``notices`` lists each with its place. Null and empty texts have no words; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = (
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, first_word: long, n_words: long, edits: long>>"
    )
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(_scanned, columns)
    return rows.withColumnRenamed("id", id_col)
