import random
import re
from collections import Counter

from nestflow.llm.collocations import find_collocations


def expected(rows, least, top, share):
    total, counts = Counter(), {}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = []
        frequent = {p: a for p, a in own.items() if a >= least and " " in p}
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {x} " and 100 * b >= share * a for x, b in frequent.items() if x != phrase):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = own[" ".join(words[:k])], own[" ".join(words[k:])]
                cuts.append((1000000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((-score, -a, phrase.encode(), (phrase, a, left, right, total[lang], score)))
        out += [(lang, i, *row[-1]) for i, row in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(seed):
    rnd = random.Random(seed)
    words = ["new", "York", "of", "the", "é", "city", "CITY", "x-y", "日本", "hot", "dog", "a", "b"]
    rows = [("en", None), ("en", ""), (None, "New york. new York"), ("xx", " \t"), ("und", "new york")]
    for _ in range(60):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\x0b", "."]) for _ in range(rnd.randint(0, 60)))
        rows.append((rnd.choice(["en", "en", "de", None]), text + " Hot dog stand " * rnd.randint(0, 2)))
    return rows + rows[20:25]


def test_phrases_equal_brute_force(spark):
    for seed, least, top in ((1, 10, 2000), (2, 2, 15), (3, 30, 2000)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(a, b, "x", 0) for a, b in rows], "lang string, text string, phrase string, times int").repartition(3)
        got = sorted(tuple(r) for r in find_collocations(docs, least=least, top=top).collect())
        assert got == expected(rows, least, top, 50)


def test_sample_without_the_phrase_loses_nothing(spark, monkeypatch):
    """With next to no sample, all phrases come from border failures."""
    monkeypatch.setattr("nestflow.llm.collocations.SAMPLE_OF", 10**9)
    rows = made_up_rows(4)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in find_collocations(docs).collect()) == expected(rows, 10, 2000, 50)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counting_a_large_batch_takes_little_memory():
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from nestflow.llm.collocations import Proposals, _counted

    words = np.random.default_rng(5).integers(0, 5000, (4000, 200)).astype(str)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(words)), pa.array([" ".join(w) for w in words])], ["lang", "text"])
    proposals = Proposals()
    tracemalloc.start()
    total = sum(sum(found["times"].to_pylist()) for found in _counted(iter([batch]), [proposals]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 2 * words.size and peak < 90_000_000
