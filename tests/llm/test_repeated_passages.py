import random
import re

from nestflow.llm.repeated_passages import remove_repeated_passages


def expected(rows, window):
    """Windows in order of (id, start); those seen at a smaller place are removed."""
    words = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    place = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            run, here = tuple(w[k : k + window]), (i is None, i or 0, k)
            place[run] = min(place.get(run, here), here)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if place[tuple(w[k : k + window])] < (i is None, i or 0, k):
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def found(spark, rows, window):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, anchor string, id int")
    got = remove_repeated_passages(docs, window=window).collect()
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r.kept) for r in got), key=str)


def made_up_rows(seed):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "A", "b", "é", "ç,", "dd", "x.", "日本"])
    passages = [[word() for _ in range(rnd.randint(5, 60))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a b"), (None, "a " * 50), (None, "b " * 45), (4, "a " * 50)]
    for i in range(5, 60):
        words = [word() for _ in range(rnd.randint(0, 30))]
        for _ in range(rnd.randint(0, 4)):
            part = list(rnd.choice(passages))
            if rnd.random() < 0.5:
                part[rnd.randrange(len(part))] = word()
            words += part[rnd.randint(0, 4) :] + [word() for _ in range(rnd.randint(0, 9))]
        rows.append((i, rnd.choice([" ", "\n", " \t"]).join(words)))
    rows += rows[10:14]
    rnd.shuffle(rows)
    return rows


def test_removed_words_equal_brute_force(spark):
    for seed, window in ((1, 20), (2, 20), (3, 8), (4, 3)):
        rows = made_up_rows(seed)
        assert found(spark, rows, window) == expected(rows, window)


def test_repeats_across_documents_and_within_one(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, f"x {passage} y"), (2, f"z {passage}"), (3, "short"), (4, " ".join(f"v{i}" for i in range(20)) + " " + " ".join(f"v{i}" for i in range(20)))]
    assert [(i, gone) for i, _, gone, _ in found(spark, rows, 20)] == [(1, 0), (2, 25), (3, 0), (4, 20)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
