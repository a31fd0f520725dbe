import random
import re

from pyspark.sql import functions as F

from nestflow.llm.quality import judge_documents, keep_good_documents, text_measures

BREAK = r"[\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = [w for w in re.split(BREAK, text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.sub(BREAK, "", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_python(spark):
    rnd = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a b c a b c", "x x x x", "É😀 <b>|*\n \nÉ😀 <b>|*\x0b", "a b c\nd a b\nc d"]
    texts += ["".join(rnd.choice(["a", "b", "é", " ", "\n", "\t", "$", "c "]) for _ in range(rnd.randint(5, 90))) for _ in range(150)]
    texts.append("over and over again " * 4000)
    docs = spark.createDataFrame(list(enumerate(texts[:-1])), "id long, text string")
    got = dict(docs.select("id", text_measures(F.col("text"))).collect())
    assert {i: tuple(v) for i, v in got.items()} == {i: measured(t) for i, t in enumerate(texts[:-1])}
    long = spark.createDataFrame([(texts[-1],)], "text string").select(text_measures(F.col("text")).alias("m")).select("m.*").first()
    assert tuple(long) == (16000, 13 * 4000 + 3 * 4000, 0, 0, 16000)


def test_unlike_documents_go_and_likely_ones_stay(spark):
    rnd = random.Random(1)
    # Made-up prose of common words, and made-up junk that puts signs behind words.
    words = ["river", "stone", "walks", "green", "under", "evening", "small", "table", "letter", "window"]
    prose = lambda: " ".join(rnd.choice(words) + str(rnd.randint(0, 30)) for _ in range(80))
    rows = [(i, prose() if i % 4 else prose().replace(" ", "$$$ &&& "), "mine") for i in range(200)] + [(200, None, "mine"), (201, "short", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in judge_documents(docs, trusted).collect()}
    good = {i for i in range(200) if i % 4}
    assert {i for i, v in verdicts.items() if v == (False, True)} == good
    assert {i for i, v in verdicts.items() if v[0]} == {200, 201}
    left = keep_good_documents(docs, trusted)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == good


def test_no_documents_and_no_trusted_ones(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ids = spark.createDataFrame([], "doc_id long")
    assert judge_documents(docs, ids).count() == 0
    one = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    assert judge_documents(one, ids).first().kept
