import os
import random
import re

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from nestflow.llm.licenses import find_license_notices
from nestflow.llm.token_counts import UnigramCounter, count_tokens, ranked_vocabulary
from nestflow.llm.toxicity import _contexts, _highest_ranks, _registers, _sketches, fit_toxicity_model, score_toxicity


def library_tokenizer(vocabulary):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    return tokenizer


def test_counts_equal_the_tokenizer_library_even_in_ties(spark):
    rnd = random.Random(2)
    for _ in range(100):
        pieces = {"".join(rnd.choice("ab▁") for _ in range(rnd.randint(1, 3))) for _ in range(rnd.randint(1, 9))}
        vocabulary = [(p, float(-rnd.randint(1, 3))) for p in sorted(pieces)]
        counter, library = UnigramCounter(vocabulary), library_tokenizer(vocabulary)
        for _ in range(10):
            text = "".join(rnd.choice("abc ") for _ in range(14))
            assert counter.text(text) == len(library.encode(text, add_special_tokens=False).ids)
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = library_tokenizer(vocabulary)
    texts = [None, "", " \n", "Un été à la mer", "unknown 😀😀 signs", "long " * 5000, "x" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_license_phrases_and_altered_notices(spark):
    texts = {
        1: "Released under the MIT License.\nText. Under the MIT-license under the mit license",
        2: "This is licenced under the Apache License, Version 2.0; see there.",
        3: "Licensed under CC BY-NC 4.0.",
        4: "This work is licensed under the GNU General Public Licence, version 3.",
        5: "The license of the driver is under the table.",
        6: None,
        7: "",
        8: "relaesed undr the mit license",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in find_license_notices(docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert rows[i].n_words == len(words)
    facts = lambda r: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
    assert facts(rows[1]) == (3, 1, 10, "mit", "mit")
    assert facts(rows[2]) == (1, 5, 5, "apache-2", "apache-2") and rows[2].notices[0].edits == 1
    assert facts(rows[3]) == (1, 2, 2, "cc-by-nc", "cc-by-nc")
    assert facts(rows[4]) == (0, None, None, "", "gpl-3") and 0.9 < rows[4].score < 1
    assert (rows[4].notices[0].first_word, rows[4].notices[0].n_words) == (3, 9)
    assert all(facts(rows[i]) == (0, None, None, "", "") and rows[i].score == 0 for i in (5, 6, 7))
    assert facts(rows[8]) == (0, None, None, "", "") or rows[8].labels == "mit"
    assert find_license_notices(docs.limit(0)).count() == 0


def test_held_out_toxic_texts_score_higher(spark):
    rnd = random.Random(9)
    # Made-up prose; the marker words stand for insults.
    plain = [f"{a}{b}" for a in "bcdfgh" for b in ("an", "el", "ir", "om", "ut")]
    words = lambda toxic: [rnd.choice(["zork", "blarg", "fnord"] if toxic and rnd.random() < 0.1 else plain) for _ in range(60)]
    rows = [(i, " ".join(words(i % 5 == 0)), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows if i < 400] + [(1000, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == toxic for i, _, toxic in rows if i >= 400)
    assert right >= 194 and scores[900] == scores[901] < 0.5
    nothing = fit_toxicity_model(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, nothing).collect()} == {0.5}


def test_rare_words_and_fixed_phrases_count(spark):
    rnd = random.Random(4)
    # Made-up prose; "mere zork" stands for an insult that has only one form, "blarg" for one with few labels.
    plain = [f"{a}{b}" for a in "bcdfgh" for b in ("an", "el", "ir", "om", "ut")]
    text = lambda more: " ".join([*rnd.choices(plain, k=20), *more, *rnd.choices(plain, k=20)])
    rows = [(i, text(["mere", "zork"] if i % 2 else ["mere"])) for i in range(200)]
    rows += [(i, text(["blarg"])) for i in range(300, 340)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(i, 1) for i in range(300, 304)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    assert "blarg" in model.words
    assert model.value("ban mere zork del") > model.value("ban mere del") + 0.2


def test_contexts_of_words_are_counted_without_passing_on_every_pair(spark, tmp_path):
    # "often" follows 20,000 different words, "rarely" three.
    rows = spark.range(20_000).selectExpr("concat('w', id, ' often r', id % 3, ' rarely') as text")
    contexts = _contexts(rows.repartition(4), {"often": 1, "rarely": 2, "never": 3}, str(tmp_path / "contexts"))
    assert abs(contexts[1] / 20_000 - 1) < 0.3 and round(contexts[2]) == 3 and contexts[3] == 0
    ids = np.full(20_000, 1)
    (sketch,) = _sketches(_highest_ranks([_registers(np.arange(20_000), ids), _registers(np.arange(5), ids[:5])]))
    assert sketch.num_rows == 1


def test_every_labelled_text_counts(spark):
    """Of the insults made up here, "zork" is common and "blarg" is in one of 600 toxic texts; only all of them tell."""
    text = "concat('c', id % 97, if(id % 2 = 1 and id < 80, ' blarg', concat(' c', id % 89)), ' n', id, if(id % 10 = 1 and id > 80, ' mere zork', ''))"
    docs = spark.range(48_000).selectExpr("id as doc_id", f"{text} as text")
    model = fit_toxicity_model(docs, spark.range(48_000).selectExpr("id as doc_id", "id % 2 as toxic"))
    assert model.value("blarg") > 0.5 and model.value("c1 c2") == 0


def test_copying_many_words_takes_little_more_room_than_they_have():
    import tracemalloc

    import numpy as np

    from nestflow.llm.words import strings_between

    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz" * 100_000, dtype=np.uint8)
    starts = np.arange(0, len(data) - 26, 13)
    tracemalloc.start()
    words = strings_between(data, starts, starts + 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words[:2].to_pylist() == ["abcdefghijklmnopqrst", "nopqrstuvwxyzabcdefg"] and words[-1].as_py() == bytes(data[starts[-1] :][:20]).decode()
    assert peak < 10 * 20 * len(starts)
