from corpus_pipeline import near_duplicates


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(80)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [
        (3, text, "a"), (1, near, "b"), (1, near, "c"), (1, other, "d"), (None, text, "e"),
        (None, "only here", "f"), (None, None, "g"), (5, None, "h"), (5, "", "i"), (6, "twice", "j"), (6, "twice", "k"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(r.row for r in kept.collect())
    assert got[0] in "bc" and got[-1] in "jk" and got[1:-1] == ["d", "f", "g", "h", "i"]


def test_no_documents(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string"), "").count() == 0
