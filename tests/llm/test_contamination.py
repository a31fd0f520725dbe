import random

from nestflow.llm.contamination import ItemSearch, closest_end, drop_contaminated, find_test_items


def least_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance_equals_the_table(spark):
    rnd = random.Random(3)
    for _ in range(800):
        pattern = "".join(rnd.choice("abc") for _ in range(rnd.randint(1, 70)))
        text = "".join(rnd.choice("abc") for _ in range(rnd.randint(0, 90)))
        assert closest_end(pattern, text) == least_edits(pattern, text)


def test_every_item_within_its_budget_is_found():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(20))) for i in range(12)]
    search = ItemSearch(items, 0.05)
    for _ in range(150):
        key, item = rnd.choice(items)
        letters = list(item)
        for _ in range(rnd.randint(0, 9)):
            at = rnd.randrange(len(letters))
            letters[at] = rnd.choice(["", "z", letters[at] + "y"])
        text = " ".join(word() for _ in range(15)) + " " + "".join(letters) + " " + word()
        expected = {k: least_edits(t, text)[0] for k, t in items}
        expected = {k: n for k, n in expected.items() if n <= int(len(dict(items)[k]) * 0.05)}
        assert {k: n for k, n, _, _ in search.matches(text)} == expected


def test_spans_case_and_odd_rows(spark):
    item = "The quick brown fox jumps over the lazy dog near the river bank."
    rows = [(1, "Well: THE quick brown\nfox jumps over the lazy dgo near the river bank. End"), (2, "clean"), (3, None), (4, ""), (5, item), (5, item)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, edits int")
    items = spark.createDataFrame([("a", item), ("b", None), ("c", " "), ("a", item)], "item_id string, text string")
    found = sorted(map(tuple, find_test_items(docs, items).collect()))
    assert found == [(1, "a", 2, 6, 70), (5, "a", 0, 0, 64), (5, "a", 0, 0, 64)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3, 4]
    assert find_test_items(docs, items.limit(0)).count() == 0 and drop_contaminated(docs, items.limit(0)).count() == 6
    assert find_test_items(docs.limit(0), items).count() == 0
