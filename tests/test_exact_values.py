"""What must survive as it is: numbers, file names, and rows that repeat a key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nestflow.functions import json as strict
from nestflow.operators import links
from nestflow.sources import files

TEXTS = [
    "[1],[2]", '[{"a":1,"a":2},{"b":1}]', "[NaN,1]", "[1,2] x]", '["7"]', "[1]", "[]", "[null,3]", " [1, 2] \n", "[1,]", "[1] 2", "[01]",
    '[{"a":{"b":1,"b":2}}]', '{"a":1}', "['a']", '[[1,2],"x"]', "[7.0]", '["a"]]', "[1", "", "[1]]", "[1],null", '[{"x":1.50}]', '"7"', "7 8",
]


@pytest.mark.parametrize("exact", [False, True])
def test_large_texts_follow_the_same_rules(spark, monkeypatch, exact):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "body string")

    def judged():
        found = F.transform(strict.strict_json_records("body", exact), lambda v: F.concat(F.schema_of_variant(v), F.to_json(v)))
        return docs.select("body", strict.is_strict_json("body"), found).collect()

    small = judged()
    monkeypatch.setattr(strict, "LARGE_TEXT_BYTES", -1)
    assert judged() == small
    assert sum(r[1] for r in small) == 10


def test_file_names_are_kept(spark, tmp_path):
    root = tmp_path / "a b+c" / "root"
    names = ["a+b.json", "a b.json", "a%20b.json", "x/root/y.json", "é.json"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    for folder in (str(root), f"{root}/", f"file:{root}"):
        assert sorted(tuple(r) for r in files.scan_whole_files(spark, folder).collect()) == sorted((n, n) for n in names)


def test_mappings_with_repeated_ids_stay(spark):
    at = dt.datetime(2026, 7, 1)
    rows = [(1, "https://a.example/", "b", 0, at), (1, "https://b.example/", None, 0, at), (1, "https://a.example/", "b", 0, at), (2, "u", None, 0, at)]
    mappings = spark.createDataFrame(rows, links.MAPPING_SCHEMA)
    repaired = links.repair_missing_codes(mappings).collect()
    assert sorted((r.id, r.short_code) for r in repaired) == [(1, "b"), (1, "b"), (1, "b"), (2, "c")]
    hits = spark.createDataFrame([(1, "b"), (2, "b"), (2, "b"), (3, None)], "hit_id bigint, short_code string")
    counted = links.with_hit_counts(mappings, hits)
    assert sorted((r.id, r.short_code or "", r.hit_count) for r in counted.collect()) == [(1, "", 0), (1, "b", 2), (1, "b", 2), (2, "", 0)]
    assert counted.schema["hit_count"].dataType.simpleString() == "bigint"
