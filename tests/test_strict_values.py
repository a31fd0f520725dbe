import datetime as dt

import pytest
from pyspark.sql import functions as F

from nestflow.functions import json as strict
from nestflow.operators import links
from nestflow.plans import links as link_jobs
from nestflow.sources import files


def test_large_arrays_are_split_into_records(spark, monkeypatch):
    body = ' [{"order_id": 1, "note": "a"}, null, [2], 3.5]\n'
    docs = spark.createDataFrame([("a.json", body), ("b.json", "[1] x"), ("c.json", "{}")], "file_name string, body string")
    whole = sorted(map(str, files.records_as_text(files.json_records(docs)).where("file_name = 'a.json'").collect()))
    monkeypatch.setattr(strict, "LARGE_TEXT_BYTES", 4)
    split = files.records_as_text(files.json_records(docs)).collect()
    assert sorted(map(str, (r for r in split if r.file_name == "a.json"))) == whole and len(whole) == 4
    assert {r.file_name for r in split} == {"a.json", "c.json"}


def test_large_objects_are_parsed_whole(spark, monkeypatch):
    monkeypatch.setattr(strict, "LARGE_TEXT_BYTES", 4)
    bodies = [' {"order_id": 1, "items": [7.0]} ', '{"order_id": 1} x', '{"order_id": 1', '{"a": 1, "a": 2}', '"a long string"']
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_name string, body string")
    rows = docs.select(strict.is_strict_json("body"), F.size(strict.strict_json_records("body"))).collect()
    assert [tuple(r) for r in rows] == [(True, 1), (False, None), (False, None), (False, None), (True, 1)]


def test_hot_codes_are_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        hits = spark.range(0, 60_000, 1, 8).selectExpr("id as hit_id", "if(id % 10 < 6, 'b', concat('x', id % 5000)) as short_code")
        mappings = spark.range(5000).selectExpr("id", "'u' as long_url", "if(id = 0, 'b', concat('x', id)) as short_code")
        for result in (links.resolve_codes(hits, mappings), links.unresolved_codes(hits, mappings)):
            rows = result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
            assert len(rows) in (60_000, sum(i % 10 >= 6 and i % 5000 == 0 for i in range(60_000)))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def folder(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    mappings = [(1, "https://a.example/", "b", 0, at), (2, "https://b.example/", None, 0, at)]
    requests = [(10, "https://c.example/", at, at), (11, "x" * 2049, at, at)]
    hits = [(100, "b", at, at, None), (100, "b", at, at, None), (101, "d", at, at, None)]
    spark.createDataFrame(mappings, links.MAPPING_SCHEMA).write.parquet(f"{tmp_path}/link_mappings.parquet")
    spark.createDataFrame(requests, "request_id bigint, long_url string, requested_at timestamp, received_at timestamp").write.parquet(f"{tmp_path}/link_requests.parquet")
    spark.createDataFrame(hits, "hit_id bigint, short_code string, requested_at timestamp, received_at timestamp, referrer string").write.parquet(f"{tmp_path}/link_hits.parquet")
    return str(tmp_path)


def test_link_jobs_store_what_they_return(spark, folder):
    out = f"{folder}/registered"
    assert [(r.request_id, r.id, r.short_code) for r in link_jobs.shorten_requests(spark, folder, target=out).collect()] == [(10, 3, "d")]
    assert sorted(r.id for r in spark.read.parquet(f"{out}/link_mappings").collect()) == [1, 2, 3]
    assert [r.request_id for r in spark.read.parquet(f"{out}/rejects").collect()] == [11]
    resolved = link_jobs.register_then_resolve(spark, folder, target=f"{folder}/second").collect()
    assert sorted((r.hit_id, r.outcome) for r in resolved) == [(100, "redirect"), (100, "redirect"), (101, "redirect")]
    link_jobs.hit_counts_by_code(spark, folder, target=f"{folder}/counted")
    assert {r.id: r.hit_count for r in spark.read.parquet(f"{folder}/counted").collect()} == {1: 1, 2: 0}
    link_jobs.repair_missing_codes(spark, folder, target=f"{folder}/repaired")
    assert {r.id: r.short_code for r in spark.read.parquet(f"{folder}/repaired").collect()} == {1: "b", 2: "c"}
    link_jobs.shorten_rejects(spark, folder, target=f"{folder}/refused")
    assert spark.read.parquet(f"{folder}/refused").first().url_length == 2049
