import datetime as dt

import pytest
from pyspark.sql import functions as F

from nestflow.plans.campaign_docs import checked_records, valid_campaigns
from nestflow.plans.campaign_history import campaign_versions, field_changes
from nestflow.sources.tables import append_rows, evolve_table, scan_table


def day(n, month=1):
    return dt.datetime(2026, month, n, tzinfo=dt.timezone.utc)


def test_versions_and_their_changes(spark, data_dir):
    store = spark.read.parquet(f"{data_dir}/sf0.001/campaign_store.parquet").limit(0)
    at = lambda n: F.lit(day(n)).cast("timestamp")
    row = store.sparkSession.range(1).select(
        *[F.lit({"id": 1, "title": "Old", "slug": "s"}.get(f.name)).cast(f.dataType).alias(f.name) for f in store.schema if f.name not in ("cards", "updated_at")],
        F.array().cast(store.schema["cards"].dataType).alias("cards"), at(9).alias("updated_at"),
    )
    # Made-up campaign documents.
    new = '{"id": 1, "slug": "s", "title": "New", "cards": [{"content": {"title": "c"}}]}'
    old = '{"id": 1, "slug": "s", "title": "Old"}'
    files = [("a", old, day(2)), ("b", new, day(3)), ("c", new, day(4)), ("d", old, day(5)), ("e", '{"id": 2}', day(1)), ("f", "{", day(1))]
    docs = spark.createDataFrame(files, "file_name string, body string, received_at timestamp")
    history = campaign_versions(row.select(store.columns), valid_campaigns(checked_records(docs)))
    got = [(r.id, r.version, r.title, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.orderBy("id", "version").collect()]
    assert got == [(1, 1, "Old", 9, 3), (1, 2, "New", 3, 5), (1, 3, "Old", 5, None), (2, 1, None, 1, None)]
    changes = sorted(tuple(r) for r in field_changes(history).collect())
    path = "cards[0].content.title"
    assert changes == [(1, 2, path, None, "c"), (1, 2, "title", "Old", "New"), (1, 3, path, "c", None), (1, 3, "title", "New", "Old")]


def links_and_hits(spark):
    mappings = [
        (1, "https://User:x@Shop.Example:8080/a", "b", 0, dt.datetime(2026, 1, 10)),
        (2, "rel/x", "c", 0, dt.datetime(2026, 1, 31, 23)),
        (3, "bad url", "d", 0, dt.datetime(2026, 2, 1)),
        (4, "https://late.example/", "b", 0, dt.datetime(2026, 1, 1)),
    ]
    hits = [
        (1, "b", day(9), None), (2, "b", day(10), "https://A.example/x"), (2, "b", day(10), "https://A.example/x"),
        (3, "b", day(1, 3), "//a.example?q"), (4, "c", day(1, 2), "mailto:x@y"), (5, "d", day(2, 2), None), (6, "zz", day(2, 2), None),
    ]
    schema = "hit_id long, short_code string, requested_at timestamp, referrer string"
    return spark.createDataFrame(mappings, "id long, long_url string, short_code string, hit_count int, created_at timestamp_ntz"), spark.createDataFrame(hits, schema)


def test_a_stored_path_grows_by_columns(spark, tmp_path):
    target = str(tmp_path / "table")
    append_rows(spark.createDataFrame([(1, "a")], "id long, name string"), target)
    wider = spark.createDataFrame([(5, "b", 2)], "size int, name string, id long")
    assert evolve_table(spark, target, wider.schema) == ["size"] and evolve_table(spark, target, wider.schema) == []
    append_rows(wider, target)
    assert sorted(tuple(r) for r in scan_table(spark, target).select("id", "name", "size").collect()) == [(1, "a", None), (2, "b", 5)]
    with pytest.raises(ValueError, match="size"):
        evolve_table(spark, target, spark.createDataFrame([], "size string").schema)
