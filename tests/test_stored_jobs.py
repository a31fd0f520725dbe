"""Jobs that read a folder of tables, on small tables made for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from nestflow.operators.reshape import flatten
from nestflow.plans import campaign_docs

T0, T1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def save_files(spark, folder, table, time, bodies):
    rows = [(f"f{i}.json", b if isinstance(b, str) else json.dumps(b), T1) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, f"file_name string, body string, {time} timestamp").write.parquet(f"{folder}/{table}.parquet")


def test_campaigns_are_inserted_and_replaced(spark, tmp_path):
    schema = StructType([*campaign_docs.CAMPAIGN.fields, StructField("updated_at", TimestampType())])
    old = [(i, f"old{i}", "live", None, None, None, [], T0) for i in (1, 2)]
    spark.createDataFrame(old, schema).write.parquet(f"{tmp_path}/campaign_store.parquet")
    cards = [{"content": {"id": 5, "country": ["NL"]}}, None]
    bodies = [[{"id": 2, "slug": "a"}, {"id": 2, "slug": "b", "cards": cards}], {"id": 3, "slug": "c"}, {"id": 1.0, "slug": "d"}, "{"]
    save_files(spark, tmp_path, "campaign_files", "received_at", bodies)

    changes = {tuple(r) for r in campaign_docs.campaign_upsert_changes(spark, str(tmp_path)).collect()}
    assert changes == {(2, "replace", 2, "f0.json", 1), (3, "insert", 1, "f1.json", 0)}
    merged = campaign_docs.upsert_campaigns(spark, str(tmp_path), f"{tmp_path}/merged").collect()
    assert {(r.id, r.slug, tuple(r.card_ids)) for r in merged} == {(1, "old1", ()), (2, "b", (5, None)), (3, "c", ())}
    assert spark.read.parquet(f"{tmp_path}/merged").count() == 3
    counts = {tuple(r) for r in campaign_docs.normalize_campaign_files(spark, str(tmp_path)).collect()}
    assert counts == {("campaigns", 3), ("cards", 1), ("rules", 0), ("rejected", 2)}


def test_compatible_flattening_stops_without_top_level_arrays(spark):
    # The structs of the array's elements are opened once; what lies deeper stays.
    df = spark.range(1).select(F.expr("array(struct(1 as a, struct(struct(2 as c) as b) as s))").alias("x"))
    assert flatten(df, mode="full").columns == ["x_a", "x_s_b_c"]
    compat = flatten(df, mode="compat")
    assert compat.count() == 1 and any(f.dataType.typeName() == "struct" for f in compat.schema.fields)
