import datetime as dt

from pyspark.sql import functions as F

from nestflow.operators import links
from nestflow.operators.ids import assign_ids

NOW = dt.datetime(2026, 7, 1)
MAP_SCHEMA = "id bigint, long_url string, short_code string, hit_count int, created_at timestamp_ntz"


def mappings(spark):
    rows = [
        (1, "https://a.example/", "b", 0, NOW),
        (27, "https://b.example/", "B", 0, NOW),
        (2, "bad url", "c", 0, NOW),
        (3, None, None, 0, NOW),
        (4, "https://d.example/", "c", 0, NOW),  # shares code c with id 2; the lowest id wins
    ]
    return spark.createDataFrame(rows, MAP_SCHEMA)


def hits(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "b", t), (1, "b", t), (2, "B", t), (3, " b", t), (4, "c", t), (5, "zz", t), (6, "", t)]
    return spark.createDataFrame(rows, "hit_id bigint, short_code string, requested_at timestamp")


def test_resolve_outcomes(spark):
    got = {(r.hit_id, r.outcome, r.status, r.location) for r in links.resolve(hits(spark), mappings(spark)).collect()}
    assert got == {
        (1, "redirect", 302, "https://a.example/"),
        (2, "redirect", 302, "https://b.example/"),
        (3, "not_found", None, None),
        (4, "invalid_url", None, None),
        (5, "not_found", None, None),
        (6, "not_found", None, None),
    }
    assert links.resolve(hits(spark), mappings(spark)).count() == 7


def test_unresolved_and_strict(spark):
    got = sorted(r.hit_id for r in links.unresolved_codes(hits(spark), mappings(spark)).collect())
    assert got == [3, 5, 6]
    try:
        links.unresolved_codes(hits(spark), mappings(spark), strict=True)
        raise AssertionError("strict mode must raise")
    except links.UnknownShortCode:
        pass


def test_hit_counts_count_distinct_hits(spark):
    got = {r.id: r.hit_count for r in links.hit_counts(mappings(spark), hits(spark)).collect()}
    assert got == {1: 1, 27: 1, 2: 1, 3: 0, 4: 0}


def test_assign_ids_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 97).alias("k1"), (F.col("id") * 7919 % 20011).alias("k2")
    )
    expected = sorted(df.collect(), key=lambda r: (r.k1, r.k2))
    for parts in (1, 7):
        numbered = assign_ids(df.repartition(parts), ["k1", "k2"], after=10, out="seq", rows_per_range=1500)
        got = sorted(numbered.collect(), key=lambda r: r.seq)
        assert [r.seq for r in got] == list(range(11, 20011))
        assert [(r.k1, r.k2) for r in got] == [(r.k1, r.k2) for r in expected]


def test_assign_ids_splits_a_hot_first_key(spark):
    # A third of the rows share one first key; ranges are cut on the whole key tuple.
    df = spark.range(0, 9000).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("k1"), F.col("id").alias("k2")
    )
    numbered = assign_ids(df, ["k1", "k2"], out="seq", rows_per_range=500)
    seqs = sorted(r.seq for r in numbered.collect())
    assert seqs == list(range(1, 9001))


def test_shorten_rejects_long_urls_and_continues_ids(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame(
        [(10, "x" * 2048, t), (11, "y" * 2049, t), (12, None, t), (13, "https://a.example/", t)],
        "request_id bigint, long_url string, received_at timestamp",
    )
    new_rows, rejected = links.shorten(reqs, mappings(spark), NOW)
    got = sorted((r.request_id, r.id, r.short_code, r.hit_count) for r in new_rows.collect())
    assert got == [(10, 28, "C", 0), (12, 29, "D", 0), (13, 30, "E", 0)]
    assert [(r.request_id, r.url_length) for r in rejected.collect()] == [(11, 2049)]


def test_case_clashes_and_duplicates(spark):
    clashes = links.case_clashes(mappings(spark)).collect()
    assert [(r.folded_code, r.codes, r.n) for r in clashes] == [("b", ["B", "b"], 2)]
    dups = {(r.key_name, r.key_value, r.n) for r in links.duplicate_keys(mappings(spark)).collect()}
    assert dups == {("short_code", "c", 2)}


def test_repair_fills_only_missing_codes(spark):
    got = {r.id: r.short_code for r in links.repair_missing_codes(mappings(spark)).collect()}
    assert got == {1: "b", 27: "B", 2: "c", 3: "d", 4: "c"}


def test_evolve_mapping_table_adds_columns_once(spark):
    import uuid

    from nestflow.plans.links import evolve_mapping_table
    from nestflow.session import new_work_dir

    name = f"old_mappings_{uuid.uuid4().hex[:8]}"
    old = spark.createDataFrame([(1, "https://a.example/x", "b"), (2, None, None)], "id bigint, long_url string, short_code string")
    old.write.option("path", f"{new_work_dir(spark, 'tables')}/{name}").saveAsTable(name)
    first = evolve_mapping_table(spark, name)
    assert [(f.name, f.dataType.simpleString()) for f in first.schema.fields] == [
        ("id", "bigint"), ("long_url", "string"), ("short_code", "string"),
        ("hit_count", "int"), ("created_at", "timestamp_ntz"),
    ]
    again = evolve_mapping_table(spark, name)
    assert again.schema == first.schema
    assert sorted(tuple(r) for r in again.collect()) == [(1, "https://a.example/x", "b", None, None), (2, None, None, None, None)]


def test_evolve_refuses_to_retype_a_column(spark):
    import uuid

    import pytest

    from nestflow.plans.links import evolve_mapping_table
    from nestflow.session import new_work_dir

    name = f"odd_mappings_{uuid.uuid4().hex[:8]}"
    old = spark.createDataFrame([("1", "https://a.example/x")], "id string, long_url string")
    old.write.option("path", f"{new_work_dir(spark, 'tables')}/{name}").saveAsTable(name)
    with pytest.raises(ValueError, match="id"):
        evolve_mapping_table(spark, name)
    assert spark.table(name).columns == ["id", "long_url"]


def test_audit_counts_rows_of_repeated_keys(spark):
    rows = [
        (1, "https://a.example/", "b"), (1, None, "b"), (2, "a b", "c"), (3, "x" * 2049, None),
        (4, "https://a.example/", "C"), (None, "https://a.example/", "zz"),
    ]
    df = spark.createDataFrame([(i, u, c, 0, NOW) for i, u, c in rows], links.MAPPING_SCHEMA)
    assert links.audit(df).first().asDict() == {
        "rows": 6, "null_codes": 1, "wrong_codes": 1, "duplicate_ids": 2, "duplicate_codes": 2,
        "case_clash_codes": 2, "null_urls": 1, "over_long_urls": 1, "invalid_urls": 1,
    }
    assert set(links.audit(df.limit(0)).first()) == {0}
