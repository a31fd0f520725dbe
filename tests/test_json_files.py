import pytest
from pyspark.sql import functions as F
from nestflow.operators.reshape import NameCollision, flatten
from nestflow.session import new_work_dir
from nestflow.sources import files

STRICT = {
    '{"a":1}': True,
    ' [1, null, 3] \n': True,
    '"s"': True,
    "null": True,
    "12345678901234567890": True,
    "[]": True,
    "1 2": False,
    "[1][2]": False,
    "1,2": False,
    "1]": False,
    "": False,
    "   ": False,
    '{"a":1,"a":2}': False,
    "{a:1}": False,
    "[1,]": False,
    '{"x":NaN}': False,
    '{"a":1} trailing': False,
}


def docs(spark, bodies):
    return spark.createDataFrame([(f"f{i:03d}.json", b) for i, b in enumerate(bodies)], "file_name string, body string")


def test_strict_json(spark):
    df = docs(spark, list(STRICT))
    good, bad = files.split_malformed(df)
    got_good = {r.body for r in good.collect()}
    assert got_good == {b for b, ok in STRICT.items() if ok}
    assert bad.count() == sum(1 for ok in STRICT.values() if not ok)


def test_records_unnest_only_the_root_array(spark):
    df = docs(spark, ['[{"a":1}, null, 3, [4]]', '{"b":[1,2]}', "[]", "oops"])
    rows = files.records_as_text(files.json_records(df)).collect()
    got = sorted((r.file_name, r.idx, r.record) for r in rows)
    assert got == [
        ("f000.json", 0, '{"a":1}'),
        ("f000.json", 1, "null"),
        ("f000.json", 2, "3"),
        ("f000.json", 3, "[4]"),
        ("f001.json", 0, '{"b":[1,2]}'),
    ]


def files_exist(spark, path):
    from nestflow.sources.tables import table_exists

    return table_exists(spark, path)


def test_flatten_full_multiplies_sibling_arrays(spark):
    df = spark.createDataFrame(
        [(1, [1, 2], [{"x": 1, "y": [7, 8]}], {"p": {"q": 3}}), (2, None, [], None)],
        "id int, a array<int>, b array<struct<x:int,y:array<int>>>, s struct<p:struct<q:int>>",
    )
    out = flatten(df, mode="full")
    assert out.columns == ["id", "a", "b_x", "b_y", "s_p_q"]
    rows = sorted(tuple(r) for r in out.collect() if r.id == 1)
    assert len(rows) == 4 and all(r[4] == 3 for r in rows)
    assert [tuple(r) for r in out.filter("id = 2").collect()] == [(2, None, None, None, None)]


def test_flatten_raises_on_name_collision(spark):
    df = spark.createDataFrame([({"b": 1}, 2)], "a struct<b:int>, a_B int")
    with pytest.raises(NameCollision):
        flatten(df)


def test_inference_reads_files_once_even_if_keys_differ_in_case(spark, monkeypatch):
    from pyspark.sql import DataFrameReader

    root = new_work_dir(spark, "cased")
    spark.createDataFrame([('{"User": 1}',), ('{"user": 2, "n": 1.5}',)], "value string").repartition(2).write.text(root)
    inferred, with_schema, plain, typed = [], set(), DataFrameReader.json, DataFrameReader.schema
    monkeypatch.setattr(DataFrameReader, "schema", lambda self, schema: with_schema.add(id(self)) or typed(self, schema))
    monkeypatch.setattr(DataFrameReader, "json", lambda self, *a, **k: (id(self) in with_schema or inferred.append(self)) and None or plain(self, *a, **k))
    rows = files.scan_json_inferred(spark, root)
    assert rows.columns == ["User", "n", "user__2"]
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, None, None), (None, 1.5, 2)]
    assert len(inferred) == 1
