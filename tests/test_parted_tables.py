from nestflow.session import new_work_dir
from nestflow.sources.parts import current_parts, import_table, merge_rows, part_of, read_parts

SCHEMA = "id long, name string, seen int"


def test_a_merge_rewrites_only_the_parts_of_its_keys(spark):
    root = f"{new_work_dir(spark, 'test-parts')}/table"
    rows = {i: (i, f"old{i}", None) for i in range(200)}
    table = spark.createDataFrame([*rows.values(), (None, "x", None), (None, "y", None)], SCHEMA)
    before = import_table(table, root, "id", 16, -1)
    assert len(before) == 16
    changes = spark.createDataFrame([(5, "new", 2), (500, "added", 2)], SCHEMA)
    merge_rows(changes, root, "id", "seen", 16, 0, before)
    late = spark.createDataFrame([(5, "late", 1), (6, "newer", 1)], SCHEMA)
    for _ in range(2):  # the second run stands for a repeated batch
        merge_rows(late, root, "id", "seen", 16, 1, current_parts(spark, root, before=1))
    current = current_parts(spark, root)
    parts = {r.id: r.p for r in spark.createDataFrame([(5,), (6,), (500,)], "id long").select("id", part_of("id", 16).alias("p")).collect()}
    assert {p for p, v in current.items() if v >= 0} == set(parts.values())
    got = read_parts(spark, root, table.schema, current).collect()
    expected = rows | {5: (5, "new", 2), 6: (6, "newer", 1), 500: (500, "added", 2)}
    assert sorted(tuple(r) for r in got if r.id is not None) == sorted(expected.values())
    assert sorted(r.name for r in got if r.id is None) == ["x", "y"]


def test_empty_tables(spark):
    root = f"{new_work_dir(spark, 'test-parts')}/table"
    none = spark.createDataFrame([], SCHEMA)
    current = import_table(none, root, "id", 4, -1)
    merge_rows(none, root, "id", "seen", 4, 0, current)
    assert current_parts(spark, root) == {} and read_parts(spark, root, none.schema, {}).count() == 0
