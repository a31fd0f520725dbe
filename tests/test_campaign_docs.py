import datetime as dt

from pyspark.sql import functions as F

from nestflow.operators.reshape import child_table
from nestflow.plans import campaign_docs as C
from nestflow.session import new_work_dir

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

CARD = (
    '{"content": {"id": 5, "title": "t", "start_date": "2026-03-01T00:00:00", "images": [], "country": ["NL"]},'
    ' "design": {"id": 9, "header_font_size": {"id": 1, "name": "h1"}},'
    ' "customerRules": [{"ruleid": "r", "operator_value": "ov", "value": null}, null],'
    ' "businessRules": [{"rule": "max", "operator": "<", "value": "3"}]}'
)


def files(spark):
    rows = [
        ("a.json", f'[{{"id": 1, "slug": "s", "cards": [{CARD}, null]}}, 3, {{"slug": "x"}}]', T0),
        ("b.json", '{"id": 2, "cards": {"not": "array"}}', T0),
        ("c.json", '{"id": "7"}', T0),
        ("d.json", '{"id": 1, "title": "newer", "cards": null}', T1),
        ("e.json", '{"id": 1, "id": 2}', T1),
        ("f.json", '{"id": 3, "cards": [{"content": {"start_date": "2026-03-01"}}]}', T1),
    ]
    return spark.createDataFrame(rows, "file_name string, body string, received_at timestamp")


def test_validation_reasons(spark):
    checked = C.checked_records(files(spark))
    got = {(r.file_name, r.idx, r.reason) for r in C.rejected(checked).collect()}
    assert got == {
        ("a.json", 1, "not_object"),
        ("a.json", 2, "missing_id"),
        ("b.json", 0, "bad_cards"),
        ("c.json", 0, "type_mismatch"),
        ("e.json", None, "malformed_file"),
        ("f.json", 0, "type_mismatch"),
    }


def test_headers_cards_rules(spark):
    valid = C.valid_campaigns(C.checked_records(files(spark)))
    assert sorted((r.file_name, r.id, r.title) for r in C.headers(valid).collect()) == [
        ("a.json", 1, None),
        ("d.json", 1, "newer"),
    ]
    cards = C.cards(valid).collect()
    assert len(cards) == 1 and cards[0].card_pos == 0 and cards[0].design_id == 9
    assert cards[0].content.start_date == dt.datetime(2026, 3, 1)
    assert cards[0].header_font_size.name == "h1"
    rules = sorted((r.rule_type, r.rule_pos, r.value) for r in C.rules(valid).collect())
    assert rules == [("business", 0, "3"), ("customer", 0, "ov")]


def test_latest_version_wins_in_merge(spark):
    store = spark.createDataFrame(
        [(1, "old", None, [], dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)), (9, "keep", None, [], dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))],
        "id bigint, title string, slot struct<id:bigint>, cards array<struct<preview_html:string>>, updated_at timestamp",
    )
    store = store.select("id", F.lit(None).cast("string").alias("slug"), F.lit(None).cast("string").alias("status"), "title",
                         F.lit(None).cast("string").alias("type"), F.lit(None).cast(C.SLOT).alias("slot"),
                         F.array().cast(f"array<{C.CARD.simpleString()}>").alias("cards"), "updated_at")
    merged = {r.id: (r.title, r.updated_at) for r in C.merged_campaigns(store, C.valid_campaigns(C.checked_records(files(spark)))).collect()}
    assert merged[1][0] == "newer" and merged[9][0] == "keep"


def test_loads_become_visible_together(spark):
    root = new_work_dir(spark, "test_loads")
    frames = {"a": spark.range(3), "b": spark.range(2)}
    counts = C.append_related(frames, root, "load1")
    assert counts == {"a": 3, "b": 2}
    # A load whose marker is never written stays invisible.
    spark.range(5).write.parquet(f"{root}/a/load_id=broken")
    assert C.read_committed(spark, root, "a").count() == 3


def test_rules_of_both_types_come_from_one_read_of_the_documents(spark):
    folder = new_work_dir(spark, "campaign_bodies")
    files(spark).write.parquet(folder)
    rules = C.rules(C.valid_campaigns(C.checked_records(spark.read.parquet(folder))))
    assert rules._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert sorted((r.rule_type, r.rule_pos, r.value) for r in rules.collect()) == [("business", 0, "3"), ("customer", 0, "ov")]


def test_rows_of_child_tables_do_not_carry_their_parent(spark):
    parents = spark.range(3).selectExpr("id", "named_struct('id', id, 'xs', array(id, id + 1), 'note', repeat('n', 9)) as parent").repartition(2)
    rows = child_table(parents, ["id", F.col("parent.id").alias("parent_id")], F.col("parent.xs"), "pos", element="x")
    assert sorted(map(tuple, rows.collect())) == [(i, i, pos, i + pos) for i in range(3) for pos in range(2)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    generated = next(line for line in plan.splitlines() if "Generate" in line)
    assert "), [0, 1, 2], false" in generated  # no input column is passed on beside the elements
