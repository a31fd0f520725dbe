import datetime
import random
import zlib

from nestflow.llm.revisits import KEPT_HEADERS, resolve_revisits
from nestflow.llm.sharding import read_map, rebalanced, shard_records
from nestflow.session import new_work_dir


def test_shards_are_even_and_numbered_without_gaps(spark):
    rnd = random.Random(6)
    texts = [None, "", "é"] + ["x" * rnd.randint(0, 400) for _ in range(1500)] + ["same"] * 300
    docs = spark.createDataFrame([(i if i < 1503 else 7, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    folder = new_work_dir(spark, "slot-map")
    rows = shard_records(docs, 4, map_dir=folder).collect()
    assert len(rows) == len(texts)
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    totals = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(totals) - min(totals) <= 0.01 * sum(totals)
    latest = dict(read_map(spark, folder, 2).collect())
    assert all(latest[r.virtual_slot] == r.shard for r in rows)
    assert shard_records(docs.limit(0), 4).count() == 0


def test_growing_moves_few_slots(spark):
    sizes = {s: 100 + s % 7 for s in range(800)}
    before = rebalanced({s: s % 4 for s in sizes}, sizes, 4)
    after = rebalanced(before, sizes, 5)
    assert sum(before[s] != after[s] for s in sizes) <= 180
    totals = [sum(n for s, n in sizes.items() if after[s] == shard) for shard in range(5)]
    assert max(totals) - min(totals) <= 10
    assert set(rebalanced(after, sizes, 2).values()) == {0, 1}


def as_of(captures):
    """Each revisit's response and headers, found by looking through all captures."""
    results = {}
    for key, url, at, kind, headers in captures:
        if kind != "revisit":
            continue
        earlier = [c for c in captures if c[3] == "response" and url and at and c[1] == url and c[2] and c[2] < at]
        if not earlier:
            results[key] = (None, "missing", headers or {})
            continue
        found = max(earlier, key=lambda c: (c[2], c[0]))
        old, new = found[4] or {}, headers or {}
        pair = (old.get("etag"), new.get("etag"))
        if None in pair:
            pair = (old.get("last-modified"), new.get("last-modified"))
        if None not in pair and pair[0] != pair[1]:
            results[key] = (None, "changed", new)
        else:
            results[key] = (found[0], "resolved", old | {k: v for k, v in new.items() if k not in KEPT_HEADERS})
    return results


def test_revisits_equal_a_search_through_all_captures(spark):
    rnd = random.Random(8)
    start = datetime.datetime(2026, 1, 1)
    captures = []
    for i in range(900):
        url = rnd.choice(["a.example/hot"] * 5 + [f"a.example/{n}" for n in range(20)] + [None])
        headers = {k: v for k, v in {"etag": rnd.choice(["1", "1", "2"]), "last-modified": rnd.choice("xy"), "content-length": str(i), "date": str(i)}.items() if rnd.random() < 0.8}
        at = start + datetime.timedelta(minutes=rnd.randint(0, 300)) if rnd.random() < 0.98 else None
        captures.append((i, url, at, rnd.choice(["response", "revisit", "revisit"]), headers if rnd.random() < 0.95 else None))
    table = spark.createDataFrame([(*c, "x") for c in captures], "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, status string")
    got = {r.record_id: (r.original_id, r.status, r.headers) for r in resolve_revisits(table).collect()}
    assert got == as_of(captures)
    assert resolve_revisits(table.limit(0)).count() == 0


def test_urls_of_one_page_meet(spark):
    at = datetime.datetime(2026, 1, 1)
    urls = ["HTTPS://www.A.example:443/Path/?b=2&a=1#top", "http://a.example/Path?a=1&b=2", "http://u@a.example/Path?a=1&b=2", "http://a.example/path?a=1&b=2"]
    rows = [(0, urls[0], at, "response", {})] + [(i, u, at + datetime.timedelta(days=i), "revisit", {}) for i, u in enumerate(urls[1:], 1)]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>")
    assert {r.record_id: r.original_id for r in resolve_revisits(table).collect()} == {1: 0, 2: 0, 3: None}


def test_later_runs_edit_the_stored_map(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(500)], "doc_id long, text string")
    folder = str(tmp_path / "map")
    first = {r.doc_id: r.shard for r in shard_records(docs, 4, map_dir=folder).collect()}
    again = {r.doc_id: r.shard for r in shard_records(docs, 4, map_dir=folder).collect()}
    more = {r.doc_id: r.shard for r in shard_records(docs, 5, map_dir=folder).collect()}
    assert again == first
    moved = [i for i in first if more[i] != first[i]]
    assert {*more.values()} == {0, 1, 2, 3, 4} and len(moved) < 200
