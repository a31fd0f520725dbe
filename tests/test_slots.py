import datetime as dt
import random

from nestflow.plans.slots import bookings

SCHEMA = "id long, slot struct<id:long>, cards array<struct<content:struct<start_date:timestamp_ntz,end_date:timestamp_ntz>>>"


def day(n):
    return None if n is None else dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def expected(rows):
    """Counts the campaigns of every day and joins days with equal counts."""
    out = []
    for slot in {s[0] for _, s, _ in rows if s and s[0] is not None}:
        runs = [[(c[0][0], c[0][1]) for c in cards or [] if c and c[0] and c[0][0]] for _, s, cards in rows if s and s[0] == slot]
        count = [sum(any(a <= day(d) and (b is None or day(d) < b) for a, b in cards) for cards in runs) for d in range(40)]
        for d in range(40):
            if count[d] and (d == 0 or count[d - 1] != count[d]):
                end = next((e for e in range(d, 40) if count[e] != count[d]), None)
                out.append((slot, day(d), day(end), count[d]))
    return sorted(out, key=str)


def test_periods_match_a_count_of_every_day(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        cards = [((day(rng.choice([None, *range(30)])), day(rng.choice([None, *range(30)] if i % 9 == 0 else range(30)))),) for _ in range(rng.randint(0, 4))]
        rows.append((i, (rng.choice([1, 1, 2, 3, None]),), cards))
    rows += [(200, None, []), (201, (4,), None), (202, (4,), [None, (None,), ((day(3), day(3)),)])]
    rows += [(203, (5,), [((day(1), day(2)),)]), (204, (5,), [((day(2), day(4)),)])]  # one goes as the other comes
    got = sorted((tuple(r) for r in bookings(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == expected(rows) and (5, day(1), day(4), 1) in got


def test_no_campaigns(spark):
    assert bookings(spark.createDataFrame([], SCHEMA)).count() == 0
