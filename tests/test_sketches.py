from collections import Counter

from pyspark.sql import functions as F

from nestflow.operators import sketches


def test_heavy_hitters_bounds(spark):
    # Made-up skewed codes: one value takes a third of the rows.
    values = ["hot"] * 3000 + [f"w{i % 40}" for i in range(3000)] + [f"c{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(4)
    got = {r.code: r.est_count for r in sketches.heavy_hitters(df, "code", 0.01, 0.001).collect()}
    true = Counter(values)
    n = len(values)
    for value, count in true.items():
        if count >= 0.01 * n:
            assert value in got
    for value, est in got.items():
        assert true[value] >= 0.009 * n
        assert true[value] - 0.001 * n <= est <= true[value] + 0.001 * n


def test_distinct_per_group_within_error(spark):
    df = spark.range(0, 200000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50000).cast("string").alias("v"))
    for row in sketches.distinct_per_group(df, ["g"], "v", 0.01).collect():
        exact = df.filter(F.col("g") == row.g).select("v").distinct().count()
        assert abs(row.distinct - exact) <= 0.05 * exact
