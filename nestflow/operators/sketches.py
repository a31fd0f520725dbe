"""Bounded-memory summaries: frequent items and distinct counts.

Both are Spark's own sketches. Each task fills one of a fixed size, and Spark merges them, so memory does
not grow with the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The frequent-items sketch is off by at most 3.5 rows for each of its slots' share of all rows.
SKETCH_ERROR = 3.5


def heavy_hitters(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """Values taking at least ``share`` of all rows, with counts exact to within ``error`` * N.

    Every value with true share >= ``share`` is returned; none below ``share - error``. The number of
    rows and the sketch come from one pass.
    """
    most = math.ceil(1 / (share - error)) + 1
    slots = max(most, math.ceil(2 * SKETCH_ERROR / error))
    name = "`" + col.replace("`", "``") + "`"
    found = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({name}, {most}, {slots})").alias("top"))
    rows = found.select("n", F.inline("top").alias(col, "est_count"))
    return rows.where(F.col("est_count") >= (share - error / 2) * F.col("n")).select(col, "est_count")


def distinct_per_group(df: DataFrame, group: list[Column | str], col: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct ``col`` values per group, relative standard error ``rsd``."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct"))
