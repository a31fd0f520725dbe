"""Dense sequential ids in a total order, computed in parallel.

A global ``row_number()`` without a partition runs in one task, and ``monotonically_increasing_id``
is sparse. Here Spark deals the rows into ordered ranges of a few million rows, sorts each and writes
it with every row's range and place. The sizes of the ranges, one number each, then give the first id
of each range.

Ranges are cut on the whole tuple of order keys, so a first key shared by a third of all rows is still
spread over many. The result does not depend on how the input is split. Rows that are equal in every
order key are interchangeable, so their relative numbering may vary, but the set of ids they take does
not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.session import new_work_dir

DEFAULT_ROWS_PER_RANGE = 2_000_000
# Spark's increasing ids hold the partition above this many bits and the row's place below.
PLACE_BITS = 33


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    after: int | Column = 0,
    out: str = "id",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    work: str | None = None,
) -> DataFrame:
    """Add ``out`` = after + 1, after + 2, ... to the rows of ``df`` in ``order_by`` order.

    ``after`` may be a number or a one-value scalar column (for example a scalar subquery over the
    stored table's maximum id). The sorted rows are kept in ``work``, by default a new shared folder,
    which the result reads.
    """
    spark = df.sparkSession
    ranges = max(math.ceil(df.count() / rows_per_range), int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    folder = f"{work or new_work_dir(spark, 'ids')}/sorted"
    placed = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    rows = spark.read.schema(placed.schema).parquet(folder)
    rows = rows.withColumns({"_range": F.shiftright("_place", PLACE_BITS), "_place": F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)})
    before, running = [], 0
    for number, size in sorted(rows.groupBy("_range").count().collect()):
        before.append((number, running))
        running += size
    starts = F.broadcast(spark.createDataFrame(before, "_range bigint, _before bigint"))
    first = (after if isinstance(after, Column) else F.lit(after)).cast("bigint") + 1
    numbered = rows.join(starts, "_range").withColumn(out, first + F.col("_before") + F.col("_place"))
    return numbered.select(*[c for c in df.columns if c != out], out)
