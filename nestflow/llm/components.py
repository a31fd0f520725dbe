"""Connected components of a link table, by repeated star contraction.

Each pass points every node's larger neighbours at its smallest neighbour, then every node's
smaller neighbours at the smallest of them. The table never grows, ends as one star per component,
and needs a number of passes that grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nestflow.llm.tables import stored
from nestflow.session import new_work_dir, remove_dir


def _pairs(edges: DataFrame, *pairs: tuple[str, str], names: tuple[str, str]) -> DataFrame:
    """Several pairs of columns of each row as rows of their own, from a single scan."""
    structs = [F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1])) for a, b in pairs]
    return edges.select(F.inline(F.array(*structs)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _pairs(edges, ("high", "low"), ("low", "high"), names=("node", "near"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    joined = both.where("near > node").join(least, "node")
    # One row for each edge; the small star drops the repeated ones.
    return joined.select(F.col("near").alias("high"), F.least("node", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    return _pairs(joined, ("high", "least"), ("low", "least"), names=("high", "low")).where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (two id columns) to the smallest node it can reach.

    Returns (node, component) for every node that some link joins to a smaller one; the smallest
    node of a component has no row. Self-links and rows with a null are ignored.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    work = new_work_dir(spark, "components")
    edges, before, turn = edges.distinct(), None, 0
    while True:
        # The write itself tells whether the pass changed anything, so a pass is a single job.
        seen = Observation()
        counted = edges.observe(seen, F.count("*").alias("edges"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("hashes"))
        edges = stored(counted, f"{work}/{turn}")
        if turn:
            remove_dir(spark, f"{work}/{turn - 1}")
        now = seen.get
        if now == before or not now.get("edges"):
            return edges.toDF("node", "component")
        before, turn = now, turn + 1
        edges = _small_star(_large_star(edges))
