"""Stored tables in parts by a hash of their key, so that a change rewrites only the parts it touches.

Rows lie in ``rows/v=<version>/part=<n>``. Each version also stores, in ``current/v=<version>``, which
version of every part is the current one. A version counts once that list is complete, so readers see
the table before or after a change, never a mix, and a change that is repeated writes the same version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestflow.sources.tables import finished_versions, subfolders

PART = "_part"


def part_of(key: str, parts: int) -> Column:
    """The part that rows with this key lie in."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def current_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int] | None:
    """The current version of every part (optionally before a version); None if nothing is stored."""
    versions = [v for v in finished_versions(spark, f"{root}/current") if before is None or v < before]
    if not versions:
        return None
    return {r.part: r.version for r in spark.read.parquet(f"{root}/current/v={max(versions)}").collect()}


def read_parts(spark: SparkSession, root: str, schema: StructType, current: dict[int, int]) -> DataFrame:
    """The rows of the given parts."""
    folders = [f"{root}/rows/v={version}/{PART}={part}" for part, version in sorted(current.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, root: str, version: int, current: dict[int, int]) -> None:
    """Store rows, which carry their part, as the new content of their parts; other parts stay."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy(PART).parquet(f"{root}/rows/v={version}")
    written = [int(name.split("=")[1]) for name in subfolders(spark, f"{root}/rows/v={version}", f"{PART}=")]
    listed = list((current | dict.fromkeys(written, version)).items())
    spark.createDataFrame(listed, "part int, version bigint").coalesce(1).write.mode("overwrite").parquet(f"{root}/current/v={version}")


def import_table(table: DataFrame, root: str, key: str, parts: int, version: int) -> dict[int, int]:
    """Store a whole table in parts."""
    write_parts(table.withColumn(PART, part_of(key, parts)).repartition(PART), root, version, {})
    return current_parts(table.sparkSession, root)


def merge_rows(incoming: DataFrame, root: str, key: str, newest: str, parts: int, version: int, current: dict[int, int]) -> None:
    """Merge rows into the stored table, reading and writing only the parts that hold their keys.

    Of the stored and incoming rows of a key, the one with the highest ``newest`` stays (NULL is lowest).
    Rows without a key are all kept.
    """
    spark = incoming.sparkSession
    placed = incoming.withColumn(PART, part_of(key, parts))
    # At most one number for each part.
    touched = {r[PART] for r in placed.select(PART).distinct().collect()}
    stored = read_parts(spark, root, incoming.schema, {p: v for p, v in current.items() if p in touched})
    both = stored.withColumn(PART, part_of(key, parts)).unionByName(placed)
    # Placed by part, rows are also together by part and key: the window needs no shuffle of its own.
    order = Window.partitionBy(PART, key).orderBy(F.col(newest).desc_nulls_last())
    ranked = both.repartition(PART).withColumn("_rank", F.row_number().over(order))
    write_parts(ranked.where((F.col("_rank") == 1) | F.col(key).isNull()).drop("_rank"), root, version, current)
