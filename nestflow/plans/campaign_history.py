"""Every version of each campaign with the time it was current, and what changed between versions.

The merge of campaign documents keeps the latest version only. These jobs keep all of them: the stored
row comes first, then each accepted document in order of arrival. A version that equals the one before
it opens no new period, so a repeated upload changes nothing, while a return to older content does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType, TimestampType

from nestflow.plans.campaign_docs import as_stored, valid_documents
from nestflow.session import new_work_dir
from nestflow.sources.tables import read_table


def campaign_versions(store: DataFrame, valid: DataFrame) -> DataFrame:
    """The history table: id, version (from 1), valid_from, valid_to, and the version's columns whole.

    ``store`` is the table of campaigns, ``valid`` has accepted documents (``valid_campaigns``).
    """
    content = F.struct(*[c for c in store.columns if c not in ("id", "updated_at")])
    stored = store.select("id", content.alias("content"), F.col("updated_at").alias("valid_from"))
    # Stored rows have no arrival, and NULLs sort first.
    stored = stored.withColumns({"file_name": F.lit(None).cast("string"), "idx": F.lit(None).cast("int"), "arrival": F.lit(None).cast("timestamp")})
    incoming = valid.select(*as_stored(F.col("campaign"), store), "received_at", "file_name", "idx")
    incoming = incoming.select(
        "id", content.alias("content"), F.col("received_at").alias("valid_from"), "file_name", "idx", F.col("received_at").alias("arrival")
    )
    order = Window.partitionBy("id").orderBy("arrival", "file_name", "idx")
    versions = stored.unionByName(incoming).withColumn("_before", F.lag("content").over(order))
    kept = versions.where(~F.col("content").eqNullSafe(F.col("_before")))
    numbered = kept.withColumns({"version": F.row_number().over(order), "valid_to": F.lead("valid_from").over(order)})
    return numbered.select("id", "version", "valid_from", "valid_to", "content.*")


def stored_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the history table to ``target``, by default a new shared folder, and read it back."""
    versions = campaign_versions(read_table(spark, folder, "campaign_store"), valid_documents(spark, folder))
    target = target or f"{new_work_dir(spark, 'campaign_history')}/history"
    versions.write.parquet(target)
    return spark.read.schema(versions.schema).parquet(target)


def campaign_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store all versions, slots and cards included, and return their headers with their periods."""
    return stored_history(spark, folder, target).select("id", "version", "slug", "status", "title", "type", "valid_from", "valid_to")


def _leaves(value: Column, kind: DataType, path: Column) -> Column:
    """All plain values below ``value`` as an array of (path, text)."""
    if isinstance(kind, StructType):
        parts = [_leaves(value.getField(f.name), f.dataType, F.concat(path, F.lit(f".{f.name}"))) for f in kind.fields]
        return F.concat(*parts)
    if isinstance(kind, ArrayType):
        below = lambda x, i: _leaves(x, kind.elementType, F.concat(path, F.lit("["), i.cast("string"), F.lit("]")))
        return F.coalesce(F.flatten(F.transform(value, below)), F.array().cast("array<struct<path:string,value:string>>"))
    is_time = isinstance(kind, (TimestampType, TimestampNTZType))
    text = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") if is_time else value.cast("string")
    return F.array(F.struct(path.alias("path"), text.alias("value")))


def field_changes(history: DataFrame) -> DataFrame:
    """One row per plain value that differs between a version and the one before it.

    Paths join field names with dots and give array positions in brackets, as in
    ``cards[0].content.title``. Missing values are NULL, and two missing ones don't differ.
    """
    columns = [f for f in history.schema.fields if f.name not in ("id", "version", "valid_from", "valid_to")]
    every = F.concat(*[_leaves(F.col(f.name), f.dataType, F.lit(f.name)) for f in columns])
    values = history.select("id", "version", F.filter(every, lambda leaf: leaf["value"].isNotNull()).alias("new"))
    values = values.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("version"))).where("version > 1")

    def missing_from(a: str, b: str) -> Column:
        tagged = lambda leaf: F.struct(F.lit(a).alias("side"), leaf["path"].alias("path"), leaf["value"].alias("value"))
        return F.transform(F.array_except(a, b), tagged)

    # Only what differs leaves the row.
    changed = values.select("id", "version", F.inline(F.concat(missing_from("old", "new"), missing_from("new", "old"))))
    return changed.groupBy("id", "version", "path").agg(
        *[F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value") for side in ("old", "new")]
    )


def campaign_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every changed field of every campaign version, with its old and new value, for review."""
    return field_changes(stored_history(spark, folder))
