"""Short-link jobs over a folder of stored tables.

Each function takes a session and the folder holding ``link_mappings``, ``link_requests`` and
``link_hits`` as Parquet tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestflow.functions.timeparts import utc_day
from nestflow.operators import links, sketches
from nestflow.session import new_work_dir
from nestflow.sources.tables import evolve_table, read_table

# The registration time stamped on new mappings by the batch jobs.
REGISTERED_AT = dt.datetime(2026, 7, 1, 0, 0, 0)


def _mappings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_mappings")


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_hits")


def _saved(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Write a result to ``target``, or else to a new folder below the shared one, and read it back."""
    target = target or f"{new_work_dir(df.sparkSession, 'links')}/{name}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def register(spark: SparkSession, folder: str, now: dt.datetime, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Register the pending requests: (the new mappings with their requests, the enlarged table).

    Below ``target``, by default a new shared folder, are ``registered``, ``rejects`` and ``link_mappings``,
    the stored mappings with the new ones appended.
    """
    target = target or new_work_dir(spark, "registered")
    mappings = _mappings(spark, folder)
    new_rows, rejects = links.shorten(read_table(spark, folder, "link_requests"), mappings, now)
    registered = _saved(new_rows, f"{target}/registered", "registered")
    _saved(rejects, f"{target}/rejects", "rejects")
    enlarged = f"{target}/link_mappings"
    mappings.select(*links.MAPPING_COLUMNS).write.parquet(enlarged)
    registered.select(*links.MAPPING_COLUMNS).write.mode("append").parquet(enlarged)
    return registered, spark.read.parquet(enlarged)


def resolve_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolve request with its outcome: redirect (302 + location), not_found or invalid_url."""
    return links.resolve(_hits(spark, folder), _mappings(spark, folder))


def unresolved_codes(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Resolve requests whose code matches no stored code exactly."""
    hits = _hits(spark, folder).select("hit_id", "short_code", "requested_at")
    return links.unresolved_codes(hits, _mappings(spark, folder), strict=strict)


def hit_counts_by_code(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the mapping table with its hit counts filled in; return each mapping's count."""
    counted = _saved(links.with_hit_counts(_mappings(spark, folder), _hits(spark, folder)), target, "link_mappings")
    return counted.select("id", "short_code", "hit_count")


def hot_codes_for_cache(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The most requested resolvable codes, ranked, with their targets."""
    return links.hot_codes(_hits(spark, folder), _mappings(spark, folder), top=top)


def hot_codes_approx(spark: SparkSession, folder: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Codes taking at least ``share`` of distinct requests, from a bounded-memory summary."""
    hits = links.distinct_hits(_hits(spark, folder).select("hit_id", "short_code"))
    return sketches.heavy_hitters(hits, "short_code", share, error).select(
        "short_code", F.col("est_count").alias("est_hits")
    )


def distinct_codes_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct requested codes per UTC day (HyperLogLog++)."""
    hits = _hits(spark, folder).select(utc_day("requested_at").alias("day"), "short_code")
    return sketches.distinct_per_group(hits, ["day"], "short_code", rsd).withColumnRenamed(
        "distinct", "distinct_codes"
    )


def redirect_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and outcome, the number of distinct requests."""
    return links.outcomes_daily(_hits(spark, folder), _mappings(spark, folder))


def number_hits_in_arrival_order(spark: SparkSession, folder: str, after: int = 0) -> DataFrame:
    """Dense sequence numbers for all requests in (received_at, hit_id) order."""
    from nestflow.operators.ids import assign_ids

    hits = _hits(spark, folder).select("hit_id", "received_at")
    return assign_ids(hits, ["received_at", "hit_id"], after=after, out="seq").select(
        "seq", "hit_id", "received_at"
    )


def shorten_rejects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Shorten requests refused for a URL over the stored column's length limit, stored as rejects."""
    return _saved(links.rejected_requests(read_table(spark, folder, "link_requests")), target, "rejects")


def shorten_requests(spark: SparkSession, folder: str, now: dt.datetime = REGISTERED_AT, target: str | None = None) -> DataFrame:
    """New mapping rows for every accepted shorten request, stored with the mappings before them."""
    return register(spark, folder, now, target)[0]


def encode_mapping_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The computed code of every stored id and whether the stored code equals it."""
    return links.encode_check(_mappings(spark, folder))


def repair_missing_codes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The mapping table with lost codes filled in from their ids, stored as a new version."""
    return _saved(links.repair_missing_codes(_mappings(spark, folder)), target, "link_mappings")


def duplicate_mapping_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of the mapping table's id and short_code keys."""
    return links.duplicate_keys(_mappings(spark, folder))


def case_clashing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored codes that collide once ASCII case is folded."""
    return links.case_clashes(_mappings(spark, folder))


def repeated_long_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Targets stored under more than one code."""
    return links.repeated_long_urls(_mappings(spark, folder))


def invalid_stored_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Stored targets that are NULL or not valid URI references."""
    return links.invalid_stored_urls(_mappings(spark, folder))


def audit_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """One-row integrity report of the mapping table."""
    return links.audit(_mappings(spark, folder))


def register_then_resolve(spark: SparkSession, folder: str, now: dt.datetime = REGISTERED_AT, target: str | None = None) -> DataFrame:
    """Register pending requests, then resolve every hit against the enlarged stored table."""
    return links.resolve(_hits(spark, folder), register(spark, folder, now, target)[1])


def evolve_mapping_table(spark: SparkSession, table: str) -> DataFrame:
    """Bring a stored catalog mapping table up to the current mapping schema, in place.

    Columns the table lacks are added as nullable (old rows read NULL there); no column is
    dropped, renamed or retyped, and a table already at the current schema is left alone, so
    the job can be rerun safely. Returns the table as read back after the change.
    """
    evolve_table(spark, table, StructType.fromDDL(links.MAPPING_SCHEMA))
    return spark.table(table)
