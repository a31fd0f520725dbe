"""Short-link tables: registering URLs, resolving codes and checking the mapping table.

A mapping row is ``(id, long_url, short_code, hit_count, created_at)``. Registering gives each
accepted URL the next id and the base-62 code of that id; resolving finds the long URL of a code
and decides whether to redirect to it. Every function here takes and returns DataFrames, so the
service's per-request work becomes joins, aggregates and windows over whole tables.

Joins on ``short_code`` never force a broadcast: the mapping table grows without bound, so Spark's
adaptive execution decides from measured sizes. One code may take a large share of all hits, so the
joins use a computed key, which lets Spark split a hot code's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions.codes import base62_code
from nestflow.functions.timeparts import utc_day
from nestflow.functions.uri import is_valid_uri_reference
from nestflow.operators.ids import assign_ids

MAX_URL_LENGTH = 2048
MAPPING_COLUMNS = ["id", "long_url", "short_code", "hit_count", "created_at"]
MAPPING_SCHEMA = "id bigint, long_url string, short_code string, hit_count int, created_at timestamp_ntz"
AUDIT_COLUMNS = [
    "rows", "null_codes", "wrong_codes", "duplicate_ids", "duplicate_codes", "case_clash_codes",
    "null_urls", "over_long_urls", "invalid_urls",
]

REDIRECT = "redirect"
NOT_FOUND = "not_found"
INVALID_URL = "invalid_url"


class UnknownShortCode(Exception):
    """Raised by strict resolution when a requested code has no stored mapping."""


def url_length(col: str = "long_url") -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(F.col(col))


def check_max_length(df: DataFrame, col: str = "long_url", limit: int = MAX_URL_LENGTH) -> tuple[DataFrame, DataFrame]:
    """Split into (accepted, rejected): values longer than ``limit`` code points are rejected; NULL passes."""
    too_long = F.coalesce(url_length(col) > limit, F.lit(False))
    return df.filter(~too_long), df.filter(too_long)


def rejected_requests(requests: DataFrame, col: str = "long_url", limit: int = MAX_URL_LENGTH) -> DataFrame:
    """Requests refused for an over-long URL, with the length that was measured."""
    _, rejected = check_max_length(requests, col, limit)
    arrival = ["received_at"] if "received_at" in requests.columns else []
    return rejected.select("request_id", url_length(col).cast("int").alias("url_length"), *arrival)


def max_id(mappings: DataFrame) -> int:
    """The highest stored id, or 0 for an empty table (one aggregate, one value to the driver)."""
    value = mappings.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def shorten(
    requests: DataFrame,
    existing: DataFrame | None,
    now: dt.datetime | Column,
    order_by: tuple[str, ...] = ("received_at", "request_id"),
) -> tuple[DataFrame, DataFrame]:
    """Register requests: returns (new mapping rows with request_id, rejected requests).

    Accepted requests get ids after the stored maximum in ``order_by`` order, the code of their
    id, ``hit_count`` 0 and ``created_at`` = ``now``. URLs are stored as given: no trimming, no
    de-duplication, no validity check (a bad target fails only when it is resolved).
    """
    accepted, _ = check_max_length(requests)
    after = max_id(existing) if existing is not None else 0
    numbered = assign_ids(accepted, list(order_by), after=after, out="id")
    created = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    new_rows = numbered.select(
        "request_id",
        "id",
        "long_url",
        base62_code("id").alias("short_code"),
        F.lit(0).cast("int").alias("hit_count"),
        created.alias("created_at"),
    )
    return new_rows, rejected_requests(requests)


def mappings_by_code(mappings: DataFrame) -> DataFrame:
    """One row per non-null stored code: the lowest id carrying it and that row's long_url."""
    return (
        mappings.filter(F.col("short_code").isNotNull())
        .groupBy("short_code")
        .agg(
            F.min("id").alias("mapping_id"),
            F.min_by("long_url", "id").alias("long_url"),
        )
    )


def _join_key(code_col: str) -> Column:
    """A code as a computed key.

    The mappings come out of an aggregate already partitioned by code. A join on the code itself would
    reuse that partitioning, and Spark splits a hot partition only if the join has its own exchange.
    """
    return F.concat(F.lit("="), F.col(code_col))


def resolve_codes(requests: DataFrame, mappings: DataFrame, code_col: str = "short_code") -> DataFrame:
    """Left join of requests to mappings on the exact code; adds ``mapping_id``, ``long_url``, ``found``."""
    by_code = mappings_by_code(mappings).withColumn("_code", _join_key("short_code")).drop("short_code")
    joined = requests.withColumn("_requested", _join_key(code_col)).join(by_code, F.col("_requested") == F.col("_code"), "left")
    return joined.withColumn("found", F.col("_code").isNotNull()).drop("_code", "_requested")


def redirect_outcome() -> Column:
    return (
        F.when(~F.col("found"), F.lit(NOT_FOUND))
        .when(is_valid_uri_reference("long_url"), F.lit(REDIRECT))
        .otherwise(F.lit(INVALID_URL))
    )


def redirects(resolved: DataFrame) -> DataFrame:
    """Adds outcome, status (302) and location; status and location are NULL unless redirecting."""
    with_outcome = resolved.withColumn("outcome", redirect_outcome())
    is_redirect = F.col("outcome") == F.lit(REDIRECT)
    return with_outcome.withColumns(
        {
            "status": F.when(is_redirect, F.lit(302)).cast("int"),
            "location": F.when(is_redirect, F.col("long_url")),
        }
    )


def resolve(hits: DataFrame, mappings: DataFrame, key: str = "hit_id") -> DataFrame:
    """Answer every request: (key, short_code, outcome, status, location), one row per input row."""
    return redirects(resolve_codes(hits, mappings)).select(key, "short_code", "outcome", "status", "location")


def unresolved_codes(hits: DataFrame, mappings: DataFrame, strict: bool = False) -> DataFrame:
    """Requests whose code has no stored mapping; ``strict`` raises if there is any."""
    stored = mappings.filter(F.col("short_code").isNotNull()).select("short_code").distinct()
    stored = stored.select(_join_key("short_code").alias("_code"))
    keyed = hits.withColumn("_requested", _join_key("short_code"))
    missing = keyed.join(stored, F.col("_requested") == F.col("_code"), "left_anti").select(*hits.columns)
    if strict and not missing.isEmpty():
        raise UnknownShortCode("some requested short codes have no stored mapping")
    return missing


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. Rows with the same hit_id are identical copies, so a distinct over
    the selected columns keeps one of each; it is a hash aggregate keyed by hit_id among others,
    which spreads even a hot code over all tasks."""
    return hits.distinct()


def with_hit_counts(mappings: DataFrame, hits: DataFrame) -> DataFrame:
    """The mapping table with hit_count = number of distinct hit ids resolving to each row (0 if none).

    A code's hits go to the lowest id that has it, and every row is kept as it is, repeated ids
    included. Hits are pre-aggregated to one row per code before meeting the mappings, so a hot code
    costs one partial-aggregate row per task instead of a skewed join partition.
    """
    per_code = distinct_hits(hits.select("hit_id", "short_code")).groupBy("short_code").agg(F.count("*").alias("_hits"))
    owners = mappings.where("short_code is not null").groupBy("short_code").agg(F.min("id").alias("_owner"))
    counted = mappings.join(owners.join(per_code, "short_code"), "short_code", "left")
    count = F.when(F.col("id") == F.col("_owner"), F.col("_hits"))
    return counted.withColumn("hit_count", F.coalesce(count, F.lit(0)).cast("bigint")).select(*MAPPING_COLUMNS)


def hit_counts(mappings: DataFrame, hits: DataFrame) -> DataFrame:
    """Id, code and hit count of every mapping."""
    return with_hit_counts(mappings, hits).select("id", "short_code", "hit_count")


def hot_codes(hits: DataFrame, mappings: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most requested resolvable codes, ranked by distinct hits, ties by code."""
    per_code = (
        distinct_hits(hits.select("hit_id", "short_code"))
        .groupBy("short_code")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    resolved = resolve_codes(per_code, mappings).filter("found")
    # A top-k over the per-code counts: Spark plans this as a TakeOrderedAndProject (per-task
    # top-k, then a merge of k rows per task), never a global sort.
    top_rows = resolved.orderBy(F.col("hits").desc(), F.col("short_code").asc()).limit(top)
    return top_rows.select(
        # At most ``top`` rows remain, so this unpartitioned window is bounded.
        F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("short_code").asc()))
        .cast("int")
        .alias("rank"),
        "short_code",
        "long_url",
        F.col("hits").cast("bigint").alias("hits"),
    )


def update_by_key(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Save semantics: rows of ``changes`` replace rows with the same key, others are added."""
    return table.join(changes.select(key), key, "left_anti").unionByName(changes)


def repair_missing_codes(mappings: DataFrame) -> DataFrame:
    """Fill every NULL short_code with the code of its id; all rows and other columns stay as stored."""
    return mappings.withColumn("short_code", F.coalesce("short_code", base62_code("id")))


def encode_check(mappings: DataFrame) -> DataFrame:
    """(id, code, matches): the computed code of each id and whether the stored code equals it."""
    code = base62_code("id")
    return mappings.select(
        "id",
        code.alias("code"),
        F.coalesce(F.col("short_code") == code, F.lit(False)).alias("matches"),
    )


def check_unique(df: DataFrame, cols: list[str], ignore_case: bool = False) -> DataFrame:
    """Values of a key that occur more than once, with their count; NULLs are exempt."""
    keyed = df.dropna(subset=cols)
    exprs = [F.lower(F.col(c)).alias(c) if ignore_case else F.col(c) for c in cols]
    return keyed.groupBy(*exprs).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def duplicate_keys(mappings: DataFrame) -> DataFrame:
    """(key_name, key_value, n) for repeated ids and repeated non-null codes."""
    ids = check_unique(mappings, ["id"]).select(
        F.lit("id").alias("key_name"), F.col("id").cast("string").alias("key_value"), "n"
    )
    codes = check_unique(mappings, ["short_code"]).select(
        F.lit("short_code").alias("key_name"), F.col("short_code").alias("key_value"), "n"
    )
    return ids.unionByName(codes)


def fold_ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def case_clashes(mappings: DataFrame) -> DataFrame:
    """Groups of distinct codes equal after folding ASCII case: (folded_code, codes, n)."""
    per_code = (
        mappings.filter(F.col("short_code").isNotNull())
        .groupBy("short_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded_code", fold_ascii_lower(F.col("short_code")))
    )
    return (
        per_code.groupBy("folded_code")
        .agg(
            F.sort_array(F.collect_list("short_code")).alias("codes"),
            F.sum("rows").cast("bigint").alias("n"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .filter("_distinct > 1")
        .drop("_distinct")
    )


def repeated_long_urls(mappings: DataFrame) -> DataFrame:
    """Target URLs stored more than once: (long_url, n, min_id, max_id)."""
    return (
        mappings.filter(F.col("long_url").isNotNull())
        .groupBy("long_url")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("n > 1")
    )


def invalid_stored_urls(mappings: DataFrame) -> DataFrame:
    """Mappings whose target cannot be redirected to, with reason 'null' or 'invalid'."""
    reason = F.when(F.col("long_url").isNull(), F.lit("null")).when(
        ~is_valid_uri_reference("long_url"), F.lit("invalid")
    )
    return (
        mappings.select("id", "short_code", "long_url", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def audit(mappings: DataFrame) -> DataFrame:
    """One-row integrity report over the whole mapping table.

    The checks of single rows take one scan. Repeated keys are counted by adding the sizes of groups
    above one, so nothing is joined back to the table.
    """
    code, has_code, has_url = base62_code("id"), F.col("short_code").isNotNull(), F.col("long_url").isNotNull()
    rows = mappings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_code).alias("null_codes"),
        F.count_if(has_code & (F.col("short_code") != code)).alias("wrong_codes"),
        F.count_if(~has_url).alias("null_urls"),
        F.count_if(has_url & (url_length("long_url") > MAX_URL_LENGTH)).alias("over_long_urls"),
        F.count_if(has_url & ~is_valid_uri_reference("long_url")).alias("invalid_urls"),
    )
    ids = check_unique(mappings, ["id"]).agg(F.sum("n").alias("duplicate_ids"))
    codes = mappings.where(has_code).groupBy("short_code").agg(F.count(F.lit(1)).alias("n"))
    folded = codes.groupBy(fold_ascii_lower(F.col("short_code"))).agg(
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("codes")
    )
    clashes = folded.agg(
        F.sum("repeated").alias("duplicate_codes"), F.sum(F.when(F.col("codes") > 1, F.col("n"))).alias("case_clash_codes")
    )
    parts = rows.unionByName(ids, allowMissingColumns=True).unionByName(clashes, allowMissingColumns=True)
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COLUMNS])


def outcomes_daily(hits: DataFrame, mappings: DataFrame) -> DataFrame:
    """(day, outcome, hits): how distinct requests ended, per UTC day of request time."""
    per_code_day = (
        distinct_hits(hits.select("hit_id", "short_code", "requested_at"))
        .withColumn("day", utc_day("requested_at"))
        .groupBy("day", "short_code")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return (
        redirects(resolve_codes(per_code_day, mappings))
        .groupBy("day", "outcome")
        .agg(F.sum("hits").cast("bigint").alias("hits"))
    )
