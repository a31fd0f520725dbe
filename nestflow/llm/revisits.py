"""Resolving "not modified" captures of web pages to the response they stand for.

A crawler that asks for a page again may only learn that it hasn't changed. Such a revisit takes its
content from the latest earlier full response of the same canonical URL, if the validators agree, and
its headers from both: those that came with the revisit replace stored ones, except headers that
describe the connection or the stored body.

Captures are sorted by URL and time over all tasks. Each task finds the responses in its own range
and passes its last one per URL on to the ranges after it, so a URL with very many captures is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.llm.tables import stored
from nestflow.session import new_work_dir

# Headers of a revisit that never replace stored ones.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One form for URLs of the same page.

    Scheme, user, ``www.``, default port, fragment and a closing slash go, the host gets lower case, and
    query parameters are sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#[\s\S]*$", "")
    host = F.regexp_extract(plain, r"^[^/?]*", 0)
    rest = F.substring(plain, F.length(host) + 1, F.length(plain))
    host = F.regexp_replace(F.lower(host), r"^[^@]*@|:(80|443)?$", "")
    path = F.regexp_replace(F.substring_index(rest, "?", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.substring(rest, F.length(F.substring_index(rest, "?", 1)) + 2, F.length(rest)), "&")), "&")
    return F.concat(F.regexp_replace(host, r"^www\.", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["key"] == name)["value"], F.lit(0))


def _merged(stored_headers: Column, new: Column) -> Column:
    """Stored headers with the permitted ones of the revisit in their place."""
    permitted = F.filter(new, lambda h: ~h["key"].isin(*KEPT_HEADERS))
    unchanged = F.filter(stored_headers, lambda h: ~F.array_contains(permitted["key"], h["key"]))
    return F.map_from_entries(F.array_sort(F.concat(unchanged, permitted)))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures``, with the response that it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind`` (``response`` or ``revisit``) and
    ``headers`` (a map with lower-case names). Returns ``record_id``, ``canonical_url``, ``captured_at``,
    ``original_id``, ``original_at``, ``status`` and the merged ``headers``. The status is ``resolved``,
    ``changed`` if the entity tags differ (or, without them, the modification times), or ``missing`` if
    there is no earlier response; then the original's columns are null and the headers are the
    revisit's own. Of responses at one time the greatest id wins. Revisits without URL or time are
    missing their response; repeated rows are resolved each; other columns are ignored.
    """
    work = new_work_dir(captures.sparkSession, "revisits")
    entries = F.array_sort(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))))
    rows = captures.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", F.unix_micros("captured_at").alias("at"), "kind", entries.alias("headers")
    )
    partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "page", "at").withColumn("task", F.spark_partition_id())
    ordered = stored(ordered, f"{work}/ordered")

    usable = (F.col("kind") == "response") & F.col("page").isNotNull() & F.col("at").isNotNull()
    response = F.when(usable, F.struct("at", "record_id", "headers"))
    tails = ordered.where(usable).groupBy("page", "task").agg(F.max(response).alias("last"))
    here = ordered.select("page", "task").distinct().join(tails, ["page", "task"], "left")
    earlier_tasks = Window.partitionBy("page").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = here.select("page", "task", F.max("last").over(earlier_tasks).alias("carried")).where("carried is not null")

    earlier = Window.partitionBy("task", "page").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = ordered.withColumn("own", F.max(response).over(earlier)).where("kind = 'revisit'").join(carried, ["page", "task"], "left")
    found = found.withColumn("original", F.when(F.col("at").isNotNull(), F.coalesce("own", "carried")))
    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    old, new = F.col("original.headers"), F.col("headers")
    same_tag, same_time = tag(old) == tag(new), _header(old, "last-modified") == _header(new, "last-modified")
    status = F.when(F.col("original").isNull(), "missing").when(F.coalesce(same_tag, same_time, F.lit(True)), "resolved").otherwise("changed")
    resolved = found.withColumn("status", status)
    if_resolved = lambda value: F.when(F.col("status") == "resolved", value)
    return resolved.select(
        "record_id",
        F.col("page").alias("canonical_url"),
        "captured_at",
        if_resolved(F.col("original.record_id")).alias("original_id"),
        if_resolved(F.timestamp_micros("original.at")).alias("original_at"),
        "status",
        F.coalesce(if_resolved(_merged(old, new)), F.map_from_entries(new)).alias("headers"),
    )
