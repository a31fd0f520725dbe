"""Dividing records among shards of nearly equal size over a fixed number of virtual slots.

A record's slot depends on the record alone. A small versioned map says which shard holds each slot;
rebalancing edits the map and moves as few slots as it needs, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.tables import stored
from nestflow.session import new_work_dir

SLOTS = 4096


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot; at most ``SLOTS`` numbers."""
    return {r.virtual_slot: r.bytes for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def rebalanced(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map with single slots moved, or exchanged, until that no longer evens out the shards.

    Slots whose shard no longer exists move to shards in turn first.
    """
    slot_map = {slot: shard if shard < shards else slot % shards for slot, shard in slot_map.items()}
    held = [{} for _ in range(shards)]
    for slot, shard in slot_map.items():
        held[shard][slot] = sizes.get(slot, 0)
    totals = [sum(h.values()) for h in held]
    while True:
        full, light = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[light]
        # Moving a slot closes the gap by twice its size; exchanging two, by twice their difference.
        slot, size = min(held[full].items(), key=lambda s: abs(2 * s[1] - gap), default=(None, 0))
        back = None
        if not 0 < size < gap:
            pairs = ((a, b) for a in held[full].items() for b in held[light].items() if 0 < a[1] - b[1] < gap)
            pair = min(pairs, key=lambda p: abs(2 * (p[0][1] - p[1][1]) - gap), default=None)
            if not pair:
                return slot_map
            (slot, size), back = pair
        for moved, start, end in [(slot, full, light)] + ([(back[0], light, full)] if back else []):
            held[end][moved] = held[start].pop(moved)
            slot_map[moved] = end
            totals[start] -= held[end][moved]
            totals[end] += held[end][moved]


def write_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> None:
    """Store a version of the map; versions are never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The highest stored version of the map, 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    return versions.agg(F.max("version")).first()[0] or 0


def shard_records(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", map_dir: str | None = None) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards of nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1; a null text has none), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps. The map is
    kept in ``map_dir``, by default a new shared folder. Its first version deals out slots in turn. Each run
    edits the latest version for the records' sizes and the number of shards, and stores the next. Repeated rows each get a place; other columns are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "sharding")
    map_dir = map_dir or f"{work}/slot-map"
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    records = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    virtual_slot = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOTS)).cast("int")
    # The task that wrote a record splits slots that hold very many equal records.
    records = stored(records.select("*", virtual_slot.alias("virtual_slot"), F.spark_partition_id().alias("task")), f"{work}/records")
    version = latest_version(spark, map_dir)
    if not version:
        version = 1
        write_map(spark, map_dir, version, {slot: slot % shards for slot in range(SLOTS)})
    current = {r.virtual_slot: r.shard for r in read_map(spark, map_dir, version).collect()}
    write_map(spark, map_dir, version + 1, rebalanced(current, slot_sizes(records), shards))

    counts = stored(records.groupBy("virtual_slot", "task").count(), f"{work}/counts")
    earlier = lambda over: F.coalesce(F.sum("count").over(over), F.lit(0))
    in_slot = counts.withColumn("in_slot", earlier(Window.partitionBy("virtual_slot").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)))
    slots = counts.groupBy("virtual_slot").agg(F.sum("count").alias("count")).join(F.broadcast(read_map(spark, map_dir, version + 1)), "virtual_slot")
    in_shard = slots.select("virtual_slot", "shard", earlier(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)).alias("in_shard"))
    starts = in_slot.join(F.broadcast(in_shard), "virtual_slot").selectExpr("virtual_slot", "task", "shard", "in_slot + in_shard as start")
    own = F.row_number().over(Window.partitionBy("virtual_slot", "task").orderBy("id", "text_crc32")) - 1
    placed = records.withColumn("own", own).join(starts, ["virtual_slot", "task"])
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("own")).alias("slot"))
