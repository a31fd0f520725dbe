"""How many campaigns occupy each slot at once, to find double bookings and free periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.sources.tables import read_table

# Stands for "no end". Dates of campaigns are whole seconds, so none equals it.
NEVER = "timestamp_ntz'9999-12-31 23:59:59.999999'"


def bookings(store: DataFrame) -> DataFrame:
    """One row per slot and longest period with the same number of campaigns, at least one.

    A campaign occupies its slot while any of its cards runs, from start_date up to end_date (NULL: for
    ever). Cards without a start, or whose end isn't after it, never run. Columns: slot_id, starts_at,
    ends_at (NULL if the period never ends), campaigns.
    """
    cards = store.where("slot.id is not null").select(F.col("slot.id").alias("slot_id"), "id", F.explode("cards.content").alias("card"))
    runs = cards.select("slot_id", "id", F.col("card.start_date").alias("start"), F.coalesce("card.end_date", F.expr(NEVER)).alias("end"))
    runs = runs.where("end > start")
    # Cards of one campaign that overlap or touch are one stay.
    by_start = Window.partitionBy("slot_id", "id").orderBy("start", "end")
    earlier_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("opens", (earlier_end.isNull() | (F.col("start") > earlier_end)).cast("int"))
    stays = runs.withColumn("stay", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    stays = stays.groupBy("slot_id", "id", "stay").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    # A slot has one row for each moment at which its number changes, however many campaigns come and go.
    moves = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
    changes = stays.select("slot_id", F.inline(moves)).groupBy("slot_id", "at").agg(F.sum("n").alias("n")).where("n != 0")
    by_time = Window.partitionBy("slot_id").orderBy("at")
    periods = changes.select(
        "slot_id", F.col("at").alias("starts_at"), F.lead("at").over(by_time).alias("ends_at"), F.sum("n").over(by_time).alias("campaigns")
    )
    return periods.where("campaigns > 0").withColumn("ends_at", F.when(F.col("ends_at") < F.expr(NEVER), F.col("ends_at")))


def slot_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The occupied periods of every slot in the stored campaign table."""
    return bookings(read_table(spark, folder, "campaign_store"))
