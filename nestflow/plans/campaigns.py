"""Jobs over the stored campaign table: struct expansion, card explosion, full flattening and
child tables of card images and target countries.

Each job takes a session and the folder holding ``campaign_store``. Everything is a chain of
projections and generators; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.reshape import child_table, expand_structs, explode_array, flatten
from nestflow.sources.tables import read_table

STORE_COLUMNS = ["id", "slug", "status", "title", "type", "slot", "updated_at"]


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_store")


def expand_campaign_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level structs replaced by their fields one level deep; the cards array left out."""
    expanded = expand_structs(_store(spark, folder))
    return expanded.drop("cards")


def explode_campaign_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per card (campaigns without cards keep one row with NULL card fields)."""
    exploded = explode_array(_store(spark, folder), "cards", pos="card_pos")
    card = F.col("cards")
    return exploded.select(
        *STORE_COLUMNS,
        "card_pos",
        card.getField("content").getField("id").alias("content_id"),
        card.getField("design").getField("id").alias("design_id"),
        card.getField("customerRules").alias("customer_rules"),
        card.getField("businessRules").alias("business_rules"),
        card.getField("preview_html").alias("preview_html"),
    )


def flatten_campaigns_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every struct to columns and every array to rows, until nothing nested is left."""
    return flatten(_store(spark, folder), mode="full")


def flatten_campaigns_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Flattening that stops as soon as a pass leaves no top-level array."""
    return flatten(_store(spark, folder), mode="compat")


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return child_table(
        _store(spark, folder), [F.col("id").alias("campaign_id")], "cards", "card_pos", element="card"
    )


def campaign_card_images(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of card images keyed by (campaign_id, card_pos, image_pos)."""
    images = child_table(
        _cards(spark, folder), ["campaign_id", "card_pos"], F.col("card.content.images"), "image_pos", element="image"
    )
    image = F.col("image")
    media = image.getField("media_details")
    return images.select(
        "campaign_id",
        "card_pos",
        "image_pos",
        image.getField("id").alias("image_id"),
        image.getField("title").alias("title"),
        media.getField("width").alias("width"),
        media.getField("height").alias("height"),
        media.getField("file_url").alias("file_url"),
        media.getField("filesize").alias("filesize"),
    )


def campaign_card_countries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed target country of every card, keyed by position."""
    return child_table(
        _cards(spark, folder), ["campaign_id", "card_pos"], F.col("card.content.country"), "country_pos", element="country"
    )
