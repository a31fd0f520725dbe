"""Incoming campaign documents: validation against the campaign model, normalisation into
campaign, card and rule tables, and merging into the stored campaign table.

Each job takes a session and the folder holding ``campaign_files`` (one row per delivered file:
``file_name``, ``body``, ``received_at``) and, for merges, ``campaign_store``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from nestflow.functions.json import bind, fits, is_array, is_json_null, is_object, is_strict_json, parse_value, strict_json_records
from nestflow.operators.discovery import path_occurrences, schema_nodes
from nestflow.operators.reshape import child_table
from nestflow.session import new_work_dir, remove_dir, spread
from nestflow.sources.tables import read_table


def _s(name: str) -> StructField:
    return StructField(name, StringType())


def _i(name: str) -> StructField:
    return StructField(name, LongType())


FONT_SIZE = StructType([_i("id"), _s("name")])
CONTENT = StructType(
    [
        _i("id"), _s("slug"), _s("title"), _s("description"), _s("deal_url"), _s("coupon_code"),
        StructField("start_date", TimestampNTZType()),
        StructField("end_date", TimestampNTZType()),
        StructField(
            "images",
            ArrayType(
                StructType(
                    [
                        _i("id"), _s("title"),
                        StructField("media_details", StructType([_i("width"), _i("height"), _s("file_url"), _i("filesize")])),
                    ]
                )
            ),
        ),
        StructField("country", ArrayType(StringType())),
    ]
)
DESIGN = StructType(
    [
        _i("id"), _s("background_color"), _s("text_color"),
        StructField("header_font_size", FONT_SIZE),
        StructField("body_font_size", FONT_SIZE),
        _s("template_part"),
    ]
)
CARD = StructType(
    [
        StructField("content", CONTENT),
        StructField("design", DESIGN),
        StructField("customerRules", ArrayType(StructType([_s("ruleid"), _s("value_type"), _s("operator_value"), _s("value")]))),
        StructField("businessRules", ArrayType(StructType([_s("rule"), _s("operator"), _s("value")]))),
        _s("preview_html"),
    ]
)
SLOT = StructType([_i("id"), _s("slug"), _s("title"), StructField("application", ArrayType(LongType())), StructField("platform", ArrayType(LongType()))])
# The campaign model: one campaign with its slot and cards.
CAMPAIGN = StructType(
    [_i("id"), _s("slug"), _s("status"), _s("title"), _s("type"), StructField("slot", SLOT), StructField("cards", ArrayType(CARD))]
)

# What card_rule_counts reads of the model. Binding no more than that takes a fraction of the time.
_RULES = ArrayType(StructType([_s("value")]))
COUNTED_CARDS = StructType(
    [
        _i("id"),
        StructField(
            "cards",
            ArrayType(
                StructType(
                    [
                        StructField("content", StructType([_i("id"), _s("title"), StructField("start_date", TimestampNTZType())])),
                        StructField("design", StructType([_s("template_part")])),
                        StructField("customerRules", _RULES),
                        StructField("businessRules", _RULES),
                    ]
                )
            ),
        ),
    ]
)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "campaign_files"))


def checked_records(documents: DataFrame) -> DataFrame:
    """Every file and record with its rejection reason (NULL for records that fit the model).

    Malformed files give one row with idx NULL; otherwise records are the root array's elements
    or the root value. Columns: file_name, received_at, idx, record (variant), reason.
    """
    # The rows are made from the parsed value itself, without a filter on it, so that it is parsed once.
    good = documents.select("file_name", "received_at", F.posexplode(F.coalesce(strict_json_records("body"), F.array())).alias("idx", "record"))
    record = F.col("record")
    ident = F.try_variant_get(record, "$['id']", "variant")
    cards = F.try_variant_get(record, "$['cards']", "variant")
    reason = (
        F.when(~is_object(record), F.lit("not_object"))
        .when(ident.isNull() | is_json_null(ident), F.lit("missing_id"))
        .when(cards.isNotNull() & ~is_json_null(cards) & ~is_array(cards), F.lit("bad_cards"))
        .when(~fits("record", CAMPAIGN), F.lit("type_mismatch"))
    )
    bad_files = documents.filter(~is_strict_json("body")).select(
        "file_name",
        "received_at",
        F.lit(None).cast("int").alias("idx"),
        F.lit(None).cast("variant").alias("record"),
        F.lit("malformed_file").alias("reason"),
    )
    return good.withColumn("reason", reason).unionByName(bad_files)


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("file_name", "idx", "reason")


def valid_campaigns(checked: DataFrame, model: StructType = CAMPAIGN) -> DataFrame:
    """Accepted records bound to the campaign model, or a part of it: file_name, received_at, idx, campaign."""
    return checked.filter(F.col("reason").isNull()).select(
        "file_name", "received_at", "idx", bind("record", model).alias("campaign")
    )


def headers(valid: DataFrame) -> DataFrame:
    c = F.col("campaign")
    return valid.select("file_name", "idx", *[c.getField(n).alias(n) for n in ("id", "slug", "title", "status", "type")])


def _cards(valid: DataFrame) -> DataFrame:
    keys = ["file_name", "idx", F.col("campaign.id").alias("campaign_id")]
    return child_table(valid, keys, F.col("campaign.cards"), "card_pos", element="card").filter(F.col("card").isNotNull())


def cards(valid: DataFrame) -> DataFrame:
    card = F.col("card")
    content = card.getField("content")
    design = card.getField("design")
    kept = [f.name for f in CONTENT.fields if f.name not in ("images", "country")]
    return _cards(valid).select(
        "file_name",
        "idx",
        "campaign_id",
        "card_pos",
        F.when(content.isNotNull(), F.struct(*[content.getField(n).alias(n) for n in kept])).alias("content"),
        design.getField("id").alias("design_id"),
        *[design.getField(n).alias(n) for n in ("background_color", "text_color", "header_font_size", "body_font_size", "template_part")],
    )


def rules(valid: DataFrame, customer_value: str = "value_or_operator") -> DataFrame:
    """Customer and business rules of every non-null card, stacked and tagged.

    A customer rule's value is its ``value``, or its ``operator_value`` when ``value`` is NULL;
    with ``customer_value='value'`` it is the ``value`` field alone.
    """
    keys = ["file_name", "idx", "campaign_id", "card_pos"]

    def tagged(rule_type: str, field: str, value: Callable[[Column], Column]) -> Column:
        row = lambda r, i: F.struct(F.lit(rule_type).alias("rule_type"), i.alias("rule_pos"), value(r).alias("value"), r.isNotNull().alias("_given"))
        return F.coalesce(F.transform(F.col("card").getField(field), row), F.array())

    own = lambda r: r.getField("value")
    either = lambda r: F.coalesce(r.getField("value"), r.getField("operator_value"))
    customer = tagged("customer", "customerRules", either if customer_value == "value_or_operator" else own)
    # Both lists of a card in one, so that the documents are read and parsed once.
    stacked = _cards(valid).select(*keys, F.inline(F.concat(customer, tagged("business", "businessRules", own))))
    return stacked.where("_given").drop("_given")


def card_rule_counts(valid: DataFrame) -> DataFrame:
    """Per non-null card: its content id, title and start date, template part and rule counts."""
    card = F.col("card")
    return _cards(valid).select(
        "file_name",
        "idx",
        "campaign_id",
        "card_pos",
        card.getField("content").getField("id").alias("content_id"),
        card.getField("content").getField("title").alias("content_title"),
        card.getField("content").getField("start_date").alias("start_date"),
        card.getField("design").getField("template_part").alias("template_part"),
        F.coalesce(F.size(F.filter(card.getField("customerRules"), lambda r: r.isNotNull())), F.lit(0)).cast("int").alias("customer_rules"),
        F.coalesce(F.size(F.filter(card.getField("businessRules"), lambda r: r.isNotNull())), F.lit(0)).cast("int").alias("business_rules"),
    )


def valid_documents(spark: SparkSession, folder: str) -> DataFrame:
    return valid_campaigns(checked_records(_files(spark, folder)))


def validate_campaign_files(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every malformed file and rejected record with its reason, stored as a quarantine table."""
    bad = rejected(checked_records(_files(spark, folder)))
    quarantine = quarantine or f"{new_work_dir(spark, 'quarantine')}/rejected_campaigns"
    bad.write.mode("overwrite").parquet(quarantine)
    return bad.sparkSession.read.parquet(quarantine)


def campaign_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One header row per valid campaign record."""
    return headers(valid_documents(spark, folder))


def campaign_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-null card of every valid campaign record."""
    return cards(valid_documents(spark, folder))


def campaign_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and business rules of every card, stacked and tagged."""
    return rules(valid_documents(spark, folder))


def append_related(frames: dict[str, DataFrame], root: str, load_id: str) -> dict[str, int]:
    """Save several tables so that they become visible together.

    Each table is written to its own ``load_id=<id>`` partition under ``root``; only then is one
    row added to ``root/loads``. Readers (``read_committed``) keep just the partitions whose load
    is listed there, so a load that fails part-way is never seen, and a rerun is a new load.
    """
    counts = {}
    for name, df in frames.items():
        target = f"{root}/{name}/load_id={load_id}"
        df.write.mode("errorifexists").parquet(target)
        counts[name] = df.sparkSession.read.parquet(target).count()
    spark = next(iter(frames.values())).sparkSession
    marker = spark.createDataFrame([(load_id,)], "load_id string").withColumn("committed_at", F.current_timestamp())
    marker.write.mode("append").parquet(f"{root}/loads")
    return counts


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of ``table`` that belong to committed loads."""
    loads = spark.read.parquet(f"{root}/loads").select("load_id")
    return spark.read.parquet(f"{root}/{table}").join(loads, "load_id", "left_semi")


def normalize_campaign_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Campaign, card, rule and rejected tables of one load, made visible together.

    Returns (table_name, row_count) per table. The documents are parsed and checked once, and the
    checked records are written once to a staging area that all four tables read.
    """
    root = root or new_work_dir(spark, "campaign_tables")
    staged_path = f"{root}/_staging/{uuid.uuid4().hex}"
    checked = checked_records(_files(spark, folder)).withColumn("record", F.to_json("record"))
    checked.write.parquet(staged_path)
    checked = spark.read.parquet(staged_path).withColumn("record", parse_value("record"))
    valid = valid_campaigns(checked)
    frames = {
        "campaigns": headers(valid),
        "cards": cards(valid),
        "rules": rules(valid),
        "rejected": rejected(checked),
    }
    counts = append_related(frames, root, uuid.uuid4().hex)
    remove_dir(spark, staged_path)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def _latest(valid: DataFrame) -> DataFrame:
    """Per campaign id: the latest version by (received_at, file_name, idx) and the version count."""
    order = F.struct("received_at", "file_name", "idx")
    return valid.groupBy(F.col("campaign.id").alias("id")).agg(
        F.max_by(F.struct("file_name", "idx", "received_at", "campaign"), order).alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
    )


def latest_campaign_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid document of each campaign id, with the number of valid versions."""
    return _latest(valid_documents(spark, folder)).select(
        "id", "_latest.file_name", "_latest.idx", "_latest.received_at", "versions"
    )


def campaign_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming id: insert or replace, versions, and the winning file and record."""
    stored = read_table(spark, folder, "campaign_store").select("id", F.lit(True).alias("_stored"))
    latest = _latest(valid_documents(spark, folder)).join(stored, "id", "left")
    return latest.select(
        "id",
        F.when(F.col("_stored"), F.lit("replace")).otherwise(F.lit("insert")).alias("action"),
        "versions",
        "_latest.file_name",
        "_latest.idx",
    )


def as_stored(campaign: Column, store: DataFrame) -> list[Column]:
    """The columns of a bound document with the types of the stored table; missing cards are none."""
    plain = [campaign.getField(f.name).cast(store.schema[f.name].dataType).alias(f.name) for f in CAMPAIGN.fields if f.name != "cards"]
    return [*plain, F.coalesce(campaign.getField("cards"), F.array()).cast(store.schema["cards"].dataType).alias("cards")]


def merged_campaigns(store: DataFrame, valid: DataFrame) -> DataFrame:
    """The stored table with every incoming id replaced or added by its latest version whole."""
    latest = _latest(valid).select("_latest.campaign", F.col("_latest.received_at").alias("updated_at"))
    incoming = latest.select(*as_stored(F.col("campaign"), store), "updated_at").select(*store.columns)
    # A window over both, rather than a join with the incoming ids, parses the documents once.
    both = store.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
    newest = F.max("_new").over(Window.partitionBy("id"))
    return both.withColumn("_newest", newest).where("_new = _newest").select(*store.columns)


def upsert_campaigns(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge incoming documents into the stored campaigns and write the result as a new version.

    The merged table is written to a fresh folder (readers of the old version are unaffected),
    then read back; returned rows show each campaign's cards as the content ids of its cards.
    """
    store = read_table(spark, folder, "campaign_store")
    merged = merged_campaigns(store, valid_documents(spark, folder))
    target = target or f"{new_work_dir(spark, 'campaign_store')}/version"
    merged.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    return written.select(
        "id", "slug", "status", "title", "type", "slot",
        F.transform("cards", lambda card: card.getField("content").getField("id")).alias("card_ids"),
        "updated_at",
    )


def discover_campaign_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema nodes of all incoming campaign documents, types widened."""
    return schema_nodes(spark, path_occurrences(_files(spark, folder)), "widen")


def incoming_campaigns(documents: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A batch of campaign files as rows of the stored table, and its rejected records.

    Each id comes once, by its latest document. ``_version`` = (received_at, file_name, idx) says which.
    """
    checked = checked_records(documents)
    latest = _latest(valid_campaigns(checked)).select("_latest.*")
    version = F.struct("received_at", "file_name", "idx").alias("_version")
    rows = latest.select(*as_stored(F.col("campaign"), store), F.col("received_at").alias("updated_at"), version)
    return rows.select(*store.columns, "_version"), rejected(checked)
