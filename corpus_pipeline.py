"""Preparing a training corpus: documents in, packed token sequences out.

Each stage takes the session, the documents its predecessor kept and the folder of input tables. All
but the last return documents with their columns unchanged. Stages are written and read again, so a
lost executor costs at most one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.contamination import drop_contaminated
from nestflow.llm.ngram_join import link_similar_documents
from nestflow.llm.packing import pack_documents
from nestflow.llm.quality import keep_good_documents
from nestflow.llm.queries import surrogate_key, trusted_documents
from nestflow.llm.surrogates import replace_personal_data
from nestflow.llm.tables import stored
from nestflow.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or read unlike trusted ones."""
    return keep_good_documents(docs, trusted_documents(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of similar ones.

    Rows are told apart by a number of their own, so ids may be null (they count as the largest) or repeat.
    Rows without text are similar to none and stay.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    # The numbers must not change when a task runs again, so they are stored.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole), f"{new_work_dir(spark, 'near-duplicates')}/rows")
    groups = link_similar_documents(rows.select("row", "doc.text"), id_col="row")
    ids = rows.select("row", "doc.doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.select("row", "component_id").join(ids, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first.select("row"), "row", "left_semi").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_personal_data(docs, surrogate_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the packed pieces."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{work}/{name}")
    return docs
