"""The corpus operations over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.alignment import align_tokenizers
from nestflow.llm.collocations import find_collocations
from nestflow.llm.contamination import find_test_items
from nestflow.llm.licenses import find_license_notices
from nestflow.llm.packing import pack_documents
from nestflow.llm.quality import judge_documents
from nestflow.llm.repeated_passages import remove_repeated_passages
from nestflow.llm.sharding import shard_records
from nestflow.llm.surrogates import replace_personal_data
from nestflow.llm.token_counts import count_tokens, ranked_vocabulary
from nestflow.llm.toxicity import fit_toxicity_model, score_toxicity

SURROGATE_KEY = "spark.nestflow.surrogateKey"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on. Set it in the session to get the same ones in every run."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of the documents that people judged good."""
    return _table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")


def personal_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_personal_data(_table(spark, sf_dir, "documents"), surrogate_key(spark))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of the labels, by checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, sf_dir, "documents")
    model = fit_toxicity_model(docs, _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic"))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return judge_documents(_table(spark, sf_dir, "documents"), trusted_documents(spark, sf_dir))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    placed = shard_records(_table(spark, sf_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def test_items_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    return find_test_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return find_license_notices(_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(_table(spark, sf_dir, "documents"), ranked_vocabulary(f"{folder}/piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json")


def tokenizer_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return find_collocations(_table(spark, sf_dir, "documents"))


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a checksum of what is left."""
    found = remove_repeated_passages(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
