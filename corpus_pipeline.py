"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Each stage is a function of the session, the documents kept so far and the folder of stored tables. ``run`` writes what a
stage returns as Parquet and gives it to the next, so a lost executor never
repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwash.llm import bpe, mixing, quality, secrets, simhash
from cardwash.llm.frames import read_rows
from cardwash.llm.queries import tokenizer_file
from cardwash.session import stage


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned quality rules reject."""
    rules = quality.fit_quality_rules(docs, read_rows(spark, data_dir, "labels"))
    return quality.judge_documents(docs, rules).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the text by a mask; ``n_chars`` follows the text."""
    scanned = secrets.scan_secrets(docs, secrets.train_models(secrets.labelled_samples(docs)))
    found = F.size("secret_spans") > 0
    return (
        scanned.withColumn("text", F.when(found, secrets.redact(F.col("text"), F.col("secret_spans"))).otherwise(F.col("text")))
        .withColumn("n_chars", F.when(found, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def mix_to_shares(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents so that every stretch holds the sources in their target shares; ``mix`` tells their places."""
    return mixing.in_mixed_order(mixing.mix_sources(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document. Sorting by ``position`` gives the order of the mixture, however the files are read."""
    placed = docs.select(F.struct("doc_id", F.struct("mix.slot", "mix.start").alias("position")).alias("doc"), "text")
    encoded = bpe.encode_documents(placed, tokenizer_file(), id_column="doc")
    return encoded.select("doc.doc_id", "doc.position", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mixture", mix_to_shares),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_rows(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
