"""Queries over the stored text tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwash.llm import bpe, embeddings, html_text, mixing, neighbours, quality, secrets, simhash, token_files, toxicity
from cardwash.llm.frames import read_rows
from cardwash.session import work_dir

#: The id that ends each document in packed token files.
END_OF_DOCUMENT = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokeniser file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Sizes and digests of encoded documents, to compare tokenisations without moving them."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def bpe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again, as digests."""
    docs = read_rows(spark, data_dir, "documents")
    return token_digests(bpe.encode_documents(docs, tokenizer_file(), decode=True))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to compressed token files and read back from them."""
    folder = work_dir(spark, "packed-tokens")
    docs = read_rows(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, folder, tokenizer_file(), end_id=END_OF_DOCUMENT)
    return token_files.read_token_files(files, folder, checksums=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned quality rules keep it."""
    docs = read_rows(spark, data_dir, "documents")
    rules = quality.fit_quality_rules(docs, read_rows(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge_documents(docs.select("doc_id", "text"), rules)
    return judged.select("doc_id", *[f"quality_stats.{c}" for c in counts], "base_failed", "kept", "rejected_by")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each fixed kind, and the places of all."""
    docs = read_rows(spark, data_dir, "documents")
    scanned = secrets.scan_secrets(docs.select("doc_id", "text"), secrets.train_models(secrets.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == secrets.KINDS.index(kind))).cast("long")
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.span_list("base_spans"), 256).alias("base_sha256"),
        secrets.span_list("secret_spans").alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the mixture of sources at their target shares."""
    docs = read_rows(spark, data_dir, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    docs = read_rows(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_rows(spark, data_dir, "labels").where(~toxicity.held_out()))
    return toxicity.score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    extracted = html_text.extract_main_text(read_rows(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_rows(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.similar_vectors(read_rows(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding."""
    vectors = read_rows(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)
