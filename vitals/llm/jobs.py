"""Corpus jobs of ``(spark, tables_dir)`` with production parameters, each over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import decontamination, disclosure, fill_in_middle, hard_negatives, importance, length_buckets, licences, near_duplicates, packed_matrices, quality_votes, secret_scan, top_scores, toxicity
from vitals.llm.tables import read_table


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def run_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into power-of-two sequences, with a checksum of each sequence's ids."""
    sequences = length_buckets.length_bucketed(read_table(spark, tables_dir, "documents"))
    return sequences.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict on the quality of every document."""
    return quality_votes.quality_report(read_table(spark, tables_dir, "documents"))


def run_disclosure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and revealing words of every document, with a digest of the personal data's places."""
    report = disclosure.disclosure_report(read_table(spark, tables_dir, "documents"))
    return report.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return decontamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def run_packed_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into rows of 2,048 token ids."""
    return packed_matrices.packed_rows(read_table(spark, tables_dir, "documents"))


def run_importance_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document against those labelled good, and the sample drawn by it."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return importance.importance_sampled(read_table(spark, tables_dir, "documents"), good)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the places of those with a fixed form."""
    found = secret_scan.secrets_found(read_table(spark, tables_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside a held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.toxicity_scored(docs, toxicity.trained(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "spans")


def run_licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document, with its family."""
    return licences.licence_notices(read_table(spark, tables_dir, "documents"))


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, by digest, and the digest of the text restored from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with a seventh of the labels changed to stand for labelling errors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def run_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_scores.top_scores(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
