"""Text preparation jobs as functions of the session and the folder with the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm import (byte_pairs, decontamination, exact_copies, hard_negatives, infill, languages, mixing, near_copies,
                          neighbours, shards, token_counts, token_files, toxicity)
from cinestar.llm.chunks import tokenizer_file


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, with digests of both."""
    return byte_pairs.byte_pair_round_trip(_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text's token ids written to entropy-coded files and read back."""
    return token_files.token_file_round_trip(_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def even_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among 24 of near equal size, and its slot there."""
    return shards.even_shards(_documents(spark, source_dir))


def token_counts_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text's token count, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def exact_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the first one that has the same text."""
    return exact_copies.mark_copies(_documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(_documents(spark, source_dir))


def near_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the first one of its group of near copies."""
    return near_copies.near_copy_groups(_documents(spark, source_dir))


def languages_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text's language, from a model fitted on two thirds of the documents."""
    return languages.languages_of(_documents(spark, source_dir))


def toxicity_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text's toxicity, from a model fitted on labelled documents outside the held-out quarter."""
    return toxicity.toxicity_of(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def infill_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text reordered for infilling and restored from that, with digests of both."""
    return infill.infill_round_trip(_documents(spark, source_dir))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words that repeat items of the ``benchmark`` table, and how many items those are."""
    return decontamination.contamination(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hard_negatives_of_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Labels of every seventh row are moved on by one, so that near rows with another label exist.
    """
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
