"""From raw documents to training tokens, one stored table per stage.

Each stage takes all documents that the one before it kept and returns those it keeps, with the same columns;
the last one returns their token ids.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.byte_pairs import decode_ids, encode_texts
from cinestar.llm.chunks import tokenizer_file
from cinestar.llm.exact_copies import drop_copies
from cinestar.llm.mixing import take_mix
from cinestar.llm.near_copies import drop_near_copies
from cinestar.llm.numbering import stored
from cinestar.llm.toxicity import drop_toxic


# Rows with whole texts that a Python worker gets at a time.  Spark's usual 10,000 can be hundreds of MB, and workers
# keep for the next stage what memory they once took.
TEXTS_AT_ONCE = 500


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` in a session that sends few texts to Python at a time, also when its result is stored later."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, sf_dir)
    return run_stage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the first."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the first document."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time the weighted mix of the sources takes a document."""
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", "token_ids", same.alias("round_trip"))


STAGES = [(stage.__name__, _in_small_batches(stage)) for stage in (toxicity, exact_copies, near_copies, mix, tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
