"""Prepare raw documents for training: filter by language, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Documents need ``doc_id``, ``text`` and ``lang``,
a nullable label used to train the language classifier. Each stage consumes the full output of the previous one, and
all but the last preserve their input columns, including extra ones. Texts are never truncated, duplicate rows are
kept or dropped together, a similarity equal to the threshold counts as a duplicate, and empty input gives empty output.
A null or empty text is dropped by the first stage, passes through the next three unchanged and yields no tokens in the
last. Rows with a null ``doc_id`` are excluded from deduplication.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import build_session
from txnflow.llm import bpe
from txnflow.llm.decontamination import drop_contaminated
from txnflow.llm.documents import read_table, unique_column_name
from txnflow.llm.jaccard import drop_near_duplicates
from txnflow.llm.language import filter_by_language, train_language_model
from txnflow.llm.lines import WORD, remove_repeated_lines
from txnflow.llm.steps import stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled documents and keep the documents it classifies confidently."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines. For changed documents, update ``n_chars`` if present and drop those with no words."""
    removed_col = unique_column_name(docs, "removed")
    is_unchanged = F.size(removed_col) == 0
    cleaned = remove_repeated_lines(docs, removed=removed_col).filter(
        is_unchanged | F.col("text").rlike(WORD)
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return cleaned.drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, the token count and a flag for a lossless encode/decode round trip."""
    encoded = bpe.encode(
        docs, bpe.load_vocabulary(spark), ["token_ids", "decoded_bytes"]
    )
    is_lossless = F.col("decoded_bytes") == F.coalesce("text", F.lit("")).cast("binary")
    metrics = {"n_tokens": F.size("token_ids").cast("long"), "lossless": is_lossless}
    return encoded.withColumns(metrics).drop("text", "decoded_bytes")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
