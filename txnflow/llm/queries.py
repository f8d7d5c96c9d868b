"""Queries that run each operator on a full table in a data directory, with compact results to compare and audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import bpe
from txnflow.llm.alignment import align_corpus, load_tokenizers
from txnflow.llm.captures import assemble_captures
from txnflow.llm.decontamination import find_contamination
from txnflow.llm.documents import read_table
from txnflow.llm.filter_audit import (
    audit_filter_orders,
    count_failures,
    read_failure_counters,
)
from txnflow.llm.hilbert import assign_hilbert_shards, read_shards, write_shards
from txnflow.llm.jaccard import near_duplicate_groups
from txnflow.llm.language import identify_language, train_language_model
from txnflow.llm.licenses import scan_licenses
from txnflow.llm.lines import line_count, remove_repeated_lines
from txnflow.llm.neighbours import nearest_neighbours
from txnflow.llm.repeats import remove_repeated_passages
from txnflow.llm.steps import keeps_only_result, stored
from txnflow.llm.warc import read_warc, write_warc
from txnflow.operators.skew import join_lookup
from txnflow.sources.files import Folder
from txnflow.sources.scratch import create_scratch_folder
from txnflow.sources.store import Store

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_EVERY = 100
# Fraction of the backlog processed per filter audit micro-batch, which bounds the work lost on failure.
AUDIT_BATCH_SHARE = 0.4


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and report how each page's payload is stored."""
    return _build_archive_report(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark n-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest document id in its near-duplicate component."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to balanced shards by language, source and size, then read back each document's location."""
    return _build_shard_report(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents ``held_out`` from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines from every document, and count the lines removed."""
    num_lines = F.zeroifnull(line_count()).cast("long").alias("n_lines")
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text", num_lines)
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and character coverage."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.load_vocabulary(spark)
    return bpe.encode(
        docs, vocabulary, ["packed_ids", "token_ends", "decoded_bytes"]
    ).select(
        "doc_id",
        F.size("token_ends").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("token_ends", F.lit(-1))).alias("covered_chars"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the bytes removed as duplicates of earlier documents' passages and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2(_text_bytes("kept_bytes"), 256).alias("kept_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the frequency of the aligned pairs."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    aligned = align_corpus(
        read_table(spark, data_dir, "documents"), load_tokenizers(spark), hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of each document's license mentions, and the labels of its mentions and notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.size("notices").cast("long").alias("n_notices"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what is removed at each step of every ordering of the five quality filters."""
    backlog_bytes = Folder(spark, f"{data_dir}/documents.parquet").size()
    source = Store(
        spark, data_dir, batch_bytes=1 + int(backlog_bytes * AUDIT_BATCH_SHARE)
    )
    output = Store.scratch(spark)
    count_failures(source, output, read_table(spark, data_dir, "labels"))
    return audit_filter_orders(read_failure_counters(output))


@keeps_only_result
def _build_archive_report(pages: DataFrame) -> DataFrame:
    output_path = f"{create_scratch_folder(pages.sparkSession)}/archives"
    write_warc(pages, output_path)
    captures = stored(
        assemble_captures(read_warc(pages.sparkSession, output_path)).selectExpr(
            "bigint(get(metadata, 0).fields['page-id']) AS page_id",
            "payload_bytes",
            "payload_digest",
            "response.record_type",
            "capture_id",
            "refers_to AS original",
        )
    )
    originals = captures.filter("original IS NULL").selectExpr(
        "capture_id AS original", "page_id AS refers_to"
    )
    return join_lookup(captures, originals, ["original"], "left").drop(
        "original", "capture_id"
    )


@keeps_only_result
def _build_shard_report(docs: DataFrame) -> DataFrame:
    output_path = f"{create_scratch_folder(docs.sparkSession)}/shards"
    text = _text_bytes("text")
    dimensions = ["lang", "source", "size"]
    derived_cols = {
        "size": F.length(text).cast("long") + ROW_OVERHEAD_BYTES,
        "text_crc32": F.crc32(text),
    }
    sharded = assign_hilbert_shards(
        docs.withColumns(derived_cols),
        dimensions,
        SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    write_shards(sharded.drop("text_crc32"), dimensions, output_path)
    reloaded = read_shards(docs.sparkSession, output_path, {}).withColumns(derived_cols)
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return reloaded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def _text_bytes(column: str) -> Column:
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
