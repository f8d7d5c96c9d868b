"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Uses the grouped prefix join (Bouros, Ge and Mamoulis, 2012). With shingles sorted by ascending frequency, two
similar sets must share a shingle in their prefixes. Texts with the same prefix and size are grouped, and group
pairs pass length and positional filters before being expanded into member pairs. Candidates that pass the parity
bitmap filter (Sandes, Teodoro and Melo, 2020) are verified on their 64-bit shingle hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.arrays import (
    HASH_MULTIPLIERS,
    mixed,
    lengths_to_offsets,
    ranges,
    sort_and_deduplicate_segments,
    slice_texts_by_size,
)
from txnflow.llm.documents import attach, deduplicate_texts, text_digest
from txnflow.llm.fingerprints import SLICE_BYTES, find_shared_fingerprints
from txnflow.llm.linking import (
    SimilarityJoin,
    find_similar_pairs,
    find_similarity_components,
    with_pair_values,
)
from txnflow.llm.steps import keeps_only_result, stored
from txnflow.operators.skew import join_lookup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
WORDS_PER_BYTE = 1 / 6
# Each set has a 512-bit bitmap. Bit i is the parity of the number of shingles whose hash is i modulo 512.
_BITMAP_COLUMNS = [f"bits{i}" for i in range(8)]


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Add ``n_shingles``, the shingle set size, and ``component_id``, the minimum id in the connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set contains its distinct
    shingles of ``words`` words. Shorter texts form a single shingle, and long texts are not truncated. Two
    documents are linked if their Jaccard similarity is at least ``percent`` percent.

    A text that is null or has no words has an empty set and is never linked. Rows with a null ``doc_id`` are
    excluded from matching and get nulls. Rows with duplicate ids are each matched on their own text.
    """
    joined_df, result_col = attach(
        docs, _find_text_components(docs, words, percent), {"digest": text_digest()}
    )
    size = F.zeroifnull(F.col(result_col)["size"]).cast("long")
    return joined_df.withColumns(
        {
            "n_shingles": F.when(F.col("doc_id").isNotNull(), size),
            "component_id": _component_id(result_col),
        }
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the lowest-id document in each of the ``near_duplicate_groups``, plus all rows with a null id."""
    joined_df, result_col = attach(
        docs, _find_text_components(docs, words, percent), {"digest": text_digest()}
    )
    return joined_df.filter(_component_id(result_col).eqNullSafe(F.col("doc_id"))).drop(
        result_col
    )


@keeps_only_result
def similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return (doc_id, other_id, similarity) for each pair of distinct texts that ``near_duplicate_groups`` links.

    Each text is identified by its minimum id, so exact duplicates add no pairs. Rows with a null id, null text or
    no words are ignored.
    """
    sets_df = stored(_build_shingle_sets(docs, words, percent))
    similarity = F.size(F.array_intersect("of_a", "of_b")) / F.size(
        F.array_union("of_a", "of_b")
    )
    pairs_df = find_similar_pairs(_prefix_join(sets_df, percent)).select(
        "a", "b", similarity.alias("similarity")
    )
    id_pairs_df = with_pair_values(pairs_df, sets_df.select("node", "first_id"))
    return id_pairs_df.selectExpr(
        "least(of_a, of_b) AS doc_id", "greatest(of_a, of_b) AS other_id", "similarity"
    )


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text. ``texts`` must be non-null."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat_tokens = tokens.flatten().cast(pa.binary())
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )

    # Zero padding stops shingles from spanning two texts and completes the single shingle of a short text.
    starts = lengths_to_offsets(counts + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[ranges(starts[:-1], counts)] = hashes[encoded.indices.to_numpy()[is_word]]
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(words):
        shingles *= HASH_MULTIPLIERS[0]
        shingles += padded[shift : shift + len(shingles)]
    counts = np.maximum(counts - words + 1, counts > 0)
    return sort_and_deduplicate_segments(
        mixed(shingles[ranges(starts[:-1], counts)]), counts
    )


def _component_id(result_col: str) -> Column:
    return F.when(
        F.col(result_col)["size"] > 0, F.col(result_col)["component_id"]
    ).otherwise(F.col("doc_id"))


@keeps_only_result
def _find_text_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return one (digest, size, component_id) row per distinct text."""
    sets_df = stored(_build_shingle_sets(docs, words, percent))
    components_df = find_similarity_components(_prefix_join(sets_df, percent))
    texts_df = (
        sets_df.drop("shingles")
        .join(components_df, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids_df = texts_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(texts_df, min_ids_df, ["component"]).select(
        "digest", "size", "component_id"
    )


def _prefix_join(sets_df: DataFrame, percent: int) -> SimilarityJoin:
    candidates_df = sets_df.filter("shingles IS NOT NULL")
    prefixes_df = stored(_build_prefixes(candidates_df, percent))
    groups_df = stored(
        prefixes_df.groupBy("size", "prefix").agg(F.min("node").alias("group"))
    )
    members_df = stored(
        join_lookup(prefixes_df, groups_df, ["size", "prefix"]).select(
            "group", "node", "sketch"
        )
    )

    def passes_positional_filter(left: Column, right: Column) -> Column:
        return _meets_jaccard_threshold(
            F.least(left["rest"], right["rest"]), left["size"] + right["size"], percent
        )

    def passes_bitmap_filter(left: Column, right: Column) -> Column:
        min_distance = sum(
            (
                F.bit_count(left[name].bitwiseXOR(right[name]))
                for name in _BITMAP_COLUMNS
            ),
            left["own"] + right["own"],
        )
        total_size = left["size"] + right["size"]
        return _meets_jaccard_threshold(
            F.shiftright(total_size - min_distance, 1), total_size, percent
        )

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        is_similar = _meets_jaccard_threshold(
            F.size(F.array_intersect("of_a", "of_b")),
            F.size("of_a") + F.size("of_b"),
            percent,
        )
        return with_pair_values(
            pairs_df, candidates_df.select("node", "shingles")
        ).filter(is_similar)

    return SimilarityJoin(
        stored(_build_postings(groups_df, percent)),
        members_df,
        passes_positional_filter,
        verify_pairs,
        passes_bitmap_filter,
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return overlap.cast("long") * (100 + percent) >= total_size.cast("long") * percent


def _build_shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each text's set ``size`` and ``shingles``, which is null if unshared shingles would fill the prefix."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles take at least one word, and the similarity is above 0 and at most 100 percent"
        )
    texts_df = deduplicate_texts(docs)
    shared_df = (
        find_shared_fingerprints(
            texts_df, partial(shingle_sets, words=words), WORDS_PER_BYTE
        )
        .groupBy("text_no")
        .count()
    )

    @F.arrow_udf("struct<size: long, shingles: array<long>>")
    def shingle_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, shared_counts in batches:
            for chunk in slice_texts_by_size(batch, SLICE_BYTES):
                shingles, sizes = shingle_sets(batch[chunk], words)
                is_candidate = (sizes > 0) & (
                    100 * shared_counts[chunk].to_numpy() >= percent * sizes
                )
                values = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
                lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes * is_candidate),
                    values,
                    mask=pa.array(~is_candidate),
                )
                yield pa.StructArray.from_arrays([sizes, lists], ["size", "shingles"])

    sets_df = texts_df.join(shared_df, "text_no", "left").withColumn(
        "set", shingle_udf("text", F.zeroifnull("count"))
    )
    return sets_df.select(F.col("text_no").alias("node"), "first_id", "digest", "set.*")


def _build_prefixes(sets_df: DataFrame, percent: int) -> DataFrame:
    """Build each set's ``prefix``, sorted by document frequency, and bitmap, excluding unshared (``own``) shingles."""
    tokens_df = sets_df.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies_df = tokens_df.groupBy("shingle").count().filter("count > 1")
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    word_index = F.pmod(F.shiftright("shingle", 6), len(_BITMAP_COLUMNS))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        join_lookup(tokens_df, frequencies_df, ["shingle"])
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            *bitmap,
        )
        .withColumn("length", (F.size("shared") - min_overlap + 1).cast("int"))
        .filter("length > 0")
        .withColumn(
            "sketch",
            F.struct("size", F.expr("size - size(shared) AS own"), *_BITMAP_COLUMNS),
        )
        .selectExpr("node", "size", "slice(shared, 1, length) AS prefix", "sketch")
    )


def _build_postings(groups_df: DataFrame, percent: int) -> DataFrame:
    """Build a posting per group and prefix shingle. ``rest`` bounds the overlap of two sets that first match there.

    Near duplicates share much of their prefixes. Among shingles found in the same groups, only the first is needed.
    """
    max_overlap = F.expr(f"(size * {percent} + 99) div 100 + length - 1 - pos")
    tokens_df = groups_df.select(
        "group", "size", F.size("prefix").alias("length"), "prefix"
    )
    tokens_df = tokens_df.select(
        "group", "size", "length", F.posexplode("prefix").alias("pos", "bucket")
    )
    tokens_df = tokens_df.select("bucket", "group", "size", max_overlap.alias("rest"))
    groups_fingerprint = F.struct(
        F.count("*"), F.min("group"), F.bit_xor(F.xxhash64("group"))
    ).alias("holders")
    buckets_df = (
        tokens_df.groupBy("bucket")
        .agg(
            groups_fingerprint,
            F.min("size").alias("smallest"),
            F.max("rest").alias("earliness"),
        )
        .groupBy("holders", "smallest")
        .agg(F.max_by("bucket", "earliness").alias("bucket"))
    )
    postings_df = join_lookup(tokens_df, buckets_df, ["bucket"]).filter(
        _meets_jaccard_threshold(F.col("rest"), F.expr("size + smallest"), percent)
    )
    # The best pivot has the most high-frequency shingles and the fewest rare ones.
    return postings_df.selectExpr(
        "bucket", "group", "struct(size - 2 * rest AS oddness, size, rest) AS traits"
    )
