"""Exact and near-duplicate line removal across a corpus. Runs entirely in the JVM.

Lines are normalised to words once, and exact duplicates are collapsed. Pairs whose SimHashes match in enough blocks
are verified first, by edit distance. No Hamming threshold captures every pair within an edit distance threshold, so
lines that are still unconnected are then compared within the ``line_grams`` buckets, which have no false negatives.
Each connected component of matching lines is a duplicate group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.documents import attach
from txnflow.llm.line_grams import with_ngram_buckets
from txnflow.llm.line_sketches import (
    BITMAP_COLUMNS,
    build_token_bags,
    simhash_blocking_keys,
    hamming_distance,
    compute_sketches,
)
from txnflow.llm.linking import (
    SimilarityJoin,
    find_similarity_components,
    with_pair_values,
)
from txnflow.llm.steps import keeps_only_result, stored
from txnflow.operators.ordering import compute_global_rank
from txnflow.operators.skew import join_lookup

# A run of letters and digits, including any combining marks that follow them.
WORD = r"\p{LD}++(?:\p{M}++\p{LD}*+)*+"
SIMILARITY_PERCENT = 80

# Longer lines saturate their bitmaps, so their pairs are also filtered by bag-of-words overlap.
_BITMAP_WORDS = 128
_CHUNK_WORDS = 512
_LINE_KEY = ("exact", "n_words")


def remove_repeated_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, removed: str = "removed_lines"
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping the first line of each duplicate group.

    The column named by ``removed`` lists the zero-based numbers of the dropped lines.

    Words are lowercased runs of letters and digits. Two lines match if their word-level edit distance leaves at least
    ``percent`` percent of the longer line intact. Lines are ordered by ``doc_id``, then by position in the text.
    Long lines are never truncated or skipped.

    Lines without words are always kept. Null texts, empty texts and rows with a null ``doc_id`` pass through
    unchanged. Rows with the same id and text count as one document; if the texts differ, their hashes break the tie.
    """
    join_keys = {"doc_id": F.col("doc_id"), "variant": F.hash("text")}
    # Use a shuffle hash join built on the small side to avoid sorting the texts.
    joined, match_col = attach(
        docs, _find_duplicate_lines(docs, percent).hint("shuffle_hash"), join_keys
    )
    removed_indices = F.col(match_col)["line_nos"]
    retained_lines = _lines_at(
        F.array_except(F.sequence(F.lit(0), line_count() - 1), removed_indices)
    )
    text = F.when(removed_indices.isNull(), F.col("text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    return joined.withColumns(
        {"text": text, removed: F.coalesce(removed_indices, F.array())}
    ).drop(match_col)


def line_count() -> Column:
    """Return the number of lines in ``text``, or null if ``text`` is null."""
    return F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1


def _lines_at(indices: Column) -> Column:
    """Return the lines of ``text`` at ``indices``, splitting the text only once."""
    return F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.transform(indices, lambda i: lines[i]),
    )[0]


@keeps_only_result
def _find_duplicate_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Return the ``line_nos`` to remove from each document that contains duplicate lines."""
    if not 0 < percent <= 100:
        raise ValueError("the similarity is above 0 and at most 100 percent")
    lines = stored(
        _extract_lines_and_occurrences(docs).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    lines = lines.withColumn("node", compute_global_rank(lines, "node")[0]).filter(
        "n_words > 0"
    )
    distinct_lines = lines.filter("is_form")
    occurrences = lines.filter("NOT is_form").select(*_LINE_KEY, "first")

    exact_groups = distinct_lines.filter("copies > 1").select(
        *_LINE_KEY, F.col("first").alias("kept")
    )
    groups = (
        exact_groups.union(_group_near_duplicates(distinct_lines, percent))
        .groupBy(*_LINE_KEY)
        .agg(F.min("kept").alias("kept"))
    )
    return (
        join_lookup(occurrences, groups.hint("shuffle_hash"), _LINE_KEY)
        .filter("first != kept")
        .groupBy("first.doc_id", "first.variant")
        .agg(F.sort_array(F.collect_list("first.line_no")).alias("line_nos"))
    )


def _extract_lines_and_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per distinct line (``is_form``) and one per occurrence, in a single pass over the texts.

    Both row types have ``n_words`` and ``exact``, the hash of the line's words. A distinct line also has its hashed
    ``words``, its occurrence count ``copies`` and its ``first`` position. An occurrence's ``first`` is its own position.
    """
    word_hashes = F.transform("words", lambda word: F.hash(word)).alias("words")
    lines = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", F.hash("text").alias("variant"), "text")
        .select(
            "doc_id",
            "variant",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter("line != ''")
        .withColumn("place", F.struct("doc_id", "variant", "line_no"))
        .select(
            "place",
            F.regexp_extract_all(F.lower("line"), F.lit(WORD), 0).alias("words"),
        )
        .select(
            "place",
            F.xxhash64("words").alias("exact"),
            F.size("words").alias("n_words"),
            word_hashes,
        )
    )
    return (
        lines.groupingSets(
            [[*_LINE_KEY, "words"], [*_LINE_KEY, "place"]], *_LINE_KEY, "words", "place"
        )
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .select(
            *_LINE_KEY, "words", "first", "copies", F.isnull("place").alias("is_form")
        )
    )


def _group_near_duplicates(distinct_lines: DataFrame, percent: int) -> DataFrame:
    """Return the distinct lines grouped with an earlier line, with their group's first position as ``kept``."""
    allows_edit = (F.col("n_words").cast("long") + 1) * (100 - percent) >= 100
    candidates = stored(with_ngram_buckets(distinct_lines.filter(allows_edit), percent))
    # Negate the count so that the most frequent line sorts first and becomes the pivot of its buckets.
    traits = F.struct(
        (-F.col("copies")).alias("rarity"), "n_words", *BITMAP_COLUMNS
    ).alias("traits")
    content = F.struct(_encode_words_as_chars().alias("symbols"), "bag").alias(
        "content"
    )
    long_lines = candidates.filter(F.col("n_words") > _BITMAP_WORDS)
    sketches = candidates.join(compute_sketches(candidates), "node").join(
        build_token_bags(long_lines), "node", "left"
    )
    sketches = stored(
        sketches.select(
            F.col("node").alias("group"), traits, "simhash", "buckets", content
        )
    )

    def build_postings(buckets: Column) -> DataFrame:
        return sketches.select(F.explode(buckets).alias("bucket"), "group", "traits")

    def may_link(left: Column, right: Column) -> Column:
        """Prefilter by length and bitmap: a substitution flips at most two bits, an insertion or deletion flips one."""
        max_edits = F.floor(
            F.greatest(left["n_words"], right["n_words"]).cast("long")
            * (100 - percent)
            / 100
        )
        length_diff = F.abs(left["n_words"] - right["n_words"])
        return (length_diff <= max_edits) & (
            hamming_distance(left, right) + length_diff <= 2 * max_edits
        )

    def verify(pairs: DataFrame) -> DataFrame:
        return with_pair_values(pairs, sketches.select("group", "content")).filter(
            _is_within_edit_distance(percent)
        )

    ngram_postings = build_postings(F.col("buckets"))
    simhash_postings = build_postings(simhash_blocking_keys(F.col("simhash")))
    join = SimilarityJoin(
        ngram_postings,
        sketches.selectExpr("group", "group AS node"),
        may_link,
        verify,
        likely=simhash_postings,
    )
    components = find_similarity_components(join).join(candidates, "node")
    first_positions = components.groupBy("component").agg(F.min("first").alias("kept"))
    return (
        join_lookup(components, first_positions, ["component"])
        .filter("first != kept")
        .select(*_LINE_KEY, "kept")
    )


def _encode_words_as_chars() -> Column:
    """Encode each of ``words`` as one of 2**20 four-byte UTF-8 characters, so ``levenshtein`` counts word edits."""
    code_points = F.transform(
        "words",
        lambda word: F.lpad(F.hex(F.pmod(word, F.lit(0x100000)) + 0x10000), 8, "0"),
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32").cast("binary")


def _is_within_edit_distance(percent: int) -> Column:
    """Check whether the lines ``of_a`` and ``of_b`` (symbols, optional bag) are within the edit distance threshold.

    The number of words missing from the other line is a lower bound on the distance, and the sum of the distances
    between aligned chunks is an upper bound. These bounds decide most long lines in linear time, so only the
    remaining pairs need the quadratic computation.
    """
    max_length = "(greatest(length(of_a.symbols), length(of_b.symbols)) div 4)"
    max_edits = f"int({max_length} * {100 - percent} div 100)"
    lower_bound = "array_size(array_except(of_a.bag, of_b.bag)) + greatest(size(of_b.bag) - size(of_a.bag), 0)"
    chunk_bytes = 4 * _CHUNK_WORDS
    chunks = ", ".join(
        f"string(substring(of_{side}.symbols, piece * {chunk_bytes} + 1, {chunk_bytes}))"
        for side in "ab"
    )
    chunk_indices = f"sequence(0, int({max_length} div {_CHUNK_WORDS}))"
    upper_bound = f"aggregate({chunk_indices}, 0, (edits, piece) -> edits + levenshtein({chunks}))"
    return (
        F.when(F.expr(f"{lower_bound} > {max_edits}"), False)
        .when(
            F.expr(
                f"{max_length} > {4 * _CHUNK_WORDS} AND {upper_bound} <= {max_edits}"
            ),
            True,
        )
        .otherwise(
            F.expr(
                f"levenshtein(string(of_a.symbols), string(of_b.symbols), {max_edits}) >= 0"
            )
        )
    )
