"""Bucket lines by word n-grams so that any two similar lines share a bucket. Runs in the JVM.

An edit changes only the few n-grams that overlap it. By the pigeonhole principle, two similar lines must share an
n-gram in their prefixes under any fixed ordering (Chaudhuri, Ganti and Kaushik, 2006). N-grams are ordered rarest
first, so a line whose prefix has only unshared n-grams has no match. An n-gram's bucket is the minimum id of the
lines that contain it, so the many n-grams of a shared passage collapse into one bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.steps import stored

GRAM_WORDS = 4
# Target number of n-grams sorted per hash range. They are shuffled as lists of 8-byte values, one list per range.
RANGE_GRAMS = 1 << 15
# To limit skew, the most frequent n-grams in a sample are known to be shared and bypass that sort, so no n-gram adds
# more than about a millionth of the total to a range. Sampling only affects routing: every n-gram is still used.
SAMPLE_EVERY = 256
COMMON_IN_SAMPLE = 16
MAX_COMMON_GRAMS = 1 << 20


def with_ngram_buckets(lines_df: DataFrame, percent: int) -> DataFrame:
    """Return the lines that may have a match, adding ``buckets`` such that any two similar lines share a bucket.

    ``lines_df`` must be materialized, with a small unique ``node`` id, hashed ``words`` and ``n_words``. N-grams are
    short enough that the edits allowed at ``percent`` similarity cannot change them all. A longer match allows more
    edits, but each inserted word changes one fewer n-gram, which compensates. Hash collisions only add buckets.
    """
    width = min(GRAM_WORDS, 99 // max(1, 100 - percent))
    max_node, total_words = lines_df.agg(F.max("node"), F.sum("n_words")).first()
    node_bits = (max_node or 0).bit_length()
    # Materialize here to release the n-gram shuffle, the largest one, before the next shuffle is written.
    marks_df = stored(
        _find_shared_ngrams(
            lines_df, width, node_bits, 1 + (total_words or 0) // RANGE_GRAMS
        )
    )
    shared_df = stored(
        marks_df.groupBy("node").agg(
            F.sort_array(F.collect_list("mark")).alias("marks")
        )
    )
    max_changed = f"n_words * {width * (100 - percent)}L div 100"
    num_unshared = f"n_words + {1 - width % 2} - size(marks)"
    buckets = F.expr(
        f"array_distinct(transform(slice(marks, 1, taken), mark -> mark & {(1 << node_bits) - 1}L))"
    )
    return (
        lines_df.join(shared_df, "node")
        .withColumn("taken", F.expr(f"int({max_changed} + 1 - ({num_unshared}))"))
        .filter("taken > 0")
        .select(*lines_df.columns, buckets.alias("buckets"))
    )


def _extract_ngrams(lines_df: DataFrame, width: int) -> DataFrame:
    """Return (node, gram) rows. Both line ends are padded by half the width, giving at least one n-gram per word."""
    padding = width // 2
    starts = F.explode(
        F.sequence(F.lit(-padding), F.col("n_words") - width + padding)
    ).alias("start")
    ngram_hash = F.xxhash64(
        *(
            F.zeroifnull(F.get("words", F.col("start") + offset))
            for offset in range(width)
        )
    )
    return lines_df.select("node", "words", starts).select(
        "node", ngram_hash.alias("gram")
    )


def _find_shared_ngrams(
    lines_df: DataFrame, width: int, node_bits: int, range_count: int
) -> DataFrame:
    """Return a (node, mark) row for each occurrence of a repeated n-gram.

    ``mark`` packs the n-gram's frequency into the high bits and its bucket into the low bits.
    """
    sample_df = _extract_ngrams(
        lines_df.filter(F.pmod(F.xxhash64("node"), SAMPLE_EVERY) == 0), width
    )
    frequent_df = stored(
        sample_df.groupBy("gram")
        .agg(
            F.expr(
                f"shiftleft(count(*) * {SAMPLE_EVERY}, {node_bits}) | min(node) AS mark"
            ),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= COMMON_IN_SAMPLE)
        .orderBy(F.desc("n"))
        .limit(MAX_COMMON_GRAMS)
    )
    return _filter_repeated_ngrams(
        _extract_ngrams(lines_df, width).join(F.broadcast(frequent_df), "gram", "left"),
        node_bits,
        range_count,
    )


def _filter_repeated_ngrams(
    ngrams_df: DataFrame, node_bits: int, range_count: int
) -> DataFrame:
    """Keep repeated n-grams. Each entry is a hash with its node in the low bits, so sorting makes repeats adjacent.

    An n-gram that already has a ``mark`` shuffles only that value, under a negative partition key unique to its line.
    """
    partition_key = F.expr(
        f"if(mark IS NULL, pmod(gram, {range_count}), -1 - node) AS route"
    )
    entry = F.expr(
        f"coalesce(mark, shiftleft(shiftright(gram, {node_bits}), {node_bits}) | node)"
    )
    is_repeated = " OR ".join(
        f"shiftright(entry ^ get(entries, place {sign} 1), {node_bits}) = 0"
        for sign in "+-"
    )
    node_expr = f"if(route < 0, -1 - route, entry & {(1 << node_bits) - 1}L) AS node"
    ngram_window = Window.partitionBy("route", "gram")
    mark = F.shiftleft(F.count("*").over(ngram_window), node_bits).bitwiseOR(
        F.min("node").over(ngram_window)
    )
    return (
        ngrams_df.groupBy(partition_key)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("*", F.posexplode("entries").alias("place", "entry"))
        .filter(f"route < 0 OR {is_repeated}")
        .selectExpr(
            "route", "entry", f"shiftright(entry, {node_bits}) AS gram", node_expr
        )
        .select(
            "node",
            F.when(F.col("route") < 0, F.col("entry")).otherwise(mark).alias("mark"),
        )
    )
