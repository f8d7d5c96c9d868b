"""Per-line sketches, all computed in the JVM: a SimHash (Charikar, 2002), a parity bitmap and a bag of tokens.

Each word is a token, and every occurrence of a repeated word counts as a distinct token.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMHASH_BLOCKS = 4
MAX_DIFFERING_BLOCKS = 2
# The bitmap has 512 bits. Bit i is the parity of the number of tokens whose hash is i modulo 512.
BITMAP_COLUMNS = [f"bits{i}" for i in range(8)]

# Each 64-bit sum counts the votes for two SimHash bits, one per 32-bit lane.
_LANES = 0x0000_0001_0000_0001


def compute_sketches(lines: DataFrame) -> DataFrame:
    """Compute the ``simhash`` and bitmap columns for each non-empty ``node`` in ``lines`` (node, words)."""
    # Adding the bias carries a lane into bit 30 if more than half of the tokens voted for it.
    bias = F.expr(f"({(1 << 30) - 1} - count(*) div 2) * {_LANES} AS bias")
    votes = (
        F.expr(f"sum(shiftright(token, {bit}) & {_LANES}) AS votes{bit}")
        for bit in range(32)
    )
    simhash_expr = " | ".join(
        f"shiftleft(shiftright(votes{bit} + bias, 30) & {_LANES}, {bit})"
        for bit in range(32)
    )
    col_index = f"pmod(shiftright(token, 6), {len(BITMAP_COLUMNS)})"
    mask = "shiftleft(1L, int(token & 63))"
    parities = (
        F.expr(f"bit_xor(if({col_index} = {i}, {mask}, 0L)) AS {name}")
        for i, name in enumerate(BITMAP_COLUMNS)
    )
    aggregated = _tokens(lines).groupBy("node").agg(bias, *votes, *parities)
    return aggregated.select(
        "node", F.expr(simhash_expr).alias("simhash"), *BITMAP_COLUMNS
    )


def build_token_bags(lines: DataFrame) -> DataFrame:
    """Collect a ``bag`` of token hashes, truncated to 32 bits, per non-empty ``node`` in ``lines`` (node, words)."""
    return (
        _tokens(lines)
        .groupBy("node")
        .agg(F.collect_list(F.shiftright("token", 32).cast("int")).alias("bag"))
    )


def simhash_blocking_keys(simhash: Column) -> Column:
    """Return blocking keys such that SimHashes differing in at most ``MAX_DIFFERING_BLOCKS`` blocks share a key."""
    block_bits = 64 // SIMHASH_BLOCKS
    blocks = [
        F.shiftright(simhash, block_bits * i).bitwiseAND((1 << block_bits) - 1)
        for i in range(SIMHASH_BLOCKS)
    ]
    block_subsets = combinations(blocks, SIMHASH_BLOCKS - MAX_DIFFERING_BLOCKS)
    return F.array(
        *(F.xxhash64(F.lit(i), *subset) for i, subset in enumerate(block_subsets))
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the differing bitmap bits of two structs, a lower bound on the number of tokens in only one line."""
    return sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in BITMAP_COLUMNS
    )


def _tokens(lines: DataFrame) -> DataFrame:
    return (
        lines.repartition("node")
        .select("node", F.explode("words").alias("word"))
        .groupBy("node", "word")
        .count()
        .select("node", "word", F.explode(F.sequence(F.lit(1), "count")).alias("use"))
        .select("node", F.xxhash64("word", "use").alias("token"))
    )
