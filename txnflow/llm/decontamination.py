"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Texts are normalised into words: runs of digits, lowercased ASCII letters and non-ASCII characters.
Adjacent windows (word n-grams) of an item overlap: six consecutive ten-word windows share five words, their *core*.
The automaton indexes only the cores, so it is no longer than the benchmark, and finds them all in one scan of a
text. The candidate windows around each matched core are then verified by their 64-bit hashes.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txnflow.llm.arrays import ranges
from txnflow.llm.documents import attach, unique_column_name
from txnflow.llm.steps import stored
from txnflow.operators.skew import union_all

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of core text per automaton. The automaton uses about 40 times as much memory in each Python worker.
AUTOMATON_BYTES = 5 << 20

# Must match the seed of Spark's ``xxhash64``.
_HASH_SEED = 42
_NORMAL_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SPAN = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("item_ids", pa.list_(pa.string())),
    ]
)
_FINDINGS_TYPE = "n_words long, spans array<struct<first_word: int, end_word: int, start: int, end: int>>, item_ids array<string>"


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """An automaton of ``cores`` and their sorted window ``hashes``. ``owners`` has each hash's ``item_ids`` index."""

    window: int
    cores: ahocorasick.Automaton
    hashes: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    def search(self, words: list[bytes]) -> tuple[list[list[int]], list[str]]:
        """Return the word ranges matching benchmark windows, and their item ids. UTF-8 bytes are read as Latin-1."""
        line = f" {b' '.join(words).decode('latin-1')} "
        candidates = set()
        position = end = 0
        for match_end, core_length in self.cores.iter(line) if len(self.hashes) else ():
            position, end = match_end, end + line.count(" ", position, match_end)
            window_starts = range(
                max(end - self.window, 0),
                min(end - core_length, len(words) - self.window) + 1,
            )
            candidates.update(
                [(end - core_length, end)],
                ((start, start + self.window) for start in window_starts),
            )
        if not candidates:
            return [], []
        spans = list(candidates)
        hashes = np.array(
            [
                xxh64_intdigest(b" ".join(words[slice(*span)]), _HASH_SEED)
                for span in spans
            ],
            np.uint64,
        )
        starts, stops = (
            np.searchsorted(self.hashes, hashes.view(np.int64), side)
            for side in ("left", "right")
        )
        matches = np.flatnonzero(stops > starts)
        unique_matches = matches[np.unique(starts[matches], return_index=True)[1]]
        item_indices = np.unique(
            self.owners[
                ranges(starts[unique_matches], (stops - starts)[unique_matches])
            ]
        )
        return (
            np.array(spans)[matches].tolist(),
            self.item_ids.take(item_indices).drop_null().to_pylist(),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching window of a ``benchmark`` item.

    Each of an item's ``fields``, such as its question and answer, contributes its n-grams of ``window`` words, or
    all its words if it has fewer. Adds ``n_words``; ``n_hit``, the number of flagged words; ``item_ids``, the
    ``item_id`` of every matched item, sorted as strings; and ``hit_spans``, the flagged word ranges
    [first_word, end_word) with their character offsets [start, end) in the original text.

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate items count
    once. An item with a null id flags words but is omitted from ``item_ids``. ``doc_id`` is not used.
    """
    scanned_df, result_col = _scan_documents(docs, benchmark, fields, window)
    spans = F.col(result_col)["spans"]
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned_df.withColumns(
        {
            "n_words": F.col(result_col)["n_words"],
            "n_hit": n_hit,
            "item_ids": F.col(result_col)["item_ids"],
            "hit_spans": spans,
        }
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` flags any word."""
    scanned_df, result_col = _scan_documents(docs, benchmark, fields, window)
    return scanned_df.filter(F.size(F.col(result_col)["spans"]) == 0).drop(result_col)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, fields: Sequence[str], window: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of scan results, and the name of that column.

    The size of the cores is checked before broadcasting. If it exceeds the limit for one automaton, they are
    hash-partitioned across several, and the last scan merges in the results of the earlier ones.
    """
    cores = _extract_cores(benchmark, fields, window)
    n_bytes = cores.agg(
        F.expr("sum(octet_length(core) + 2 + zeroifnull(octet_length(item_id)) div 32)")
    ).first()[0]
    n_shards = 1 + (n_bytes or 0) // AUTOMATON_BYTES
    *shards, last_shard = (
        cores.filter(F.pmod(F.xxhash64(*cores.columns), n_shards) == i)
        for i in range(n_shards)
    )
    no_hits = F.lit(None).cast(f"array<struct<{_FINDINGS_TYPE}>>")
    if not shards:
        result_col = unique_column_name(docs, "found")
        return (
            docs.withColumn(result_col, _findings(last_shard, window, no_hits)),
            result_col,
        )
    digest = F.sha2("text", 256)
    scans = (
        docs.select(
            digest.alias("digest"), _findings(shard, window, no_hits).alias("findings")
        )
        for shard in shards
    )
    hits = union_all(
        stored(scan.filter("size(findings.spans) > 0").distinct()) for scan in scans
    )
    earlier_hits = stored(
        hits.groupBy("digest").agg(F.collect_list("findings").alias("earlier"))
    )
    joined_df, result_col = attach(docs, earlier_hits, {"digest": digest})
    return (
        joined_df.withColumn(
            result_col, _findings(last_shard, window, F.col(result_col)["earlier"])
        ),
        result_col,
    )


def _extract_cores(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return rows of (item_id, core, hashes of its windows). An item shorter than a window is its own core."""
    if window < 1:
        raise ValueError("a window has at least one word")
    stride = window // 2 + 1

    def bounds_sql(words: str) -> str:
        return f"1, greatest(size({words}) - {window - 1}, 1)"

    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = f"transform(sequence({bounds_sql('words')}, {stride}), start -> slice(words, start, {window + stride - 1}))"
    core = f"array_join(if(size(run) < {window}, run, slice(run, {stride}, {window - stride + 1})), ' ')"
    hashes = f"transform(sequence({bounds_sql('run')}), start -> xxhash64(array_join(slice(run, start, {window}), ' ')))"
    return (
        benchmark.select(
            F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercase_text, F.lit(WORD), 0).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr("item_id", f"explode({runs}) AS run")
        .selectExpr("item_id", f"{core} AS core", f"{hashes} AS hashes")
        .distinct()
    )


def _findings(cores: DataFrame, window: int, earlier: Column) -> Column:
    """Scan ``text`` for the windows of ``cores``, which must be small enough to collect and broadcast."""
    item_ids, core_texts, hash_lists = (
        column.combine_chunks() for column in cores.toArrow().columns
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for core in core_texts.unique().to_pylist():
        automaton.add_word(f" {core} ".encode().decode("latin-1"), core.count(" ") + 1)
    automaton.make_automaton()
    items = pc.dictionary_encode(item_ids, null_encoding="encode")
    hashes = hash_lists.flatten().to_numpy()
    item_idx = items.indices.take(hash_lists.value_parent_indices()).to_numpy()
    order = np.argsort(hashes)
    broadcast = cores.sparkSession.sparkContext.broadcast(
        (automaton, hashes[order], item_idx[order], items.dictionary)
    )

    @F.arrow_udf(_FINDINGS_TYPE)
    def scan_udf(texts: pa.Array, earlier_hits: pa.Array) -> pa.Array:
        matcher = _BenchmarkMatcher(window, *broadcast.value)
        pairs = zip(texts, earlier_hits.to_pylist(), strict=True)
        return pa.array(
            [
                _scan_text(text.as_py() or b"", matcher, hits or [])
                for text, hits in pairs
            ],
            _FINDINGS,
        )

    return scan_udf(F.col("text").cast("binary"), earlier)


def _scan_text(text: bytes, matcher: _BenchmarkMatcher, earlier: list[dict]) -> dict:
    normalised = text.translate(_NORMAL_BYTES)
    words = normalised.split()
    hits, item_ids = matcher.search(words)
    hits += [
        [span["first_word"], span["end_word"]]
        for result in earlier
        for span in result["spans"]
    ]
    item_ids += [item_id for result in earlier for item_id in result["item_ids"]]
    spans = list(_to_character_spans(text, normalised, hits)) if hits else []
    return {"n_words": len(words), "spans": spans, "item_ids": sorted(set(item_ids))}


def _to_character_spans(
    text: bytes, normalised: bytes, hits: list[list[int]]
) -> Iterator[tuple[int, int, int, int]]:
    """Merge word ranges and map them, via byte offsets, to character offsets in the original text."""
    word_bounds = np.flatnonzero(
        np.diff(
            np.frombuffer(normalised, np.uint8) != 0x20, prepend=False, append=False
        )
    )
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    n_starts, n_ends = (
        np.bincount(side, minlength=len(word_bounds) // 2 + 1)
        for side in zip(*hits, strict=True)
    )
    first_words, end_words = (
        np.flatnonzero(np.diff(np.cumsum(n_starts - n_ends) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    starts, ends = np.searchsorted(
        char_starts, [word_bounds[2 * first_words], word_bounds[2 * end_words - 1]]
    )
    return zip(
        first_words.tolist(),
        end_words.tolist(),
        starts.tolist(),
        ends.tolist(),
        strict=True,
    )
