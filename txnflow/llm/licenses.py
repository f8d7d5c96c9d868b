"""Detect license notices with an exact containment join between text blocks and templates.

Words are sequences of digits, lowercased ASCII letters and non-ASCII characters. A *token* is a word bigram, so
matching ignores line wrapping, punctuation and comment markers but respects word order. A block matches a template
if it contains enough of the template's distinct tokens.

Tokens are sorted by block frequency across the corpus. A matching block must contain one of the template's rarest
tokens, so only those are used as join keys (prefix filtering; Xiao et al., 2008). Candidate pairs are pruned with
length and positional filters, and the rest are verified. None of the filters introduces false negatives.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_runs,
    slice_texts_by_size,
)
from txnflow.llm.documents import assign_doc_numbers
from txnflow.llm.license_texts import PHRASES, TEMPLATES
from txnflow.llm.steps import stored
from txnflow.operators.skew import join_lookup

CONTAINMENT_PERCENT = 80
# Minimum number of newlines between two words to start a new block: 2 for paragraphs, 1 for lines.
BLOCK_BREAKS = 2
SLICE_BYTES = 4 << 20

_NORMAL_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_BLOCK = ("doc_no", "first_word", "end_word", "start", "end")
_SCAN = (
    "n_words long, mentions array<struct<word: long, label: string, start: long, end: long>>,"
    " blocks array<struct<first_word: long, end_word: long, tokens: array<long>, start: long, end: long>>"
)

# Maps word ranges [first, end) to ``start`` and ``end`` character offsets.
_Spans = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class _Catalogue:
    """A shared vocabulary (``words``), with phrases encoded as (label, word ids) and templates as (label, tokens)."""

    words: pa.Array
    phrases: list[tuple[str, tuple[int, ...]]]
    templates: list[tuple[str, list[int]]]

    @classmethod
    def of(
        cls, templates: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]
    ) -> "_Catalogue":
        vocabulary: dict[bytes, int] = {}

        def encode(text: str, min_words: int) -> tuple[int, ...]:
            words = text.encode().translate(_NORMAL_BYTES).split()
            if len(words) < min_words:
                raise ValueError(f"{text!r} has fewer than {min_words} words")
            return tuple(vocabulary.setdefault(word, len(vocabulary)) for word in words)

        encoded_phrases = sorted({(label, encode(text, 1)) for label, text in phrases})
        token_sets = [
            (label, sorted({a << 32 | b for a, b in pairwise(encode(text, 2))}))
            for label, text in templates
        ]
        return cls(pa.array(list(vocabulary), pa.binary()), encoded_phrases, token_sets)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    percent: int = CONTAINMENT_PERCENT,
    breaks: int = BLOCK_BREAKS,
) -> DataFrame:
    """Return the license matches for each row of ``docs``. Templates and phrases are (label, text) pairs.

    * ``doc_id`` and ``n_words``;
    * ``mentions``: the zero-based starting ``word`` index and the ``label`` of each phrase occurrence;
    * ``notices``: each block [first_word, end_word) that contains at least ``percent`` percent of a template's tokens,
      with the ``template`` index, its ``label`` and the matched fraction as ``containment``;
    * ``labels``: the sorted, distinct labels of both; and ``score``: the maximum notice containment, or 0 if none.

    Each mention and notice also includes the zero-based character span [start, end) of its words in the original text.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and rows with a null
    ``doc_id`` each produce an output row. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < percent <= 100 or breaks < 1:
        raise ValueError(
            "the containment is above 0 and at most 100 percent, and a block ends at a line end"
        )
    catalogue = _Catalogue.of(templates, phrases)

    @F.arrow_udf(_SCAN)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        template_tokens = np.unique(
            np.array(
                [token for _, tokens in catalogue.templates for token in tokens],
                np.int64,
            )
        )
        for texts in batches:
            yield from (
                _scan_texts(texts[chunk], catalogue, template_tokens, breaks)
                for chunk in slice_texts_by_size(texts, SLICE_BYTES)
            )

    scans_df = stored(
        assign_doc_numbers(docs)
        .withColumn("scan", scan_udf("text"))
        .select("doc_no", "doc_id", "scan.*")
    )
    blocks_df = scans_df.select("doc_no", F.inline("blocks"))
    matches_df = containment_join(
        blocks_df, _BLOCK, _build_template_df(docs.sparkSession, catalogue), percent
    )
    notice = F.struct(
        "first_word", "end_word", "template", "label", "containment", "start", "end"
    )
    notices_df = matches_df.groupBy("doc_no").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    return (
        scans_df.join(notices_df, "doc_no", "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            F.coalesce("notices", F.array()).alias("notices"),
        )
        .withColumn(
            "labels", F.sort_array(F.array_union("mentions.label", "notices.label"))
        )
        .withColumn("score", F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
    )


def containment_join(
    blocks: DataFrame, key: Sequence[str], templates_df: DataFrame, percent: int
) -> DataFrame:
    """Join blocks (``key``, tokens) to templates (template, label, tokens) where containment reaches ``percent``.

    Tokens must be distinct within a row. Blocks may omit tokens found in no template, which tightens the filters.
    """
    frequencies_df = stored(
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    template_sets_df = _sort_tokens_by_frequency(
        templates_df, ["template", "label"], frequencies_df, "wanted"
    )
    template_sets_df = stored(
        template_sets_df.withColumn(
            "needed", F.expr(f"int((size(wanted) * {percent}L + 99) div 100)")
        )
    )
    prefix = F.explode(F.expr("slice(wanted, 1, size(wanted) - needed + 1)")).alias(
        "token"
    )
    prefixes_df = template_sets_df.select("template", "needed", prefix)

    eligible_df = blocks.filter(
        F.size("tokens") >= template_sets_df.agg(F.min("needed")).scalar()
    )
    block_sets_df = _sort_tokens_by_frequency(eligible_df, key, frequencies_df, "held")
    probes_df = block_sets_df.select(
        *key,
        F.size("held").alias("length"),
        F.posexplode("held").alias("held_at", "token"),
    )
    # Positional filter: from the first shared token onward, the block needs enough tokens to reach the overlap.
    candidates_df = join_lookup(probes_df, prefixes_df, ["token"]).filter(
        "length - held_at >= needed"
    )
    pairs_df = join_lookup(
        candidates_df.select(*key, "template")
        .distinct()
        .join(block_sets_df, list(key)),
        template_sets_df,
        ["template"],
    )
    return (
        pairs_df.withColumn("shared", F.size(F.array_intersect("wanted", "held")))
        .filter("shared >= needed")
        .select(
            *key,
            "template",
            "label",
            (F.col("shared") / F.size("wanted")).alias("containment"),
        )
    )


def _sort_tokens_by_frequency(
    sets_df: DataFrame, key: Sequence[str], frequencies_df: DataFrame, name: str
) -> DataFrame:
    counts_df = join_lookup(
        sets_df.select(*key, F.explode("tokens").alias("token")),
        frequencies_df,
        ["token"],
        "left",
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct(F.zeroifnull("count"), "token"))
    )
    return counts_df.groupBy(*key).agg(sorted_tokens["token"].alias(name))


def _build_template_df(spark: SparkSession, catalogue: _Catalogue) -> DataFrame:
    schema = pa.schema(
        {"template": pa.int32(), "label": pa.string(), "tokens": pa.list_(pa.int64())}
    )
    rows = [
        dict(zip(schema.names, (i, *row), strict=True))
        for i, row in enumerate(catalogue.templates)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _scan_texts(
    texts: pa.Array, catalogue: _Catalogue, template_tokens: np.ndarray, breaks: int
) -> pa.Array:
    """Return the word count, mentions and blocks of each text.

    Word positions run across all ``texts``. Words are encoded as catalogue ids, with -1 for out-of-vocabulary words.
    """
    data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, "", " "))
    normalized = data.tobytes().translate(_NORMAL_BYTES)
    starts, ends = (
        np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != 0x20, prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    word_bytes = binary_array(
        np.frombuffer(normalized.translate(None, b" "), np.uint8),
        lengths_to_offsets(ends - starts),
    )
    words = (
        pc.index_in(word_bytes, catalogue.words)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    text_bounds = np.searchsorted(starts, offsets)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_spans(first: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
        byte_offsets = np.stack(
            [
                offsets[np.searchsorted(text_bounds, first, "right") - 1],
                starts[first],
                ends[end - 1],
            ]
        )
        text_start, start, stop = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return {"start": start - text_start, "end": stop - text_start}

    line_starts, newline_counts = np.unique(
        np.searchsorted(starts, np.flatnonzero(data == 0x0A)), return_counts=True
    )
    block_bounds = np.union1d(line_starts[newline_counts >= breaks], text_bounds)
    return _to_struct_array(
        n_words=np.diff(text_bounds),
        mentions=_find_mentions(words, text_bounds, catalogue.phrases, to_char_spans),
        blocks=_extract_blocks(
            words, text_bounds, block_bounds, template_tokens, to_char_spans
        ),
    )


def _find_mentions(
    words: np.ndarray,
    text_bounds: np.ndarray,
    phrases: list[tuple[str, tuple[int, ...]]],
    spans: _Spans,
) -> pa.Array:
    starts = np.empty(0, np.int64)
    ends = np.empty(0, np.int64)
    labels = []
    for label, phrase in phrases:
        hits = np.flatnonzero(words == phrase[0])
        hits = hits[
            hits + len(phrase)
            <= text_bounds[np.searchsorted(text_bounds, hits, "right")]
        ]
        hits = hits[
            (words[hits[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
        ]
        starts = np.append(starts, hits)
        ends = np.append(ends, hits + len(phrase))
        labels = labels + [label] * len(hits)
    order = np.argsort(starts, kind="stable")
    bounds, text_starts = _group_positions_by_text(starts[order], text_bounds)
    fields = {
        "word": starts[order] - text_starts,
        "label": pa.array(labels, pa.string()).take(order),
    }
    return pa.ListArray.from_arrays(
        bounds, _to_struct_array(**fields, **spans(starts[order], ends[order]))
    )


def _extract_blocks(
    words: np.ndarray,
    text_bounds: np.ndarray,
    block_bounds: np.ndarray,
    template_tokens: np.ndarray,
    spans: _Spans,
) -> pa.Array:
    """Return each text's blocks that contain any of ``template_tokens``, which must be sorted."""
    positions = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
    tokens = words[positions] << 32 | words[positions + 1]
    block_ids = np.searchsorted(block_bounds, positions, "right") - 1
    is_match = np.isin(tokens, template_tokens) & (
        positions + 1 < block_bounds[block_ids + 1]
    )
    entries = np.unique(
        block_ids[is_match] << 32 | np.searchsorted(template_tokens, tokens[is_match])
    )
    run_starts, sizes = find_runs(entries >> 32)
    first_word = block_bounds[entries[run_starts] >> 32]
    end_word = block_bounds[(entries[run_starts] >> 32) + 1]
    bounds, text_starts = _group_positions_by_text(first_word, text_bounds)
    token_sets = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), template_tokens[entries & 0xFFFF_FFFF]
    )
    fields = {
        "first_word": first_word - text_starts,
        "end_word": end_word - text_starts,
        "tokens": token_sets,
    }
    return pa.ListArray.from_arrays(
        bounds, _to_struct_array(**fields, **spans(first_word, end_word))
    )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _group_positions_by_text(
    positions: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets into the sorted word ``positions``, and the first word index of each position's text."""
    bounds = np.searchsorted(positions, text_bounds)
    return bounds, np.repeat(text_bounds[:-1], np.diff(bounds))
