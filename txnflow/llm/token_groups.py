"""Split two tokenizations of the same texts into aligned token groups, within a single task.

Neither tokenizer merges a word with the following space, so groups never cross a word boundary. Each distinct
word is therefore encoded and aligned once, and the results for a text are assembled from its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from txnflow.llm.bpe import MAY_START_WHITESPACE, encode_words

# (tokenizer A, A's token bytes by id, tokenizer B, B's token bytes by id)
Tokenizers = tuple[Tokenizer, pa.Array, SentencePieceProcessor, pa.Array]

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1


@dataclass(frozen=True)
class LinkCounts:
    """Link counts (``times``) per ``owner`` (a group or text index) and token ``pair`` (A id << ID_BITS | B id)."""

    owner: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align_texts(
    texts: pa.Array, tokenizers: Tokenizers
) -> tuple[dict[str, pa.Array], LinkCounts]:
    """Align the two tokenizations of each text.

    Returns the per-text columns ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, along with the link
    counts sorted by pair and then by text.
    """
    words, text_bounds = _split_words(texts)
    (a_ids, a_offsets), (b_ids, b_offsets), word_offsets = _encode_words(
        words.dictionary, tokenizers
    )
    a_bounds = np.flatnonzero(np.isin(a_offsets, b_offsets, kind="table"))
    b_bounds = np.flatnonzero(np.isin(b_offsets, a_offsets, kind="table"))
    word_bounds = np.searchsorted(a_offsets[a_bounds], word_offsets)

    word_ids, n_words = words.indices.to_numpy(), np.diff(text_bounds)
    is_lossless = (
        _sum_by_segment(np.diff(word_offsets)[word_ids] == 0, text_bounds) == 0
    )
    word_ids, text_bounds = word_ids[
        np.repeat(is_lossless, n_words)
    ], lengths_to_offsets(n_words * is_lossless)

    n_a, n_b = np.diff(a_bounds), np.diff(b_bounds)
    group_counts = {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.ones_like(n_a),
        "n_links": n_a * n_b,
    }
    columns = {
        name: pa.array(
            _sum_by_segment(_sum_by_segment(counts, word_bounds)[word_ids], text_bounds)
        )
        for name, counts in group_counts.items()
    }
    id_strings = (
        _join_by_segment(pa.array(ids).cast(pa.string()), bounds, ",")
        for ids, bounds in ((a_ids, a_bounds), (b_ids, b_bounds))
    )
    groups_by_word = _join_by_segment(
        pc.binary_join_element_wise(*id_strings, "|"), word_bounds, ";"
    )
    columns["groups"] = _join_by_segment(
        groups_by_word.take(word_ids), text_bounds, ";"
    )
    return columns, _count_text_links(
        _count_group_links(a_ids, n_a, b_ids, n_b),
        word_bounds,
        word_ids,
        np.diff(text_bounds),
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, each with its leading space, and each text's offsets into them."""
    prefix_spaces = pa.array(["", " "]).take(np.sign(np.diff(flatten_bytes(texts)[1])))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(prefix_spaces, texts, ""))
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[(data[spaces - 1] != 0x20) & ~MAY_START_WHITESPACE[data[spaces + 1]]]
    ] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


def _encode_words(words: pa.Array, tokenizers: Tokenizers) -> tuple:
    """Return (token ids, token byte offsets) for each tokenizer, followed by the byte offsets of ``words``.

    A word that does not round-trip exactly through both tokenizers gets no token ids and zero length.
    """
    a_tokenizer, a_bytes, b_tokenizer, b_bytes = tokenizers
    a_lists = encode_words(words, a_tokenizer, np.diff(flatten_bytes(a_bytes)[1]))
    unprefixed = (
        pc.utf8_slice_codeunits(words.cast(pa.string()), 1)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    b_lists = pa.array(
        b_tokenizer.encode(unprefixed, num_threads=1) if unprefixed else [],
        pa.list_(pa.int32()),
    )
    encodings, is_lossless = ((a_lists, a_bytes), (b_lists, b_bytes)), np.ones(
        len(words), bool
    )
    for id_lists, token_bytes in encodings:
        decoded = _join_by_segment(
            token_bytes.take(id_lists.values), id_lists.offsets, b""
        )
        is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
    valid = (
        (
            id_lists.filter(is_lossless).flatten().to_numpy(),
            np.diff(flatten_bytes(vocab)[1]),
        )
        for id_lists, vocab in encodings
    )
    return *(
        (ids, lengths_to_offsets(sizes[ids])) for ids, sizes in valid
    ), lengths_to_offsets(np.diff(flatten_bytes(words)[1]) * is_lossless)


def _count_group_links(
    a_ids: np.ndarray, n_a: np.ndarray, b_ids: np.ndarray, n_b: np.ndarray
) -> LinkCounts:
    """Count token pairs per group. Ids are aggregated before pairing to keep long misaligned runs cheap."""
    (a_group, a_id, a_freq), (b_group, b_id, b_freq) = _count_values_by_segment(
        a_ids, n_a
    ), _count_values_by_segment(b_ids, n_b)
    b_starts, b_counts = find_runs(b_group)
    a_idx = np.repeat(np.arange(len(a_id)), b_counts[a_group])
    b_idx = ranges(b_starts[a_group], b_counts[a_group])
    return LinkCounts(
        a_group[a_idx],
        a_id[a_idx] << ID_BITS | b_id[b_idx],
        a_freq[a_idx] * b_freq[b_idx],
    )


def _count_text_links(
    group_links: LinkCounts,
    word_bounds: np.ndarray,
    word_ids: np.ndarray,
    n_words: np.ndarray,
) -> LinkCounts:
    text_idx, word_id, word_freq = _count_values_by_segment(word_ids, n_words)
    bounds = np.searchsorted(group_links.owner, word_bounds)
    counts = np.diff(bounds)[word_id]
    link_idx = ranges(bounds[word_id], counts)
    keys = group_links.pair[link_idx] * len(n_words) + np.repeat(text_idx, counts)
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    totals = _sum_by_segment(
        (group_links.times[link_idx] * np.repeat(word_freq, counts))[order],
        np.append(starts, len(order)),
    )
    pair, owner = np.divmod(keys[order[starts]], len(n_words))
    return LinkCounts(owner, pair, totals)


def _count_values_by_segment(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (segment index, distinct value, count) arrays for consecutive segments of ``values``."""
    keys, counts = np.unique(
        np.repeat(np.arange(len(lengths)) << 32, lengths) | values, return_counts=True
    )
    return keys >> 32, keys & 0xFFFF_FFFF, counts


def _sum_by_segment(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[bounds])


def _join_by_segment(
    items: pa.Array, bounds: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, items), separator)
