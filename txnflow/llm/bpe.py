"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library operates on characters, so each byte is mapped to a unique printable character (Radford et al.,
2019). Decoding reverses that mapping. A token may end in the middle of a multi-byte character, so tokens are
concatenated as bytes before being decoded as UTF-8.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from txnflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_texts_by_size,
)
from txnflow.llm.documents import unique_column_name

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Bytes of text to encode at a time. The resulting tokens and offsets use five times as much memory.
SLICE_BYTES = 4 << 20
ID_AND_OFFSET_COLUMNS = ("token_ids", "token_starts", "token_ends")

# Printable bytes map to themselves. The rest map, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_BYTE_TO_CHAR = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}
# Leading bytes of UTF-8 characters that may be whitespace.
MAY_START_WHITESPACE = np.isin(np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 256
_OUTPUT_TYPES = dict.fromkeys(ID_AND_OFFSET_COLUMNS, "array<int>") | {
    "packed_ids": "binary",
    "decoded_bytes": "binary",
}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer and its id-to-bytes lookup table. Their size is bounded by the vocabulary file."""

    tokenizer: Broadcast
    token_bytes: Broadcast


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load and broadcast a byte-level vocabulary from a ``.tiktoken`` ranks file or a tokenizer ``.json`` file.

    Defaults to ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory. Texts are pre-tokenized with the
    library's byte-level pattern. Special tokens are never emitted: their literals are encoded as ordinary text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Vocabulary(*map(spark.sparkContext.broadcast, read_tokenizer(path)))


def read_tokenizer(path: str) -> tuple[Tokenizer, pa.Array]:
    """Return the tokenizer at ``path`` and its id-to-bytes lookup table, with an extra entry for unknown ids."""
    tokenizer = Tokenizer(
        Tokenizer.from_file(path).model
        if path.endswith(".json")
        else _build_model_from_ranks(path)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokens = {
        token_id: token.translate(_CHAR_TO_BYTE)
        for token, token_id in tokenizer.get_vocab().items()
    }
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    token_bytes = [
        tokens[i].encode("latin-1") if i in tokens else replacement
        for i in range(max(tokens) + 2)
    ]
    return tokenizer, pa.array(token_bytes)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ID_AND_OFFSET_COLUMNS,
) -> DataFrame:
    """Encode ``text`` and add the columns requested in ``outputs`` in a single pass:

    * ``token_ids``, or ``packed_ids``: the same ids as little-endian 32-bit integers, as used in training files.
    * ``token_starts`` and ``token_ends``: character offsets. Tokens that split a character each span all of it.
    * ``decoded_bytes``: the decoded ids, for round-trip validation.

    Null and empty texts produce no tokens, long texts are not truncated, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer = vocabulary.tokenizer
    token_bytes = vocabulary.token_bytes
    output_cols = list(outputs)

    @F.arrow_udf(", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in output_cols))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slice_texts_by_size(texts, SLICE_BYTES):
                columns = _encode(
                    texts[text_slice], tokenizer.value, token_bytes.value, output_cols
                )
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in output_cols], output_cols
                )
        pa.default_memory_pool().release_unused()

    tokens_col = unique_column_name(docs, "tokens")
    encoded_df = docs.withColumn(tokens_col, encode_udf(F.make_valid_utf8("text")))
    return encoded_df.withColumns(
        {name: F.col(tokens_col)[name] for name in output_cols}
    ).drop(tokens_col)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding the raw ``decoded_bytes`` and the UTF-8 ``decoded_text``.

    Characters split across tokens are reassembled. Incomplete characters become U+FFFD in the text, as do
    null and unknown ids. A null list is treated as empty.
    """
    token_bytes = vocabulary.token_bytes
    decode_udf = F.arrow_udf(
        lambda id_lists: _decode(id_lists, token_bytes.value), "binary"
    )
    decoded_df = df.withColumn("decoded_bytes", decode_udf("token_ids"))
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _build_model_from_ranks(path: str) -> models.BPE:
    """Build a BPE model from a ranks file. Any two tokens that concatenate to a third merge, lowest rank first."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(_BYTE_TO_CHAR): int(rank)
        for token, rank in entries
    }
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    return models.BPE(
        ranks,
        [pair for pair in splits if pair[0] in ranks and pair[1] in ranks],
        ignore_merges=True,
    )


def _encode(
    texts: pa.Array, tokenizer: Tokenizer, token_bytes: pa.Array, outputs: list[str]
) -> dict[str, pa.Array]:
    """Encode ``texts``, tokenizing each distinct word only once.

    This is safe because the pre-tokenizer always splits before a space that precedes a non-whitespace character.
    """
    (data, offsets), token_sizes = flatten_bytes(texts), np.diff(
        flatten_bytes(token_bytes)[1]
    ).astype(np.int32)
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_word_start[spaces[~MAY_START_WHITESPACE[data[spaces + 1]]]] = is_word_start[
        offsets
    ] = True
    words = binary_array(data, np.flatnonzero(is_word_start)).dictionary_encode()
    ids = (
        encode_words(words.dictionary, tokenizer, token_sizes)
        .take(words.indices)
        .flatten()
        .to_numpy()
    )

    token_offsets = lengths_to_offsets(token_sizes[ids])
    bounds = np.searchsorted(token_offsets, offsets)
    columns = {"token_ids": pa.ListArray.from_arrays(bounds, ids)}
    columns["packed_ids"] = binary_array(ids.astype("<i4", copy=False), 4 * bounds)
    if "decoded_bytes" in outputs:
        columns["decoded_bytes"] = _decode(columns["token_ids"], token_bytes)
    if "token_starts" in outputs or "token_ends" in outputs:
        char_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=char_counts[1:])
        doc_starts = np.repeat(char_counts[offsets[:-1]], np.diff(bounds))
        columns["token_starts"] = pa.ListArray.from_arrays(
            bounds, char_counts[1:][token_offsets[:-1]] - 1 - doc_starts
        )
        columns["token_ends"] = pa.ListArray.from_arrays(
            bounds, char_counts[token_offsets[1:]] - doc_starts
        )
    return columns


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = flatten_bytes(
        token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )


def encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_sizes: np.ndarray
) -> pa.Array:
    """Return the token ids for each word. ``token_sizes`` holds the byte length of each token, indexed by id."""
    strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    chunks = (
        strings[start : start + _WORDS_PER_CALL]
        for start in range(0, len(strings), _WORDS_PER_CALL)
    )
    encodings = (
        tokenizer.encode_batch_fast(
            [chunk], is_pretokenized=True, add_special_tokens=False
        )
        for chunk in chunks
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encodings), np.int32
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_sizes[ids]), flatten_bytes(words)[1]),
        ids,
    )
