"""Two-stage language identification: predict the family, then the language within it.

Families differ in almost every n-gram, so each gets a one-vs-rest linear support vector machine (SVM). Closely
related languages differ in few n-grams, so they are separated by voting among one-vs-one SVMs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.documents import unique_column_name
from txnflow.operators.skew import top_n_per_key, join_lookup
from txnflow.sources.literals import create_literal_df

UNDETERMINED = "und"
# Families of related languages, by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
EXAMPLES_PER_LANGUAGE = 1000
MAX_EXAMPLES = 20_000
MIN_SCORE = 0.5

FEATURE_BITS = 15
SVM_PENALTY = 8.0
EPOCHS = 10
# Steepness of the sigmoid that maps an SVM decision value to a score. A value of 1 (the margin) scores 0.98.
SCORE_SCALE = 4.0

_LETTER_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFF_FFFF], [0xFFFF_FFFF]], np.uint32)
_GOLDEN_RATIO = np.uint32(0x9E37_79B1)
_SCAN_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Linear SVMs over hashed byte n-grams.

    Attributes:
        families: The trained languages, grouped by family.
        weights: One column per SVM: first one per family, then one per language pair within each family.
    """

    families: list[list[str]]
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = EXAMPLES_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded sample, fitting each SVM in its own task.

    The sample contains the distinct, untruncated texts with the lowest hashes: up to ``per_language`` for each
    language and ``max_examples`` in total. Rows with a null label or no letters are ignored.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64("text"))
    hashes_df = valid_df.select("lang", "draw").distinct()
    # Hashes are uniform, so estimate each rank from the hash and sort only the few rows that could be sampled.
    estimated_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    counts_df = join_lookup(hashes_df, hashes_df.groupBy("lang").count(), ["lang"])
    sample_keys = top_n_per_key(
        counts_df.filter(estimated_rank <= 2 * per_language + 50),
        ["lang"],
        ["draw"],
        per_language,
    )
    sample_keys = (
        sample_keys.orderBy("position", "draw", "lang")
        .limit(max_examples)
        .select("lang", "draw")
        .collect()
    )

    family_by_lang = {
        lang: members for members in families.values() for lang in members
    }
    languages = sorted({lang for lang, _ in sample_keys})
    unique_families = {
        tuple(other for other in languages if other in family_by_lang.get(lang, [lang]))
        for lang in languages
    }
    sorted_families = sorted(map(list, unique_families))
    svm_labels = [
        {lang: 1 if lang in family else -1 for lang in languages}
        for family in sorted_families
    ]
    svm_labels += [
        {positive: 1, negative: -1}
        for family in sorted_families
        for positive, negative in combinations(family, 2)
    ]
    label_rows = [
        (svm_id, lang, label)
        for svm_id, labels in enumerate(svm_labels)
        for lang, label in labels.items()
    ]

    spark = labelled_df.sparkSession
    sample_df = valid_df.join(
        F.broadcast(create_literal_df(spark, sample_keys, "lang string, draw long")),
        ["lang", "draw"],
    ).distinct()
    train_df = sample_df.withColumn(
        "features",
        F.arrow_udf(_extract_feature_batch, "slots binary, values binary")("text"),
    )
    train_df = train_df.join(
        F.broadcast(
            create_literal_df(spark, label_rows, "machine int, lang string, side int")
        ),
        "lang",
    )
    train_df = train_df.select("machine", "side", "draw", "features.*")
    weights = np.zeros((1 << FEATURE_BITS, len(svm_labels)), np.float32)
    for svm_id, weight_bytes in (
        train_df.groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights binary")
        .collect()
    ):
        weights[:, svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(sorted_families, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full, untruncated ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Tied votes are broken by the highest minimum pairwise margin, then alphabetically.
    """
    prediction_col = unique_column_name(docs, "language")
    scored_df = docs.withColumn(prediction_col, _predict_language(docs, model))
    return scored_df.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents in one of ``languages`` (default: all trained languages) that score at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.families:
        return docs.filter(_has_letter())
    allowed_langs = (
        [lang for family in model.families for lang in family]
        if languages is None
        else languages
    )
    prediction_col = unique_column_name(docs, "language")
    is_accepted = F.col(prediction_col)["lang_pred"].isin(*allowed_langs) & (
        F.col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _predict_language(docs, model))
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    families = model.families
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict(text: str) -> tuple[str, float]:
        if not families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = _extract_features(text)
        return _select_language(
            SCORE_SCALE * (values @ weights.value.take(indices, axis=0)).astype(float),
            families,
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(list(map(predict, _decode_texts(texts))), result_type)

    return predict_udf("text")


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: hashed 1- to 4-byte n-gram indices and square roots of their relative frequency."""
    letters = b" %b    " % b" ".join(
        text.lower().encode().translate(_LETTER_BYTES).split()
    )
    ngrams = np.ndarray(len(letters) - 4, "<u4", letters, strides=1)
    hashes = (
        (ngrams[i : i + _SCAN_BYTES] & _NGRAM_MASKS) * _GOLDEN_RATIO
        for i in range(0, len(ngrams), _SCAN_BYTES)
    )
    chunk_counts = (
        np.bincount(chunk.ravel() >> 32 - FEATURE_BITS, minlength=1 << FEATURE_BITS)
        for chunk in hashes
    )
    counts = reduce(np.add, chunk_counts)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(
        counts[indices] / (len(_NGRAM_MASKS) * len(ngrams)), dtype=np.float32
    )


def _extract_feature_batch(texts: pa.Array) -> pa.Array:
    rows = [
        (indices.astype(np.int32).tobytes(), values.tobytes())
        for indices, values in map(_extract_features, _decode_texts(texts))
    ]
    return pa.array(rows, pa.struct([("slots", pa.binary()), ("values", pa.binary())]))


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("side", "ascending")])
    indices = [np.frombuffer(row.as_buffer(), np.int32) for row in examples["slots"]]
    values = [np.frombuffer(row.as_buffer(), np.float32) for row in examples["values"]]
    labels = examples["side"].to_pylist()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    diagonal = 1 / (2 * SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(labels)).tolist():
            active_weights = weights.take(indices[row])
            gradient = (
                labels[row] * float(active_weights @ values[row])
                - 1
                + diagonal * duals[row]
            )
            if step := max(-gradient / (1 + diagonal), -duals[row]):
                duals[row] += step
                weights[indices[row]] = (
                    active_weights + step * labels[row] * values[row]
                )
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _select_language(
    outputs: np.ndarray, families: list[list[str]]
) -> tuple[str, float]:
    """Return the top-voted language in the highest-scoring family, and its score.

    The score is the family's softmax probability times the sigmoid of the language's minimum pairwise margin.
    """
    best_family = int(outputs[: len(families)].argmax())
    family_prob = (
        1 / np.exp((outputs[: len(families)] - outputs[best_family]) / 2).sum()
    )
    offset = len(families) + sum(
        len(family) * (len(family) - 1) // 2 for family in families[:best_family]
    )
    margins = {lang: [np.inf] for lang in families[best_family]}
    for margin, (positive, negative) in zip(
        outputs[offset:].tolist(), combinations(families[best_family], 2), strict=False
    ):
        margins[positive].append(margin)
        margins[negative].append(-margin)
    best_lang = max(
        margins,
        key=lambda lang: (
            sum(margin > 0 for margin in margins[lang]),
            min(margins[lang]),
        ),
    )
    return best_lang, float(
        family_prob * (1 + np.tanh(min(margins[best_lang]) / 2)) / 2
    )
