"""Test language identification accuracy on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_random_words
from txnflow.llm import language
from txnflow.llm.queries import predicted_languages, read_table

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages. Alphabets within a family differ by one letter, and "xx" belongs to no known family.
ALPHABETS = {
    "da": "abcdeø",
    "no": "abcdeå",
    "sv": "abcdeä",
    "es": "mnopqñ",
    "pt": "mnopqã",
    "xx": "жзийкл",
}


def made_up(seed, docs_per_language):
    rng = random.Random(seed)
    return [
        (lang, " ".join(generate_random_words(rng, 30, alphabet)))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "abc"), ("da", None), ("zz", "123")]
    return language.train_language_model(
        create_df(spark, LABELLED_SCHEMA, made_up(1, 40) * 2 + invalid_rows),
        per_language=30,
    )


def test_per_family_classifiers_distinguish_related_languages(spark, model):
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["xx"]]
    assert model.weights.shape[1] == 3 + 3 + 1
    predictions_df = language.identify_language(
        create_df(spark, LABELLED_SCHEMA, made_up(2, 50)), model
    )
    assert (
        predictions_df.filter(
            "lang_pred != lang OR score NOT BETWEEN 0.5 AND 1"
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    held_out_df = (
        predicted_languages(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] > 0.97


def test_ties_resolve_to_first_language():
    assert language._select_language(np.zeros(4), [["da", "no", "sv"]]) == ("da", 0.5)


def test_handles_edge_cases(spark, model):
    mixed_language_text = "abø deø " * 50_000 + "mnã pqã " * 250_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € ½ ²"),
        (4, mixed_language_text),
        (None, "жзи йкл ЖЗ"),
        (None, "жзи йкл ЖЗ"),
    ]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows), "score", "lang")
    predictions_df = language.identify_language(docs_df, model)
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", F.col("score") > 0)
    ) == [
        *[(None, "xx", True), (None, "xx", True)],
        *[(1, "und", False), (2, "und", False), (3, "und", False), (4, "pt", True)],
    ]
    corpora.assert_conflicting_columns_preserved(predictions_df)
    assert collect_sorted_rows(
        language.filter_by_language(docs_df, model, 0, ["pt"]), "doc_id", "score"
    ) == [(4, "mine")]


def test_empty_tables(spark, model):
    assert (
        collect_sorted_rows(
            language.identify_language(documents(spark, []), model), "lang_pred"
        )
        == []
    )
    empty_model = language.train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    docs_df = documents(spark, [(1, "a"), (2, "7")])
    assert (
        collect_sorted_rows(
            language.identify_language(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        language.filter_by_language(docs_df, empty_model), "doc_id"
    ) == [(1,)]
