"""Test that each pipeline stage removes exactly the records injected for that stage."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.building import build_arrow_table, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_random_words
from txnflow.llm.documents import read_table
from txnflow.llm.steps import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(data_dir, document_rows, benchmark_rows):
    pq.write_table(
        build_arrow_table(DOCUMENTS_SCHEMA, document_rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        build_arrow_table("item_id long, text string", benchmark_rows),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_injected_records_are_removed_at_expected_stage(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        " ".join(generate_random_words(rng, 80, "abcdefg" if doc_id % 2 else "mnopqré"))
        for doc_id in range(40)
    ]
    benchmark_text, unique_text, long_text = (
        " ".join(generate_random_words(rng, size, "abcdefg"))
        for size in (12, 60, 150_000)
    )
    rows = [
        (doc_id, text, "en" if doc_id % 2 else "fr", "web", len(text))
        for doc_id, text in enumerate(texts)
    ]
    injected_docs = {
        50: None,
        51: "",
        52: "12345 !!!",
        53: texts[1],
        54: f"{texts[3].upper()}\n{unique_text}",
        55: texts[5][:200] + texts[5][200:].replace(" ", "\n", 1),
        56: f"{unique_text[::-1]} {benchmark_text}",
        57: long_text,
        None: texts[7],
    }
    rows += [
        rows[9],
        *((doc_id, text, None, None, None) for doc_id, text in injected_docs.items()),
    ]
    data_dir = write_tables(tmp_path, rows, [(1, benchmark_text)])
    docs_df = corpora.with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "removed_lines"
    )
    removed_ids_by_stage = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = stored(stage(spark, docs_df, data_dir))
        removed_ids_by_stage[stage_name] = [
            doc_id
            for doc_id, in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
            )
        ]
        assert stage_name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    assert list(removed_ids_by_stage.values()) == [[50, 51, 52], [53], [55], [56], []]
    assert collect_sorted_rows(
        docs_df.filter("doc_id = 54"), "n_chars", "score", "removed_lines"
    ) == [(len(unique_text), "mine", "mine")]
    assert docs_df.filter("lossless AND n_tokens > 0").count() == len(rows) - 6
    corpora.assert_conflicting_columns_preserved(docs_df)


def test_line_dedup_stage_removes_near_duplicate_lines(spark, tmp_path):
    # All texts in this test are synthetic.
    rng = random.Random(6)
    base_lines = [generate_random_words(rng, size) for size in (10, 15, 20, 30, 40, 50)]
    unique_line = " ".join(generate_random_words(rng, 200))

    def replace_words_at(*positions):
        return "\n".join(
            " ".join(
                "changed" if pos in positions else word for pos, word in enumerate(base)
            )
            for base in base_lines
        )

    texts = [
        replace_words_at(),
        f"{replace_words_at(4)}\n{unique_line}",
        replace_words_at(2, 7),
    ]
    data_dir = write_tables(
        tmp_path,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
        [],
    )
    result_df = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (0, texts[0], len(texts[0])),
        (1, unique_line, len(unique_line)),
    ]


def test_downstream_stages_handle_minimal_schema_null_texts_and_exact_thresholds(
    spark, tmp_path
):
    # All texts are synthetic. Similarity is exactly 80% for documents 3 and 4 (by words) and 5 and 6 (by shingles).
    words = [f"w{index}" for index in range(14)]
    texts = [
        None,
        "",
        "",
        "a b c d e",
        "a b c d x",
        "\n".join(words),
        " ".join(words[:12]),
    ]
    docs_df, data_dir = corpora.documents(spark, enumerate(texts)), write_tables(
        tmp_path, [], [(1, "a b c d e")]
    )
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert docs_df.columns == ["doc_id", "text"]
        docs_df = stored(stage(spark, docs_df, data_dir))
        retained_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert retained_ids_by_stage == [
        [0, 1, 2, 3, 5, 6],
        [0, 1, 2, 3, 5],
        [0, 1, 2, 5],
        [0, 1, 2, 5],
    ]
    assert (
        collect_sorted_rows(docs_df.filter("doc_id < 3"), "token_ids", "lossless")
        == [([], True)] * 3
    )


def test_empty_tables(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(tmp_path, [], [])),
            "doc_id",
            "token_ids",
        )
        == []
    )
