"""Test line deduplication against a brute-force all-pairs reference. Texts are synthetic, except for the sample table."""

import random
from itertools import combinations, product
from unittest.mock import patch

import pytest
import regex
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, generate_random_words
from txnflow.llm import line_grams, line_sketches, lines, linking, queries, steps


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(rows):
    """Return the (doc_id, line_no) positions to remove and the number of edges between distinct lines."""
    word_pattern = regex.compile(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*")
    indexed_lines = (
        ((doc_id, line_no), line)
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
    )
    words_by_position = {
        position: line_words
        for position, line in indexed_lines
        if (line_words := tuple(word_pattern.findall(line.lower())))
    }
    unique_lines = list(dict.fromkeys(words_by_position.values()))
    word_sets = list(map(set, unique_lines))
    edges = []
    for a, b in combinations(range(len(unique_lines)), 2):
        max_edits = max(len(unique_lines[a]), len(unique_lines[b])) // 5
        if (
            abs(len(unique_lines[a]) - len(unique_lines[b])) <= max_edits
            and len(word_sets[a] - word_sets[b]) <= max_edits
        ):
            edges += [(a, b)] * (
                edit_distance(unique_lines[a], unique_lines[b]) <= max_edits
            )
    component_by_line = dict(
        zip(
            unique_lines,
            corpora.reference_components(len(unique_lines), edges),
            strict=True,
        )
    )
    first_positions = {}
    return [
        position
        for position, words in words_by_position.items()
        if first_positions.setdefault(component_by_line[words], position) != position
    ], len(edges)


@pytest.mark.parametrize(
    "routing", [{}, {"SAMPLE_EVERY": 2, "COMMON_IN_SAMPLE": 4, "RANGE_GRAMS": 64}]
)
def test_removed_lines_match_brute_force(spark, monkeypatch, routing):
    for name, value in routing.items():
        monkeypatch.setattr(line_grams, name, value)
    rng = random.Random(8)
    base_lines = [
        generate_random_words(rng, length) for length in (3, 12, 30, 60, 60, 90)
    ]
    line_pool = [
        apply_random_edits(rng, base, rng.randint(0, 2))
        for base in base_lines
        for _ in range(25)
    ]
    line_pool += [
        rng.sample(base_lines[3], 60),
        *(generate_random_words(rng, 20) for _ in range(50)),
    ]
    texts = [[" ".join(rng.choice(line_pool)) for _ in range(4)] for _ in range(60)]
    docs_df = documents(spark, enumerate(map("\n".join, texts)))

    expected, edge_count = reference_line_dedup(enumerate(map("\n".join, texts)))
    assert edge_count > 100

    with patch.object(
        steps, "materialized", wraps=steps.materialized
    ) as materialized_spy:
        cleaned_df = lines.remove_repeated_lines(docs_df)
    assert (
        collect_sorted_rows(cleaned_df.select("doc_id", F.explode("removed_lines")))
        == expected
    )
    retained_lines = [
        [line for line_no, line in enumerate(text) if (doc_id, line_no) not in expected]
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(map("\n".join, retained_lines))
    )
    assert not any(
        map(
            corpora.runs_python,
            [cleaned_df, *(call.args[0] for call in materialized_spy.call_args_list)],
        )
    )


@pytest.mark.parametrize("percent", [80, 50])
def test_removes_lines_at_threshold_and_keeps_lines_with_one_extra_edit(spark, percent):
    rng = random.Random(percent)
    texts = []
    expected = []
    for size, edit_type, extra_edits in product(
        [*range(2, 32), 50, 99, 140, 700, 2500], ["replace", "remove", "mix"], [0, 1]
    ):
        base = [f"w{len(texts)}x{pos}" for pos in range(size)]
        edited = list(base)
        edit_count = size * (100 - percent) // 100 + extra_edits
        # Space the edits evenly to change as many n-grams as possible.
        for edit_index in reversed(range(edit_count)):
            pos = (2 * edit_index + 1) * size // (2 * edit_count)
            is_deletion = (
                edit_type == "remove" or edit_type == "mix" and rng.random() < 0.5
            )
            edited[pos : pos + 1] = [] if is_deletion else [base[pos] * 3]
        expected.append((len(texts), [] if extra_edits else [1]))
        texts.append("\n".join(map(" ".join, rng.sample([base, edited], 2))))
    cleaned_df = lines.remove_repeated_lines(
        documents(spark, enumerate(texts)), percent
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "removed_lines") == expected


def test_query_on_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    removed_positions = set(reference_line_dedup(docs)[0])
    expected = []
    for doc_id, text in docs:
        retained_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                text.count("\n") + 1,
                text.count("\n") + 1 - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    assert collect_sorted_rows(queries.deduplicated_lines(spark, data_dir)) == expected


def test_simhash_is_bitwise_majority_of_token_hashes(spark):
    rng = random.Random(2)
    base = generate_random_words(rng, 300)
    docs_df = documents(
        spark,
        enumerate(" ".join(apply_random_edits(rng, base, 9 * i)) for i in range(6)),
    )
    words_df = docs_df.selectExpr("doc_id AS node", "split(text, ' ') AS words")
    occurrence_expr = (
        "bigint(row_number() OVER (PARTITION BY node, word ORDER BY node))"
    )
    tokens_df = words_df.selectExpr("node", "explode(words) AS word").selectExpr(
        "node", f"xxhash64(word, {occurrence_expr}) AS token"
    )
    majority_bit_exprs = (
        f"shiftleft(bigint(avg(getbit(token, {bit})) > 0.5), {bit})"
        for bit in range(64)
    )
    expected_df = tokens_df.groupBy("node").agg(F.expr(" | ".join(majority_bit_exprs)))
    assert collect_sorted_rows(
        line_sketches.compute_sketches(words_df), "node", "simhash"
    ) == collect_sorted_rows(expected_df)


def test_ngram_pass_finds_edges_missed_by_simhash_blocking(spark):
    rng = random.Random(9)
    base_lines = [generate_random_words(rng, 200) for _ in range(40)]
    texts = [
        f"{' '.join(base)}\n{' '.join(base[1 if n < 20 else 40 :])}"
        for n, base in enumerate(base_lines)
    ]
    original_merged, edge_counts = linking._merged, []

    def merge_and_count_edges(labelled_df, edges_df, num_tasks):
        edge_counts.append(edges_df.count())
        return original_merged(labelled_df, edges_df, num_tasks)

    with patch.object(linking, "_merged", merge_and_count_edges):
        cleaned_df = lines.remove_repeated_lines(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(cleaned_df, "removed_lines") == [([1],)] * 40
    assert 10 <= edge_counts[0] < 30 and sum(edge_counts) == 40


def test_shared_passage_yields_one_bucket_and_unique_lines_yield_none(spark):
    unique_words_expr = "sequence(int(id + 1) * 1000, int(id + 1) * 1000 + 19)"
    words_expr = f"concat({unique_words_expr}, if(id % 2 = 0, sequence(1, 60), array()), reverse({unique_words_expr}))"
    lines_df = (
        spark.range(200)
        .selectExpr("id AS node", f"{words_expr} AS words")
        .withColumn("n_words", F.size("words"))
    )
    assert collect_sorted_rows(
        line_grams.with_ngram_buckets(lines_df, 80), "node", "buckets"
    ) == [(n, [0]) for n in range(0, 200, 2)]


def test_ngram_bucketing_uses_at_most_one_hash_shuffle_per_step(spark):
    lines_df = spark.range(20).selectExpr(
        "id AS node", "sequence(int(id), int(id) + 29) AS words", "30 AS n_words"
    )
    with patch.object(
        steps, "materialized", wraps=steps.materialized
    ) as materialized_spy:
        assert line_grams.with_ngram_buckets(lines_df, 80).count() == 20
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in materialized_spy.call_args_list
    ]
    assert max(plan.count("Exchange hashpartitioning") for plan in plans) == 1


def test_handles_edge_cases(spark):
    long_line = " ".join(
        generate_random_words(random.Random(1), 60_000, "abcdefghijklmnopqrstuvwxyz")
    )
    rows = [
        (1, "Sign up, NOW!\n\n---\nsign up now\r\nfirst"),
        (1, "Sign up, NOW!\n\n---\nsign up now\r\nfirst"),
        (2, "---\nsign  up now\n"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, f"{long_line} again"),
        (None, "first"),
    ]
    cleaned_df = lines.remove_repeated_lines(
        corpora.with_conflicting_columns(documents(spark, rows), "removed_lines")
    )
    expected_first_doc = (1, "Sign up, NOW!\n\n---\nfirst", [3])
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed_lines") == [
        *[
            (None, "first", []),
            expected_first_doc,
            expected_first_doc,
            (2, "---\n", [1]),
        ],
        *[(3, None, []), (4, "", []), (5, long_line, []), (6, "", [0])],
    ]
    corpora.assert_conflicting_columns_preserved(cleaned_df)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            lines.remove_repeated_lines(documents(spark, [])), "text", "removed_lines"
        )
        == []
    )
