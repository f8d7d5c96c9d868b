"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

# Names that operators use for their internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_found",
    "_FOUND_",
    "_tokens",
    "_language",
    "_point",
    "_axis0",
    "digest",
    "count",
    "node",
    "seq",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns, plus ``output_columns`` for the operator to overwrite."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert {
        tuple(row)
        for row in result.select(
            *(f"`{name}`" for name in CONFLICTING_COLUMNS)
        ).collect()
    } == {("mine",) * len(CONFLICTING_COLUMNS)}


def generate_random_words(
    rng: random.Random, words: int, alphabet: str = "abcdefghijé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted((labels[src], labels[dst]))
            labels = [low if label == high else label for label in labels]
    return labels


def runs_python(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InArrow", "InPandas"))
