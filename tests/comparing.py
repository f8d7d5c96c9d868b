"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

import importlib
import json
import math
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

GENERATED_JSON_COLUMNS = {
    "ingest_payments": ["payload"],
    "ingest_transfers": ["payload"],
    "ingest_outbox_entries": ["payload"],
    "threshold_alert_stream": ["record_value"],
}


def load_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL from the query's companion ``_sql`` module, or None if it defines none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def assert_matches_sql(
    result: DataFrame, query: Callable, data_dir: str | Path
) -> None:
    assert_same_rows(
        result,
        run_sql(load_reference_sql(query), data_dir),
        GENERATED_JSON_COLUMNS.get(query.__name__, ()),
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, json_columns: Sequence[str] = ()
) -> None:
    """Assert that rows match in any order, with a tolerance for doubles and ignoring formatting in ``json_columns``."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow(), json_columns)
    expected_rows = _sorted_rows(expected, json_columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_agree, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(table: pa.Table, json_columns: Sequence[str]) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        columns.append(
            [_canonical_json(value) for value in values]
            if name in json_columns
            else values
        )
    return sorted(zip(*columns, strict=True), key=_exact_values_first)


def _exact_values_first(row: tuple) -> tuple:
    doubles = [
        0.0 if math.isnan(value) else value for value in row if isinstance(value, float)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
