"""Table-wide validation of database constraints, and schema migration helpers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnflow.operators.skew import join_lookup, union_all


@dataclass(frozen=True)
class RowConstraints:
    """Required columns, maximum lengths in code points, and allowed values. Nulls only violate ``not_null``."""

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    enum: Mapping[str, Sequence[str]] = field(default_factory=dict)


def find_row_violations(
    df: DataFrame, constraints: RowConstraints, id_column: str = "id"
) -> DataFrame:
    """Return one row per ``row_id``, ``column_name`` and violated ``rule``, using a single scan."""
    checks = [(name, "not_null", F.isnull(name)) for name in constraints.not_null]
    checks += [
        (name, "max_length", F.length(name) > limit)
        for name, limit in constraints.max_length.items()
    ]
    checks += [
        (name, "enum", ~F.col(name).isin(*values))
        for name, values in constraints.enum.items()
    ]
    violations = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for name, rule, condition in checks
    ]
    return (
        df.select(id_column, F.explode(F.array(*violations)).alias("finding"))
        .filter(F.isnotnull("finding"))
        .select(F.col(id_column).cast("string").alias("row_id"), "finding.*")
    )


def find_orphans(
    children: DataFrame,
    column: str,
    parents: Sequence[DataFrame],
    parent_key: str = "id",
) -> DataFrame:
    """Return the ``children`` whose foreign key ``column`` has no match in any parent. Null keys are ignored."""
    keys = union_all(
        parent.select(F.col(parent_key).alias(column)) for parent in parents
    )
    return join_lookup(
        children.filter(F.isnotnull(column)), keys, [column], "left_anti"
    )


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return the values of ``columns`` that occur in more than one row. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"), F.min(id_column).alias("first_id"))
        .filter("row_count > 1")
    )


def backfill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with each column's default and flag the affected rows as ``repaired``."""
    had_null = F.array_contains(F.array(*(F.isnull(name) for name in defaults)), True)
    filled = {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    return df.withColumns({**filled, "repaired": had_null})


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Cast ``df`` to ``schema`` and append ``failed_column`` and ``original``.

    New columns take their default, or null. A value that cannot be cast becomes null; in that case
    ``failed_column`` names the first failing column and ``original`` holds the input row as JSON.
    """
    columns, cast_failures = [], []
    for target in schema:
        if target.name in df.columns:
            value = F.col(target.name).try_cast(target.dataType)
            cast_failures.append(
                F.when(F.isnotnull(target.name) & value.isNull(), target.name)
            )
        else:
            value = F.lit((defaults or {}).get(target.name)).cast(target.dataType)
        columns.append(value.alias(target.name))
    failed_column = F.coalesce(*cast_failures, F.lit(None).cast("string"))
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    original = F.when(
        failed_column.isNotNull(), F.to_json(F.struct(*df.columns), json_options)
    )
    return df.select(
        *columns, failed_column.alias("failed_column"), original.alias("original")
    )
