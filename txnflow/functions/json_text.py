"""JSON parsing with strict syntax and lenient field types.

Producers send amounts as numbers or strings, duplicate keys and append text after the object, so fields
are parsed as strings and cast afterwards. For duplicate keys, the last value wins.

``from_json`` returns the same string for ``7`` and ``"7"``, normalizes ``1.50`` to ``1.5``, and does not support
aliases. To work around this, the input is annotated with markers before parsing, and the annotations are stripped
from nested values afterwards. Where the JSON type matters, a field is declared *typed*: its string values keep a
marker prefix, and the ``as_*`` functions decode the result.

The parsers return single-row generators for use in ``withColumn``. Catalyst does not push filters through
a generator, so each value is parsed once regardless of how many predicates and columns reference it.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Randomized per process so that input cannot contain or forge a marker. Markers never appear in results.
_MARKER = f"~{secrets.token_hex(6)}"
_STRING_MARK, _ALIAS_MARK, _LITERAL_MARK = (_MARKER + kind for kind in "sal")
_ANNOTATION_PATTERN = (
    f'"{_ALIAS_MARK}","[^"]*":|"{_LITERAL_MARK}","[^"]*":"([^"]*)"|(?<="){_STRING_MARK}'
)
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)
_CORRUPT_RECORD_COLUMN = "_broken"
_END_FIELD = "_end"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class JsonSchema:
    """The fields to parse from a JSON object.

    Attributes:
        fields: DDL schema in which every leaf is a string.
        typed: Names of the fields whose JSON type must be preserved.
        aliases: Alternative names for each field. The last value under any of its names wins.
        keeps_nulls: Whether ``json_type`` can distinguish an explicit JSON null from a missing field.
        numeric: A field that is only ever read as a number, so plain decimals need not keep their formatting.
    """

    fields: str
    typed: tuple[str, ...] = ()
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    keeps_nulls: bool = False
    numeric: str | None = None

    def parse(self, text: Column | str) -> Column:
        """Parse ``text`` into a struct, or return null unless it is exactly one JSON object."""
        return _parse_single_value(
            self._annotated(text),
            f"struct<{self.fields}, {_END_FIELD} string>",
            self._restored,
        )

    def parse_leading(self, text: Column | str) -> Column:
        """Parse the JSON object at the start of ``text`` into a struct, or return null if there is none."""
        parsed = F.from_json(
            self._annotated(text),
            f"{self.fields}, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        )
        return evaluate_once(
            parsed,
            lambda row: F.when(
                row[_CORRUPT_RECORD_COLUMN].isNull(), self._restored(row)
            ),
        )

    @cached_property
    def _leaves(self) -> list[tuple[str, ...]]:
        return list(_leaf_paths(StructType.fromDDL(self.fields)))

    def _annotated(self, text: Column | str) -> Column:
        """Annotate aliases, typed strings and literals with markers before parsing.

        A field with an alias or a literal gets a marker as its value, followed by a copy in the form to be parsed.
        """
        for name, aliases in self.aliases.items():
            text = F.regexp_replace(
                text, _field_pattern(aliases), f'$0"{_ALIAS_MARK}","{name}":'
            )
        if self.typed:
            text = F.regexp_replace(
                text, f'{_field_pattern(self.typed)}"', f"$0{_STRING_MARK}"
            )
        name = _field_pattern(path[-1] for path in self._leaves)
        literal = _REFORMATTED_NUMBER_PATTERN + "|null" * self.keeps_nulls
        skip_plain_decimal = (
            rf'(?!(?<="{self.numeric}": ?)\d{{1,15}}+\.\d++[,}}])'
            if self.numeric
            else ""
        )
        return F.regexp_replace(
            text,
            f"({name}){skip_plain_decimal}({literal})",
            f'$1"{_LITERAL_MARK}",$1"$2"',
        )

    def _restored(self, row: Column) -> Column:
        values = {
            ".".join(f"`{name}`" for name in path): reduce(getitem, path, row)
            for path in self._leaves
        }
        restored = row
        for path, value in values.items():
            restored = restored.withField(
                path, F.regexp_replace(value, _ANNOTATION_PATTERN, "$1")
            )
        return F.when(
            F.concat_ws(" ", *values.values()).contains(f'"{_MARKER}'), restored
        ).otherwise(row)


def to_json_object(fields: Column, keeps_nulls: bool = False) -> Column:
    """Serialize a struct to JSON. An infinite ``amount`` stays numeric, where Spark would write a string."""
    text = F.to_json(fields, {"ignoreNullFields": str(not keeps_nulls).lower()})
    return F.regexp_replace(
        text, '"amount":"(?<sign>-?)Infinity"', '"amount":${sign}1e999'
    )


def parse_fields(text: Column) -> Column:
    """Parse ``text`` into a map of strings, or return null unless it is exactly one JSON object. Keys may repeat."""
    # Filter out non-objects first: the parser rejects them with an exception, which costs more than parsing.
    return _parse_single_value(
        F.when(text.rlike(r'\A\s*+\{\s*+["}]'), text), "map<string, string>"
    )


def parse_leading_fields(text: Column | str) -> Column:
    """Parse the JSON object at the start of ``text`` into a map, or return null if there is none.

    Keys and values are both typed, and the map may contain duplicate keys.
    """
    annotated = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', f'"{_STRING_MARK}$1"')
    return evaluate_once(
        F.from_json(annotated, "map<string, string>", _STRICT_JSON_OPTIONS)
    )


def last_per_key(entries: Column) -> Column:
    """Deduplicate ``(key, value)`` entries, keeping the last entry for each key."""
    keys = entries["key"]
    deduped = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduped
    )


def evaluate_once(
    value: Column, transform: Callable[[Column], Column] | None = None
) -> Column:
    """Wrap ``transform(value)`` in a single-row generator so that an expensive ``value`` is evaluated once per row."""
    singleton = F.array(value)
    return F.explode_outer(
        F.transform(singleton, transform) if transform else singleton
    )


def json_type(value: Column) -> Column:
    """Return a typed value's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return (
        F.when(value.isNull() | (value == "null"), "null")
        .when(value.startswith(_STRING_MARK), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return the content of a typed string, or the JSON text of any other typed value."""
    return F.coalesce(as_string(value), value)


def as_scalar_text(value: Column) -> Column:
    """Like ``as_text``, but return null for arrays and objects."""
    return F.when(~F.substring(value, 1, 1).isin("{", "["), as_text(value))


def as_string(value: Column) -> Column:
    """Return the content of a typed string, or null for any other type."""
    return F.when(
        value.startswith(_STRING_MARK), F.substr(value, F.lit(len(_STRING_MARK) + 1))
    )


def as_integer(value: Column) -> Column:
    """Return a typed integer as a long, or null for any other type, including fractions and strings."""
    return value.try_cast("bigint")


def as_boolean(value: Column) -> Column:
    """Return the value of a typed boolean, or null for any other type."""
    return F.when(value.isin("true", "false"), value == "true")


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for struct_field in schema:
        child_paths = (
            _leaf_paths(struct_field.dataType)
            if isinstance(struct_field.dataType, StructType)
            else [()]
        )
        yield from ((struct_field.name, *path) for path in child_paths)


def _field_pattern(names: Iterable[str]) -> str:
    """Build a regex that matches any key in ``names``, plain or Unicode-escaped, up to the start of its value.

    It cannot match inside a JSON string, where quotes are escaped.
    """
    names = list(names)
    escaped = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return rf'"(?<!\\")(?:{"|".join(names)}|(?=\w*+\\u)(?:{"|".join(escaped)}))"[ \t\r\n]*+:[ \t\r\n]*+'


def _parse_single_value(
    text: Column, data_type: str, transform: Callable[[Column], Column] | None = None
) -> Column:
    """Parse exactly one JSON value, returning null if it is malformed or has trailing content.

    ``from_json`` stops after the first value, so the input is wrapped in an array, where trailing text is a syntax
    error. The marker is both the array's key and its end sentinel, so the input can neither close the array nor
    inject a replacement.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_END_FIELD}":"{_MARKER}"}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"`{_MARKER}` array<{data_type}>, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(row: Column) -> Column:
        items = row[_MARKER]
        is_single_value = (
            row[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)[_END_FIELD] == _MARKER)
        )
        return F.when(
            is_single_value,
            transform(F.get(items, 0)) if transform else F.get(items, 0),
        )

    return evaluate_once(parsed, extract_value)
