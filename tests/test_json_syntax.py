"""Compare the JSON parsers with Python's on synthetic documents truncated and corrupted at every position."""

import json
import random

from pyspark.sql import functions as F

from tests.building import create_df
from txnflow.functions.json_text import (
    JsonSchema,
    as_string,
    json_type,
    parse_fields,
    parse_leading_fields,
)

DOCUMENTS = [
    '{"a":"x","b":{"a":[1,{"c":null}]},"alias":-1.5e3}',
    '{ "alias" : null, "b":"\\"a\\":\\"", "a" : "\\u00e9\\\\" }',
    '{"b":":","a":true,"c":"}"}',
    '{"a":[],"a":{"a":1,"a":"2"}}',
    '{"\\u0061":"12","x\\"a":1.50}',
    '{"a":-0,"a\\u006Cias":"\\ufdd0"}',
    '{"a":1e999},{"_end":""}]} junk',
]
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    tuple: "object",
}


def damaged() -> set[str]:
    rng, variants = random.Random(2), set(DOCUMENTS)
    for document in DOCUMENTS:
        for position in range(len(document) + 1):
            prefix, suffix = document[:position], document[position:]
            variants |= {prefix, suffix, prefix + suffix[1:]}
            variants |= {
                prefix + char + suffix for char in rng.sample('{}[]",:\\\t 0en', 8)
            }
    return variants


def reference_json_parse(text: str) -> tuple:
    try:
        pairs, end = json.JSONDecoder(object_pairs_hook=tuple).raw_decode(text.lstrip())
    except ValueError:
        pairs, end = None, 0
    if not isinstance(pairs, tuple):
        return False, False, False, False, "null", None
    fully_consumed = not text.lstrip()[end:].strip()
    value = [None, *(value for name, value in pairs if name in ("a", "alias"))][-1]
    return (
        fully_consumed,
        fully_consumed,
        True,
        True,
        JSON_TYPE_NAMES.get(type(value), "null"),
        value if isinstance(value, str) else None,
    )


def test_parsers_match_python_json_decoder(spark):
    schema = JsonSchema("a string", typed=("a",), aliases={"a": ("alias",)})
    parsers = [schema.parse, parse_fields, schema.parse_leading, parse_leading_fields]
    parsed_df = create_df(spark, "text string", [(text,) for text in damaged()])
    for parser in parsers:
        parsed_df = parsed_df.withColumn(parser.__name__, parser(F.col("text")))
    value = F.col("parse_leading.a")
    accepted_cols = (F.isnotnull(parser.__name__) for parser in parsers)
    results = parsed_df.select(
        "text", *accepted_cols, json_type(value), as_string(value)
    ).collect()
    actual = {text: tuple(rest) for text, *rest in results}
    assert actual == {text: reference_json_parse(text) for text in actual}


def test_long_documents_are_parsed_without_truncation(spark):
    long_text = '"\\\n' * 200_000
    input_df = create_df(
        spark,
        "text string",
        [(json.dumps({"note": long_text, "a": long_text + "end"}),)],
    )
    parsed_df = input_df.withColumn(
        "whole", JsonSchema("a string", typed=("a",)).parse("text")
    )
    parsed_df = parsed_df.withColumn("fields", parse_leading_fields("text"))
    assert tuple(
        parsed_df.select(as_string(F.col("whole.a")), F.size("fields")).first()
    ) == (long_text + "end", 2)
