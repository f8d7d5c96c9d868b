"""Test column expressions against hand-computed expected values. Malformed inputs are synthetic."""

import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import at, create_df, collect_sorted_rows
from txnflow.functions import ids, json_text, money, numbers, text, times
from txnflow.functions.json_text import JsonSchema


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = create_df(spark, f"place int, given {data_type}", enumerate(cases))
        results = (
            input_df.withColumn("result", expression(F.col("given")))
            .toArrow()
            .sort_by("place")
        )
        assert dict(zip(cases, results["result"].to_pylist(), strict=True)) == cases

    return assert_cases


def test_decimal_number(check):
    valid_cases = {"12": 12.0, " -1.5e3\n": -1500.0, ".5": 0.5, "+7.": 7.0}
    check(
        numbers.decimal_number,
        valid_cases
        | dict.fromkeys(["NaN", "Infinity", "12abc", "1d", "0x10", "", "1 2", None]),
    )


def test_leading_number(check):
    check(
        numbers.leading_number,
        {"12000x": 12000.0, " 1e2e": 100.0, "1e": 1.0, "x1": 0.0, "": 0.0, None: None},
    )


def test_whole_number(check):
    valid_cases = {"+042": 42, "\t-7 ": -7, "0" * 30 + "1": 1}
    check(
        numbers.whole_number,
        valid_cases | dict.fromkeys(["42.0", "4 2", "٤٢", "9" * 25, "", None]),
    )


def test_cents_use_shortest_decimal_form_and_round_half_up(check):
    cases = {
        2.675: [Decimal("2.68")],
        -1.005: [Decimal("-1.01")],
        0.004: [0],
        float("inf"): None,
        None: None,
    }
    cases |= {1e15 + 0.5: [Decimal("1000000000000000.5")], -2e23: [0, Decimal("-0.2")]}
    cases |= {1.25e46: [0, 25 * 10**20, Decimal("0.01")]}
    check(money.cents, cases, "double")


def test_nan_amount_is_not_high_risk(check):
    check(
        money.risk_level,
        {10_000.0: "high", 9_999.99: "normal", float("nan"): "normal", None: None},
        "double",
    )


def test_iso_timestamp_parsing(check):
    valid_cases = {
        "2025-03-10T00:00:00.0000019Z": at(0.000001),
        "2025-03-10T01:00+01:00": at(),
        "2025-03-09T23:00:00-0100": at(),
        "2025-03-10": at(),
        # This time falls in a daylight saving gap in the test session's time zone.
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        "2025-03-32T25:00:00Z",
        "2025-03-10T00:00:00Z\n",
        "2025",
        "now",
        "10:00",
        "",
        None,
    ]
    check(times.iso_instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_utc_day_and_text(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    day_cases = {
        at(-0.000001): date(2025, 3, 9),
        at(): date(2025, 3, 10),
        before_epoch: date(1969, 12, 31),
    }
    check(times.utc_day, day_cases, "timestamp")
    check(
        times.utc_text,
        {at(9000, days=-1): "2025-03-09 02:30:00", at(0.25): "2025-03-10 00:00:00.25"},
        "timestamp",
    )


def test_phrases_match_whole_adjacent_tokens(check):
    matches = dict.fromkeys(["CONNECTION -- refused!", "x.connection_refused"], True)
    non_matches = dict.fromkeys(
        ["reconnection refused", "connection was refused", "connection refusedé"], False
    )
    check(
        lambda column: text.has_phrase(column, "Connection, refused"),
        matches | non_matches,
    )
    with pytest.raises(ValueError, match="no letters"):
        text.has_phrase(F.col("given"), "--")


def test_request_ids_do_not_collide(check):
    check(
        lambda column: ids.id_for_request(column, 10),
        {0: 11, -1: 12, 1: 13, -2: 14, 2: 15},
        "bigint",
    )


def test_out_of_range_inputs_get_unique_ids(spark):
    partition_offsets = [
        (0, 2**43 - 1),
        (0, 2**43),
        (1, 2**43),
        (-1, 5),
        (0, -1),
        (2**20, 0),
        (0, 2**63 - 1),
        (0, -(2**63)),
    ]
    input_df = create_df(spark, "partition int, offset bigint", partition_offsets)
    for base_id in (0, 2**63 - 1):
        record_ids = collect_sorted_rows(
            input_df.select(
                ids.id_for_record(F.col("partition"), F.col("offset"), base_id)
            ).dropna()
        )
        request_ids = collect_sorted_rows(
            input_df.select(ids.id_for_request(F.col("offset"), base_id)).dropna()
        )
        assert (len(set(record_ids)), len(set(request_ids))) == (8, 7)


def test_uuids_are_valid_and_distinguish_null_from_empty(spark):
    input_df = create_df(
        spark, "a string, b string", [("", None), (None, ""), ("a", "b"), ("ab", "")]
    )
    uuids = {
        uuid.UUID(value)
        for (value,) in collect_sorted_rows(input_df.select(ids.uuid_for("a", "b")))
    }
    assert len(uuids) == 4
    assert {value.version for value in uuids} == {8}


def test_trailing_text_is_allowed_only_after_leading_object(spark):
    schema = JsonSchema("a string")
    values = [
        '{"a":1}',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1',
        "",
        None,
    ]
    df = create_df(spark, "place int, value string", enumerate(values))
    df = df.withColumn("whole", schema.parse("value")).withColumn(
        "leading", schema.parse_leading("value")
    )
    expected = [("1", "1")] + [(None, "1")] * 3 + [(None, None)] * 5
    assert [
        row[1:]
        for row in collect_sorted_rows(
            df.selectExpr("place", "whole.a AS w", "leading.a AS l")
        )
    ] == expected


def test_typed_fields_preserve_json_type(spark):
    cases = {
        '"7"': "string",
        "7": "number",
        '"true"': "string",
        "true": "boolean",
        '"{}"': "string",
        "{}": "object",
    }
    cases |= {"[]": "array", "null": "null", "1e999": "number"}
    input_df = create_df(
        spark,
        "value string, text string",
        [(value, f'{{"a" : {value}}}') for value in cases],
    )
    parsed_df = input_df.withColumn(
        "fields", JsonSchema("a string", typed=("a",)).parse("text")
    )
    assert (
        dict(
            collect_sorted_rows(
                parsed_df.select("value", json_text.json_type(F.col("fields.a")))
            )
        )
        == cases
    )
