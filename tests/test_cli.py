"""Tests for the command-line interface."""

import json

import pytest

from tests.building import at, append_input_file, records, collect_sorted_rows
from txnflow.cli import main
from txnflow.sources.catalog import ALERTS_TOPIC, PAYMENTS, TOPIC_RECORDS, TRANSFERS
from txnflow.streaming.alerts import BURSTS


def test_job_accepts_locations_and_settings(spark, source, output):
    for record in records(ALERTS_TOPIC, ["{}"] * 3):
        append_input_file(source, TOPIC_RECORDS, [record])
    location_args = [
        "--source",
        "unused",
        "--read",
        f"topic_records={source.location(TOPIC_RECORDS)}",
    ]
    job_args = [
        "--window",
        "2s",
        "--limit",
        "2",
        "--every",
        "none",
        "--batch-bytes",
        "1",
    ]
    main(
        [
            "run",
            "flag_alert_bursts",
            *location_args,
            "--output",
            output.root,
            *job_args,
        ],
        spark,
    )
    assert collect_sorted_rows(output.read(BURSTS)) == [(at(), "unrated", 2)]


def test_query_loads_rules_from_file(spark, source, tmp_path):
    append_input_file(
        source,
        PAYMENTS,
        [{"id": "p", "currency": "JPY"}, {"id": "q", "currency": "EUR"}],
    )
    append_input_file(source, TRANSFERS, [])
    rule_file = tmp_path / "rules.json"
    result_path = str(tmp_path / "result")
    rule_file.write_text(
        json.dumps(
            [
                {
                    "rule_id": "yen",
                    "condition": "currency = 'JPY'",
                    "message": "upper(id)",
                }
            ]
        )
    )
    main(
        [
            "query",
            "rule_set_matches",
            "--source",
            source.root,
            f"--rule-set={rule_file}",
            "--output",
            result_path,
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(result_path), "rule_id", "message"
    ) == [("yen", "P")]


@pytest.mark.parametrize(
    ("command", "listed"),
    [("run", "requests_to_alerts"), ("query", "amount_quantiles_approx")],
)
def test_help_lists_jobs_and_queries(capsys, command, listed):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert listed in capsys.readouterr().out
