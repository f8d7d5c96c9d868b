"""Tests for deduplicating republished records within a time horizon."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, append_input_file, create_df, collect_sorted_rows
from tests.crashing import crash_after_writes
from txnflow.operators.copies import DUPLICATE, LATE, PASSED, judge_copies
from txnflow.sources.catalog import PAYMENTS_TOPIC, TOPIC_RECORDS
from txnflow.streaming import dedupe

# (key, value, event time in seconds, expected outcome) in offset order from 0, assuming a ten-minute horizon.
CASES = [
    ("k", None, 0, PASSED),
    ("k", "", 0, PASSED),
    (None, "v", 600, PASSED),
    ("k", None, 0, DUPLICATE),
    (None, "v", 600.000001, PASSED),
    ("k", "", 0, LATE),
    ("k", None, 300, PASSED),
    ("k", None, 900, DUPLICATE),
    ("k", None, 1500, DUPLICATE),
    ("k", None, 2100.000001, PASSED),
]
RECORDS = [
    (PAYMENTS_TOPIC, 0, offset, key, value, at(second))
    for offset, (key, value, second, _) in enumerate(CASES)
]
EXPECTED_OUTCOMES = list(enumerate(case[-1] for case in CASES))


def test_outcomes_at_horizon_boundaries(spark):
    assert (
        collect_sorted_rows(
            judge_copies(create_df(spark, TOPIC_RECORDS, RECORDS)),
            "kafka_offset",
            "outcome",
        )
        == EXPECTED_OUTCOMES
    )


@pytest.mark.parametrize(
    ("first", "writes"),
    [([0, 1, 2], 2), ([0, 1, 2, 3, 5, 6, 8], 3)],
    ids=["in order", "mixed"],
)
def test_redelivery_and_crash_do_not_change_outcomes(source, output, first, writes):
    append_input_file(source, TOPIC_RECORDS, [RECORDS[offset] for offset in first])
    dedupe.drop_recent_copies(source, output)
    append_input_file(source, TOPIC_RECORDS, RECORDS[1:])
    with crash_after_writes(writes), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        dedupe.drop_recent_copies(source, output)
    dedupe.drop_recent_copies(source, output)
    assert (
        collect_sorted_rows(dedupe.read_outcomes(output), "kafka_offset", "outcome")
        == EXPECTED_OUTCOMES
    )
    assert collect_sorted_rows(output.read(dedupe.BY_OUTCOME[LATE])) == [RECORDS[5]]


def test_keys_compared_per_batch_stay_bounded_as_history_grows(source, output):
    row_counts = []

    def record_row_count(df, horizon):
        row_counts.append(df.count())
        return judge_copies(df, horizon)

    with patch.object(dedupe, "judge_copies", record_row_count):
        for start in range(0, 900, 300):
            offsets = range(start, start + 300)
            append_input_file(
                source,
                TOPIC_RECORDS,
                [(PAYMENTS_TOPIC, 0, n, str(n), "", at(n)) for n in offsets],
            )
            dedupe.drop_recent_copies(source, output, horizon=timedelta(seconds=9))
    assert row_counts == [300, 310, 310]
