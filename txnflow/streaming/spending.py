"""Streaming aggregations and anomaly scoring for payments and transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import ALERT_THRESHOLD, TOTAL_TYPE
from txnflow.jobs.training import learn_habits, learnt_events, load_account_baselines
from txnflow.models import anomalies
from txnflow.operators import spending
from txnflow.operators.ingest import EVENT_KINDS, EventKind
from txnflow.operators.money_events import account_totals, daily_totals
from txnflow.operators.skew import union_all
from txnflow.sources.caching import cached
from txnflow.sources.catalog import MONEY_TOPICS, TOPIC_RECORDS
from txnflow.sources.parquet import few_keys
from txnflow.sources.snapshots import record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import stream_topics
from txnflow.streaming.arrivals import MicroBatchBounds, record_diff
from txnflow.streaming.runner import run_stream

DAILY_TOTALS = Table(
    "daily_money_totals",
    "day date, kind string, currency string, events bigint, total decimal(18,2), over_threshold bigint",
    key=("day", "kind", "currency"),
)
ACCOUNT_SPEND = Table(
    "account_spend",
    "kind string, account string, events bigint, total decimal(18,2)",
    key=("kind", "account"),
)
SPEND_PANES = Table(
    "spend_panes",
    f"account string, pane_start timestamp, batch bigint, total {TOTAL_TYPE}, events bigint",
    key=("account", "pane_start", "batch"),
    dated_by="pane_start",
)
SPEND_WINDOWS = Table(
    "spend_windows",
    "account string, window_start timestamp, window_end timestamp, total decimal(18,2), events bigint",
    key=("account", "window_start"),
    dated_by="window_start",
)
ANOMALY_SCORES = Table(
    "anomaly_scores",
    "topic string, kafka_partition int, kafka_offset bigint, record_key string, record_ts timestamp, kind string,"
    " account string, counterpart string, amount double, history_events bigint, amount_surprise double,"
    " counterpart_surprise double, time_surprise double, score double, suspicious boolean",
    key=TOPIC_RECORDS.key,
    dated_by="record_ts",
)


def total_money_by_day(
    source: Store,
    output: Store,
    *,
    threshold: float = ALERT_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain counts and totals per day, kind and currency. Late rows update the totals for their event date."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_changes(
            output, DAILY_TOTALS, batch_df, batch_id, removed=F.col("events") <= 0
        )

    totals = daily_totals(_stream_all_events(source), threshold)
    return run_stream(
        "total_money_by_day",
        totals,
        process_batch,
        output,
        every,
        "update",
        [DAILY_TOTALS],
    )


def total_spend_by_account(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain counts and totals per account and kind (payment or transfer). Superseded events are retracted."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_changes(
            output, ACCOUNT_SPEND, batch_df, batch_id, removed=F.col("events") <= 0
        )

    totals = account_totals(_stream_all_events(source))
    return run_stream(
        "total_spend_by_account",
        totals,
        process_batch,
        output,
        every,
        "update",
        [ACCOUNT_SPEND],
    )


def flag_spend_windows(
    source: Store,
    output: Store,
    *,
    length: timedelta = spending.WINDOW_DURATION,
    slide: timedelta = spending.SLIDE_DURATION,
    threshold: float = ALERT_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a table of the event-time windows in which an account's spend exceeds ``threshold``.

    Each micro-batch stores its partial sums and recomputes the affected windows. A late
    refund can remove a window from the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            spending.spend_panes(batch_df, length, slide).withColumn(
                "batch", F.lit(batch_id)
            )
        ) as panes:
            bounds = MicroBatchBounds(output, SPEND_PANES, panes, "account")
            windows = spending.find_windows_above_threshold(
                bounds.add_to_history(length, length), length, slide, threshold
            )
            previous = bounds.stored(SPEND_WINDOWS, length)
            updated = bounds.near(windows, "window_start", length)
            record_diff(output, SPEND_WINDOWS, previous, updated, batch_id)

    spends = _stream_all_events(source).select(
        "account", "amount", "created_at", "weight"
    )
    return run_stream(
        "flag_spend_windows",
        spends,
        process_batch,
        output,
        every,
        snapshots=[SPEND_WINDOWS],
    )


def score_anomalies(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Score each incoming payment and transfer by how far it deviates from its account's baseline.

    Baselines are trained on all stored events on the first run. They are reloaded for each micro-batch, so
    rerunning ``learn_habits`` takes effect without a restart. An event from the training set is looked up by
    ID and scored with its own contribution excluded from the baselines (leave-one-out).
    """
    if not output.has(anomalies.POPULATION_BASELINES):
        learn_habits(source, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.distinct()) as events:
            training_events = learnt_events(output).matching(
                events.select("record_key")
            )
            baselines = load_account_baselines(
                output, few_keys(events.select("account"))
            )
            output.append(
                ANOMALY_SCORES,
                anomalies.score_events(events, baselines, training_events),
            )

    events = anomalies.parse_incoming_events(stream_topics(source, MONEY_TOPICS))
    return run_stream("score_anomalies", events, process_batch, output, every)


def stream_events(source: Store, kind: EventKind) -> DataFrame:
    """Stream events of one kind with their ``weight``, from the ingest ledger if present, else from the event table."""
    return stream_entries(source, kind).drop("request_id")


def stream_entries(source: Store, kind: EventKind) -> DataFrame:
    """Stream the rows of ``stream_events`` plus ``request_id``, which distinguishes identical ledger entries."""
    if source.has(kind.ledger):
        return kind.as_events(source.stream(kind.ledger), "weight", "request_id")
    return kind.as_events(
        source.stream(kind.table), "1 AS weight", "bigint(NULL) AS request_id"
    )


def _stream_all_events(source: Store) -> DataFrame:
    return union_all(stream_events(source, kind) for kind in EVENT_KINDS)
