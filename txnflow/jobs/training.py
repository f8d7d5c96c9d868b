"""Jobs that train and save models. Subsequent scoring always uses the saved model."""

from txnflow.models import anomalies, request_failures, request_volume, segments
from txnflow.operators.money_events import union_events
from txnflow.sources.buckets import BucketedTable
from txnflow.sources.caching import cached
from txnflow.sources.catalog import PAYMENTS, REQUEST_EVENTS, TRANSFERS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.parquet import prefilter_by_keys
from txnflow.sources.store import Store
from txnflow.sources.table import Table

ACCOUNT_SEGMENTS = Table(
    "account_segments",
    "account_id string, log_count double, mean_log_amount double, segment int",
    key=("account_id",),
)
FAILURE_SCORES = Table(
    "failure_scores",
    "doc_id bigint, failed boolean, probability double",
    key=("doc_id",),
)
FAILURE_MODEL_QUALITY = Table(
    "failure_model_quality",
    "requests bigint, area_under_roc double, mean_squared_error double, constant_mean_squared_error double",
    key=(),
)
LEARNT_EVENTS = Table(
    "learnt_events",
    "kind string, id string, account string, amount double, currency string, receiver string, created_at timestamp",
    key=("kind", "id"),
)
FORECAST = Table(
    "volume_forecast",
    "hour_start timestamp, actual bigint, forecast double, constant double",
    key=("hour_start",),
)
FORECAST_QUALITY = Table(
    "volume_forecast_quality",
    "mean_absolute_error double, constant_mean_absolute_error double",
    key=(),
)


def segment_accounts(
    source: Store, output: Store, *, count: int = segments.NUM_SEGMENTS
) -> None:
    """Cluster accounts by payment behaviour, and save the scaling parameters, centroids and segment assignments."""
    with cached(segments.build_account_features(source.read(PAYMENTS))) as features:
        output.replace(segments.SEGMENT_MODEL, segments.fit_segments(features, count))
        output.replace(
            ACCOUNT_SEGMENTS,
            segments.assign_segments(features, output.read(segments.SEGMENT_MODEL)),
        )


def train_failure_model(
    source: Store, output: Store, *, held_out_days: int = request_failures.HELD_OUT_DAYS
) -> None:
    """Train the request failure model on earlier days, then score the held-out latest days and write its metrics."""
    train_df, holdout_df = request_failures.split_by_day(
        source.read(REQUEST_EVENTS), held_out_days
    )
    fitted_model = request_failures.fit_failure_model(train_df)
    output.replace(request_failures.ENDPOINT_STATS, fitted_model.endpoints)
    output.replace(request_failures.WEIGHTS, fitted_model.weights)
    model = load_failure_model(output)
    output.replace(FAILURE_SCORES, request_failures.score_failures(holdout_df, model))
    output.replace(
        FAILURE_MODEL_QUALITY,
        request_failures.evaluate_failure_model(output.read(FAILURE_SCORES), model),
    )


def load_failure_model(store: Store) -> request_failures.FailureModel:
    """Load the model that ``train_failure_model`` saved in ``store``."""
    tables = (request_failures.ENDPOINT_STATS, request_failures.WEIGHTS)
    return request_failures.FailureModel(*map(store.read, tables))


def forecast_volume(source: Store, output: Store) -> None:
    """Forecast hourly request volume for the last complete day, and compare the error with a constant baseline."""
    with cached(
        request_volume.hourly_counts(source.read(REQUEST_EVENTS))
    ) as hourly_counts:
        output.replace(FORECAST, request_volume.forecast_last_day(hourly_counts))
    output.replace(
        FORECAST_QUALITY, request_volume.evaluate_forecast(output.read(FORECAST))
    )


def learn_habits(source: Store, output: Store) -> None:
    """Compute and save each account's baseline from all its stored events, for anomaly scoring of new events."""
    events = union_events(source.read(PAYMENTS), source.read(TRANSFERS))
    with concurrently(output.spark) as submit:
        submit(learnt_events(output).replace, events)
        output.replace(
            anomalies.COUNTERPART_BASELINES,
            anomalies.compute_counterpart_baselines(events),
        )
        output.replace(
            anomalies.ACCOUNT_BASELINES,
            anomalies.compute_account_baselines(
                output.read(anomalies.COUNTERPART_BASELINES)
            ),
        )
    output.replace(
        anomalies.POPULATION_BASELINES,
        anomalies.compute_population_baselines(
            output.read(anomalies.ACCOUNT_BASELINES)
        ),
    )


def load_account_baselines(
    store: Store, accounts: list | None = None
) -> anomalies.BaselineModel:
    """Load the baselines that ``learn_habits`` saved in ``store``, optionally prefiltered for a few ``accounts``."""
    baseline_dfs = (
        prefilter_by_keys(store.read(table), "account", accounts)
        for table in (anomalies.COUNTERPART_BASELINES, anomalies.ACCOUNT_BASELINES)
    )
    return anomalies.BaselineModel(
        *baseline_dfs, store.read(anomalies.POPULATION_BASELINES)
    )


def learnt_events(store: Store) -> BucketedTable:
    """Return the table of events used to compute the baselines, bucketed by id."""
    return BucketedTable(store, LEARNT_EVENTS, "id")
