"""Predict the probability that a request ends in a server error.

Uses logistic regression on three features: the request's log latency, its endpoint's mean log latency, and its
endpoint's log odds of failure. Rare endpoints are smoothed towards the global statistics, and unseen ones use them.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import DAY, floor_time, to_micros
from txnflow.operators.request_metrics import SERVER_ERROR
from txnflow.models.ranking import area_under_roc, count_labels_by_score
from txnflow.operators.skew import join_lookup
from txnflow.sources.literals import create_literal_df
from txnflow.sources.scratch import materialized
from txnflow.sources.table import Table

HELD_OUT_DAYS = 3
# Weight of the global prior in each endpoint's statistics, as a pseudo-count of requests.
PRIOR_REQUESTS = 20
STEPS_PER_UNIT = 16
_SUM_EXPRESSIONS = {
    "requests": "count",
    "failures": "count * label",
    "steps": "count * coalesce(step, 0)",
}

ENDPOINT_STATS = Table(
    "failure_model_endpoints",
    "endpoint string, requests bigint, failures bigint, steps bigint",
    key=("endpoint",),
)
WEIGHTS = Table(
    "failure_model_weights",
    "intercept double, coefficients array<double>, failure_rate double, usual_steps double",
    key=(),
)


@dataclass(frozen=True)
class FailureModel:
    """A fitted model. ``endpoints`` has a row per endpoint seen in training, and ``weights`` has one row."""

    endpoints: DataFrame
    weights: DataFrame


def split_by_day(
    events: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Label complete events with ``failed`` and return (train, test), holding out the last ``held_out_days`` UTC days."""
    complete = events.dropna(subset=["endpoint", "status_code", "latency_ms"])
    labelled = complete.withColumn("failed", F.col("status_code") >= SERVER_ERROR)
    last_day = complete.agg(F.unix_micros(floor_time(F.max("ts"), DAY))).first()[0] or 0
    is_held_out = F.col("ts") >= F.timestamp_micros(
        F.lit(last_day - to_micros(DAY * (held_out_days - 1)))
    )
    return labelled.filter(~is_held_out), labelled.filter(is_held_out)


def fit_failure_model(training: DataFrame) -> FailureModel:
    """Fit the model on counts per endpoint and latency bucket, so requests are scanned once and sums are exact."""
    counts = materialized(
        training.groupBy(
            "endpoint",
            _latency_step().alias("step"),
            F.col("failed").cast("int").alias("label"),
        ).count()
    )
    sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRESSIONS.items()]
    endpoints = counts.groupBy("endpoint").agg(*sums)
    requests, failures, steps = (value or 0 for value in counts.agg(*sums).first())
    failure_rate = (failures + 1) / (requests + 2)
    mean_steps = steps / max(requests, 1)

    intercept, coefficients = 0.0, [0.0, 0.0, 1.0]
    if 0 < failures < requests:
        # Avoid target leakage: exclude each request's own label from its endpoint's statistics, as at scoring time.
        leave_one_out = join_lookup(counts, endpoints, ["endpoint"]).withColumn(
            "failures", F.expr("failures - label")
        )
        quantized = [
            F.rint(value * STEPS_PER_UNIT) / STEPS_PER_UNIT
            for value in _build_features(failure_rate, mean_steps)
        ]
        samples = leave_one_out.groupBy(
            F.array(*quantized).alias("point"), "label"
        ).agg(F.sum("count").alias("weight"))
        regression = LogisticRegression(
            weightCol="weight", regParam=1 / requests, tol=1e-5
        )
        model = regression.fit(
            samples.withColumn("features", array_to_vector(F.col("point")))
        )
        # Round to remove floating-point noise caused by summation order.
        intercept, *coefficients = (
            round(float(value), 6) for value in (model.intercept, *model.coefficients)
        )
    weights = [(intercept, coefficients, failure_rate, mean_steps)]
    return FailureModel(
        endpoints, create_literal_df(training.sparkSession, weights, WEIGHTS.schema)
    )


def score_failures(events: DataFrame, model: FailureModel) -> DataFrame:
    """Add the ``probability`` of a server error, predicted from endpoint and latency only."""
    weights = model.weights.first()
    terms = zip(
        _build_features(weights.failure_rate, weights.usual_steps),
        weights.coefficients,
        strict=True,
    )
    log_odds = weights.intercept + sum(
        feature * coefficient for feature, coefficient in terms
    )
    joined = join_lookup(
        events.withColumn("step", _latency_step()),
        model.endpoints,
        ["endpoint"],
        "left",
    )
    return joined.fillna(0, list(_SUM_EXPRESSIONS)).select(
        *events.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def evaluate_failure_model(scored: DataFrame, model: FailureModel) -> DataFrame:
    """Return one row with ROC AUC, the model's MSE, and the MSE of always predicting the training failure rate."""
    request_count = F.expr("sum(positives + negatives)")

    def mean_squared_error(pred_col: str) -> Column:
        return (
            F.expr(
                f"sum(positives * pow(1 - {pred_col}, 2) + negatives * pow({pred_col}, 2))"
            )
            / request_count
        )

    counts = count_labels_by_score(scored, "probability", "failed")
    return counts.withColumn("rate", model.weights.select("failure_rate").scalar()).agg(
        F.zeroifnull(request_count).alias("requests"),
        area_under_roc().alias("area_under_roc"),
        mean_squared_error("probability").alias("mean_squared_error"),
        mean_squared_error("rate").alias("constant_mean_squared_error"),
    )


def _latency_step() -> Column:
    """Bucket log latency into integer steps. A latency of 0 or less means unmeasured and returns null."""
    return F.floor(F.ln("latency_ms") * STEPS_PER_UNIT)


def _build_features(failure_rate: float, mean_steps: float) -> list[Column]:
    smoothed_count = F.col("requests") + PRIOR_REQUESTS
    smoothed_mean = (F.col("steps") + PRIOR_REQUESTS * mean_steps) / smoothed_count
    rate = (F.col("failures") + PRIOR_REQUESTS * failure_rate) / smoothed_count
    return [
        F.coalesce("step", smoothed_mean) / STEPS_PER_UNIT,
        smoothed_mean / STEPS_PER_UNIT,
        F.ln(rate / (1 - rate)),
    ]
