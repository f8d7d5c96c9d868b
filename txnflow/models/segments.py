"""Account segmentation using k-means on payment frequency and amount."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import is_finite
from txnflow.sources.caching import cached
from txnflow.sources.literals import create_literal_df
from txnflow.sources.table import Table

FEATURES = ("log_count", "mean_log_amount")
NUM_SEGMENTS = 4
# Grid cell width in standard deviations. Accounts in the same cell are clustered as one weighted point.
CELL_WIDTH = 0.01
MAX_STARTS = 5
# K-means initialization depends on partitioning, so fix the partition count for reproducibility.
FIT_PARTITIONS = 4

SEGMENT_MODEL = Table(
    "segment_model",
    "segment int, centre array<double>, mean array<double>, deviation array<double>",
    key=("segment",),
)


def build_account_features(payments: DataFrame) -> DataFrame:
    """Compute the log count and mean log amount of each account's positive payments."""
    return (
        payments.filter(
            F.isnotnull("account_id") & is_finite("amount") & (F.col("amount") > 0)
        )
        .groupBy("account_id")
        .agg(
            F.ln(F.count("*")).alias("log_count"),
            F.avg(F.ln("amount")).alias("mean_log_amount"),
        )
    )


def fit_segments(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit k-means and return each segment's centre and scaling parameters, numbered by ascending mean log amount."""
    moments = features.agg(
        *(F.array(*map(agg_func, FEATURES)) for agg_func in (F.avg, F.stddev_pop))
    ).first()
    if None in moments[0]:
        return create_literal_df(features.sparkSession, [], SEGMENT_MODEL.schema)
    # Round to remove floating-point noise caused by summation order.
    means = [round(value, 9) for value in moments[0]]
    stddevs = [round(value, 9) or 1.0 for value in moments[1]]
    points = features.select(
        *(
            axis.alias(name)
            for axis, name in zip(
                _standardize_features(means, stddevs), "xy", strict=True
            )
        )
    )

    centres = _fit_kmeans(
        points, [F.floor(F.col(axis) / CELL_WIDTH) for axis in "xy"], num_segments
    )
    if len(centres) < num_segments:
        centres = _fit_kmeans(points, [F.col("x"), F.col("y")], num_segments)
    mean_amounts = (
        points.groupBy(_nearest_centre_index([F.col("x"), F.col("y")], centres))
        .agg(F.avg("y"))
        .collect()
    )
    sorted_centres = [
        centres[index] for index, _ in sorted(mean_amounts, key=lambda row: row[::-1])
    ]
    rows = [
        (segment_id, centre, means, stddevs)
        for segment_id, centre in enumerate(sorted_centres)
    ]
    return create_literal_df(features.sparkSession, rows, SEGMENT_MODEL.schema)


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` whose centre is nearest."""
    rows = sorted(model.collect())
    if not rows:
        return features.withColumn("segment", F.lit(None).cast("int"))
    point = _standardize_features(rows[0].mean, rows[0].deviation)
    return features.withColumn(
        "segment", _nearest_centre_index(point, [row.centre for row in rows])
    )


def _nearest_centre_index(point: list[Column], centres: list[list[float]]) -> Column:
    """Return the index of the centre nearest to ``point``."""
    distances = F.array(*(F.hypot(point[0] - x, point[1] - y) for x, y in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    ]


def _fit_kmeans(
    points: DataFrame, cell_keys: list[Column], k: int
) -> list[list[float]]:
    """Return the non-empty cluster centres, retrying with new seeds while a fit explains under half the variance."""
    cells = (
        points.groupBy(*cell_keys)
        .agg(
            F.array(*(F.round(F.avg(axis), 9) for axis in "xy")).alias("point"),
            F.count("*").alias("accounts"),
        )
        .repartition(FIT_PARTITIONS, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "point", "accounts")
    )
    candidates = []
    with cached(cells):
        total_sum_of_squares = cells.agg(
            F.expr("sum(accounts * (pow(point[0], 2) + pow(point[1], 2)))")
        ).first()[0]
        for seed in range(MAX_STARTS):
            model = KMeans(
                k=k, weightCol="accounts", seed=seed, initSteps=3, maxIter=200, tol=1e-3
            ).fit(cells)
            centres, cost = _get_nonempty_centres(model), model.summary.trainingCost
            candidates.append((-len(centres), cost, centres))
            if len(centres) == k and cost <= total_sum_of_squares / 2:
                break
    return min(candidates)[-1]


def _get_nonempty_centres(model: KMeansModel) -> list[list[float]]:
    sizes = model.summary.clusterSizes
    return [
        centre.tolist()
        for index, centre in enumerate(model.clusterCenters())
        if sizes[index]
    ]
