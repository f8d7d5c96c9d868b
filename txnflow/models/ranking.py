"""Exact ROC AUC computation for binary classification scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.ordering import with_running_aggregates, with_sequence


def count_labels_by_score(
    scored: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, and lower-scoring negatives as ``negatives_below``."""
    positives = F.count_if(label_col).alias("positives")
    negatives = F.count_if(~F.col(label_col)).alias("negatives")
    counts = with_sequence(
        scored.groupBy(score_col).agg(positives, negatives), [score_col]
    )
    return with_running_aggregates(
        counts, [], sums={"negatives_below": F.col("negatives")}
    )


def area_under_roc() -> Column:
    """Aggregate ``count_labels_by_score`` into the probability that a positive outranks a negative. Ties count half."""
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(
        F.expr("sum(positives * (negatives_below + negatives / 2))"), pair_count
    )
