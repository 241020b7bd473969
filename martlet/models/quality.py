"""Single-row reports of model evaluation metrics on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.numbers import ratio, sum_or_zero
from martlet.operators.ordered import with_running_totals, slice_by_range
from martlet.storage.warehouse import Transaction

log = logging.getLogger(__name__)


def quality_table_name(model_name: str) -> str:
    """Return the name of the table that stores a model's quality report."""
    return f"{model_name}_quality"


def publish_quality_report(
    txn: Transaction, model_name: str, report: DataFrame
) -> None:
    """Write the report to the model's quality table and log it."""
    stored_df = txn.replace(quality_table_name(model_name), report)
    if log.isEnabledFor(logging.INFO):
        log.info("%s on held-out data: %s", model_name, stored_df.first().asDict())


def build_mae_report(train_df: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``prediction`` and of a training-median baseline."""
    label = F.col("label").cast("double")

    def compute_mae(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - label))

    median = _median(train_df.select(label.alias("value")).dropna()).scalar()
    return scored.withColumn("median", median).agg(
        F.count(label).alias("examples"),
        compute_mae("prediction").alias("mean_absolute_error"),
        compute_mae("median").alias("baseline_error"),
    )


def build_auc_report(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the ``prediction`` probability against the boolean ``label``."""
    label = F.col("label")
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    label_counts = scored.groupBy("prediction").agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    negatives_ranked_below = F.col("running_negatives") - negatives / 2
    partitioned_df = slice_by_range(label_counts, "prediction")
    return with_running_totals(partitioned_df, [], ["prediction"], "negatives").agg(
        sum_or_zero(positives + negatives).alias("examples"),
        ratio(F.sum(positives * negatives_ranked_below), n_pairs).alias(
            "area_under_roc"
        ),
    )


def _median(df: DataFrame) -> DataFrame:
    """Compute the exact median of ``value``, averaging the two middle values for an even count."""
    histogram = slice_by_range(df.groupBy("value").count(), "value")
    return (
        with_running_totals(histogram, [], ["value"], "count")
        .filter("total_count BETWEEN 2 * (running_count - count) AND 2 * running_count")
        .agg(F.avg("value"))
    )
