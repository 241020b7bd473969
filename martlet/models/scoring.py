"""Incremental scoring of new orders with previously trained and stored models.

Each order is scored once, using the data available when it is first seen. The prediction is never
updated, so it can later be compared with the actual outcome.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.terms import is_low_score
from martlet.models.linear import LinearModel
from martlet.models.predictions import (
    DEFAULT_CUTOFF,
    DELIVERY_DAYS,
    LOW_REVIEW,
    delivery_days,
    delivery_observations,
    review_observations,
)
from martlet.operators.joins import lookup_join
from martlet.plans.star import DerivedStar, Star
from martlet.session import run_concurrently
from martlet.sources.catalog import DELIVERED, PURCHASED
from martlet.sources.extracts import Extracts
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Warehouse

ORDER_SCORES_TABLE = "order_scores"

_RUN_COUNT_KEY = "scoring_runs"
_OBSERVATION_BUILDERS = {
    DELIVERY_DAYS: delivery_observations,
    LOW_REVIEW: review_observations,
}


def train_order_models(
    star: Star, warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train and store the delivery-days and low-review models on purchases before ``cutoff``."""
    with warehouse.transaction() as txn:

        def train(model: LinearModel) -> None:
            training_data = _OBSERVATION_BUILDERS[model](star).filter(
                F.to_date(PURCHASED) < cutoff
            )
            model.train(txn, materialize(training_data))

        run_concurrently(
            warehouse.spark, (partial(train, model) for model in _OBSERVATION_BUILDERS)
        )


def score_new_orders(
    star: Star, warehouse: Warehouse, since: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Append scores for unscored orders purchased on or after ``since``, and return all scores.

    Does not train. Raises ``MissingModelError`` if either model is missing from the warehouse.
    """
    with warehouse.transaction() as txn:

        def predict(model: LinearModel, output_col: str) -> DataFrame:
            new_orders = _OBSERVATION_BUILDERS[model](star).filter(
                F.to_date(PURCHASED) >= since
            )
            if txn.has(ORDER_SCORES_TABLE):
                new_orders = lookup_join(
                    new_orders, txn.read(ORDER_SCORES_TABLE), ["order_id"], "left_anti"
                )
            return model.predict(txn, new_orders).selectExpr(
                "order_id", f"prediction AS {output_col}"
            )

        delivery_predictions = predict(DELIVERY_DAYS, "predicted_days")
        review_predictions = predict(LOW_REVIEW, "low_probability")
        run_no = F.lit(txn.next_number(_RUN_COUNT_KEY)).alias("scored_in_run")
        scores = delivery_predictions.join(review_predictions, "order_id").select(
            "order_id", run_no, "predicted_days", "low_probability"
        )
        txn.append(ORDER_SCORES_TABLE, scores)
    return txn.read(ORDER_SCORES_TABLE)


def query_score_new_orders(
    spark: SparkSession, folder: str, run_days: Sequence[date] = (date(2023, 12, 1),)
) -> DataFrame:
    """Score on each of ``run_days``, then on all data, and return predictions with actuals."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    train_order_models(DerivedStar(extracts.before(DEFAULT_CUTOFF)), warehouse)
    for day in run_days:
        score_new_orders(DerivedStar(extracts.before(day)), warehouse)
    star = DerivedStar(extracts)
    actuals = star.orders("order_id", PURCHASED, DELIVERED, "review_score").select(
        "order_id", delivery_days().alias("actual_days"), is_low_score().alias("is_low")
    )
    return score_new_orders(star, warehouse).join(actuals, "order_id", "left")
