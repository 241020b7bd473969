"""Predict low review scores, delivery times and freight costs.

Each job trains and stores a model on the orders purchased before a cutoff date. It then scores the
held-out orders, those purchased on or after the cutoff, with the stored model and publishes the
predictions with a quality report that compares them to the actual outcomes.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import SECONDS_PER_DAY, elapsed_seconds, seconds_between
from martlet.functions.numbers import clip_at_zero
from martlet.functions.terms import is_canceled, is_low_score
from martlet.models.linear import LOG_LINEAR, LOGISTIC, LinearModel
from martlet.models.quality import (
    build_mae_report,
    publish_quality_report,
    build_auc_report,
)
from martlet.plans.star import Star
from martlet.sources.catalog import DELIVERED, ESTIMATED, PURCHASED, SHIPPED
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Warehouse

DEFAULT_CUTOFF = date(2023, 10, 1)

_STATE_COLUMNS = ("seller_state", "customer_state")
_DIMENSION_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")


def _review_features() -> dict[str, Column]:
    status = F.col("order_status")
    delay = F.max("delay_days")
    return {
        "undelivered": F.max("undelivered"),
        "unshipped": F.max("unshipped"),
        "called_off": F.max(is_canceled()),
        "stuck": F.max(status.isin("invoiced", "processing")),
        "said_delivered": F.max(status == "delivered"),
        "late": delay >= 1,
        "lateness": F.log(F.least(F.greatest(delay, F.lit(1)), F.lit(30))),
        "size": F.log(F.count("*")),
        "first_seller": F.min_by("seller_id_effect", "order_item_id"),
        "worst_seller": F.max("seller_id_effect"),
        "mean_seller": F.avg("seller_id_effect"),
    }


def _delivery_features() -> dict[str, Column]:
    promised_days = F.max("promised_days")
    return {
        "promised": F.log1p(promised_days),
        "unpromised": F.isnull(promised_days),
        "first_route": F.min_by("route_effect", "order_item_id"),
        "slowest_route": F.max("route_effect"),
        "mean_route": F.avg("route_effect"),
        "first_seller": F.min_by("seller_id_effect", "order_item_id"),
        "slowest_seller": F.max("seller_id_effect"),
        "within_state": F.min(_is_same_state()),
    }


def _freight_features() -> dict[str, Column]:
    log_weight = F.col("heaviness")
    log_volume = F.col("bulk")
    route_effect = F.col("route_effect")
    return {
        "heaviness": log_weight,
        "heaviness_squared": log_weight * log_weight,
        "unweighed": F.isnull(log_weight),
        "bulk": log_volume,
        "bulk_if_unweighed": F.when(F.isnull(log_weight), log_volume),
        "unmeasured": F.isnull(log_volume),
        "worth": F.log1p(clip_at_zero("price")),
        "distance": route_effect,
        "heavy_distance": log_weight * route_effect,
        "origin": F.col("seller_state_effect"),
        "destination": F.col("customer_state_effect"),
        "within_state": _is_same_state(),
    }


LOW_REVIEW = LinearModel(
    "low_review",
    key=("order_id",),
    ids=("seller_id",),
    features=_review_features,
    family=LOGISTIC,
)
DELIVERY_DAYS = LinearModel(
    "delivery_days",
    key=("order_id",),
    ids=("seller_id", "route"),
    features=_delivery_features,
    family=LOG_LINEAR,
)
ITEM_FREIGHT = LinearModel(
    "item_freight",
    key=("order_id", "order_item_id"),
    ids=("route", *_STATE_COLUMNS),
    features=_freight_features,
    family=LOG_LINEAR,
    is_grouped=False,
)


def review_observations(star: Star) -> DataFrame:
    """Return the item-level observations for the ``LOW_REVIEW`` model."""
    base_cols = ("order_id", "order_item_id", "seller_id", "order_status", PURCHASED)
    return star.items(*base_cols, SHIPPED, DELIVERED, ESTIMATED, "review_score").select(
        *base_cols,
        is_low_score().alias("label"),
        F.isnull(DELIVERED).alias("undelivered"),
        F.isnull(SHIPPED).alias("unshipped"),
        (seconds_between(ESTIMATED, DELIVERED) / SECONDS_PER_DAY).alias("delay_days"),
    )


def delivery_days() -> Column:
    """Return days from purchase to delivery, or null if delivery is missing or precedes purchase."""
    return elapsed_seconds(PURCHASED, DELIVERED) / SECONDS_PER_DAY


def delivery_observations(star: Star) -> DataFrame:
    """Return the item-level observations for the ``DELIVERY_DAYS`` model."""
    base_cols = ("order_id", "order_item_id", "seller_id", *_STATE_COLUMNS, PURCHASED)
    promised_days = seconds_between(PURCHASED, ESTIMATED) / SECONDS_PER_DAY
    return star.items(*base_cols, DELIVERED, ESTIMATED).select(
        *base_cols,
        delivery_days().alias("label"),
        _route().alias("route"),
        _null_if_out_of_range(promised_days, up_to=365).alias("promised_days"),
    )


def predict_low_review(
    star: Star, warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each held-out order's probability of a review score of 2 or less.

    Uses delivery and seller features.
    """
    scored = _train_and_score(LOW_REVIEW, review_observations(star), warehouse, cutoff)
    return scored.selectExpr(
        "order_id", "prediction AS low_probability", "label AS is_low"
    )


def predict_delivery_days(
    star: Star, warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict days to delivery for each held-out order, using only data known at purchase time."""
    scored = _train_and_score(
        DELIVERY_DAYS, delivery_observations(star), warehouse, cutoff
    )
    return scored.selectExpr(
        "order_id", "prediction AS predicted_days", "label AS actual_days"
    )


def predict_item_freight(
    star: Star, warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each held-out order item's freight cost from its weight, volume, price and route."""
    base_cols = ("order_id", "order_item_id", "price", *_STATE_COLUMNS, PURCHASED)
    weight_kg = _null_if_out_of_range(F.col("product_weight_g"), up_to=100_000) / 1000
    volume_litres = (
        math.prod(
            _null_if_out_of_range(F.col(dim), up_to=500) for dim in _DIMENSION_COLUMNS
        )
        / 1000
    )
    observations = star.items(
        *base_cols, *_DIMENSION_COLUMNS, "product_weight_g", "freight_value"
    ).select(
        *base_cols,
        F.col("freight_value").alias("label"),
        _route().alias("route"),
        F.log1p(weight_kg).alias("heaviness"),
        F.log1p(volume_litres).alias("bulk"),
    )
    return _train_and_score(ITEM_FREIGHT, observations, warehouse, cutoff).selectExpr(
        *ITEM_FREIGHT.key, "prediction AS predicted_freight", "label AS freight_value"
    )


def _route() -> Column:
    return F.concat("seller_state", F.lit(" to "), "customer_state")


def _is_same_state() -> Column:
    return F.col("seller_state") == F.col("customer_state")


def _null_if_out_of_range(value: Column, up_to: int) -> Column:
    """Treat implausible values as missing by returning null outside ``(0, up_to]``."""
    return F.when((value > 0) & (value <= up_to), value)


def _train_and_score(
    model: LinearModel, observations: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    observations = materialize(observations)
    is_before_cutoff = F.to_date(PURCHASED) < cutoff
    train_df = observations.filter(is_before_cutoff)
    test_df = observations.filter(~is_before_cutoff)
    with warehouse.transaction() as txn:
        model.train(txn, train_df)
        scored = txn.replace(f"{model.name}_predictions", model.predict(txn, test_df))
        if model.family is LOGISTIC:
            publish_quality_report(txn, model.name, build_auc_report(scored))
        else:
            train_labels = train_df.select(*model.key, "label").distinct()
            publish_quality_report(
                txn, model.name, build_mae_report(train_labels, scored)
            )
    return scored


def query_predict_low_review(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which recent orders are likely to get a low review score, so support can step in."""
    return predict_low_review(Star.derived(spark, folder), Warehouse.temporary(spark))


def query_predict_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual days to delivery for recent orders."""
    return predict_delivery_days(
        Star.derived(spark, folder), Warehouse.temporary(spark)
    )


def query_predict_item_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and charged freight for recent items, for quoting and imputation."""
    return predict_item_freight(Star.derived(spark, folder), Warehouse.temporary(spark))
