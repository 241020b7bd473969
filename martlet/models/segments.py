"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.analytics.buyers import buyer_activity
from martlet.functions.numbers import clip_at_zero
from martlet.plans.star import Star
from martlet.storage.warehouse import Warehouse

SEGMENTS_TABLE = "buyer_segments"
CENTRES_TABLE = "buyer_segment_centres"

# Maps each standardized feature to its source column.
_FEATURE_COLUMNS = {
    "recency_z": "recency_days",
    "orders_z": "orders",
    "spend_z": "spend",
}
_SEED = 1


def cluster_buyers(star: Star, warehouse: Warehouse, segments: int = 5) -> DataFrame:
    """Publish every buyer's k-means segment, and each segment's centroid and size."""
    features = _standardize_features(buyer_activity(star))
    if features.isEmpty():
        assignments = features.withColumn("segment", F.lit(0))
    else:
        vectors = VectorAssembler(
            inputCols=list(_FEATURE_COLUMNS), outputCol="features"
        ).transform(features)
        model = KMeans(k=segments, seed=_SEED, tol=1e-2, predictionCol="segment").fit(
            vectors
        )
        assignments = model.transform(vectors).drop("features")
    with warehouse.transaction() as txn:
        buyer_segments = txn.replace(SEGMENTS_TABLE, assignments)
        centroids = buyer_segments.groupBy("segment").agg(
            F.count("*").alias("buyers"),
            *(F.avg(feature).alias(feature) for feature in _FEATURE_COLUMNS)
        )
        txn.replace(CENTRES_TABLE, centroids)
    return buyer_segments


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Log-transform the RFM features to dampen reseller outliers, then convert them to z-scores."""
    log_features = {
        feature: F.log1p(clip_at_zero(source_col))
        for feature, source_col in _FEATURE_COLUMNS.items()
    }
    stats = buyers.agg(
        *(
            F.struct(
                F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value)
            ).alias(feature)
            for feature, value in log_features.items()
        )
    ).first()

    def standardize(feature: str) -> Column:
        mean, stddev, has_variance = stats[feature]
        return (log_features[feature] - mean) / stddev if has_variance else F.lit(0.0)

    return buyers.select(
        "customer_unique_id",
        *(standardize(feature).alias(feature) for feature in _FEATURE_COLUMNS)
    )


def query_cluster_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's standardized recency, order count and spend, and one of five segments."""
    return cluster_buyers(Star.derived(spark, folder), Warehouse.temporary(spark))
