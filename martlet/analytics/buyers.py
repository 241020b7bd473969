"""Buyer analytics: cohort retention, RFM scoring and identity resolution."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.functions.dates import month_index, month_start
from martlet.functions.numbers import MONEY, sum_or_zero
from martlet.operators.graph import find_component_roots
from martlet.operators.joins import lookup_join
from martlet.operators.ordered import exact_quantiles
from martlet.plans.star import Star
from martlet.sources.catalog import CUSTOMERS, PURCHASED
from martlet.sources.extracts import Extracts
from martlet.storage.scratch import materialize

_QUINTILES = {f"cut_{fifths}": Fraction(fifths, 5) for fifths in range(1, 5)}


def _purchases(star: Star) -> DataFrame:
    orders = star.orders("customer_unique_id", PURCHASED, "payment_value")
    return orders.filter(all_not_null("customer_unique_id", PURCHASED))


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts, defined by first purchase month."""
    # Both windows have one row per month in each partition, regardless of order or cohort volume.
    buyer_window = Window.partitionBy("customer_unique_id")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        _purchases(star)
        .groupBy("customer_unique_id", month_start(PURCHASED).alias("month"))
        .agg(F.sum("payment_value").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(buyer_window))
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_buyers"), sum_or_zero("revenue").alias("revenue")
        )
        .withColumn("cohort_size", F.max("active_buyers").over(cohort_window))
        .select(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
            "cohort_size",
            "active_buyers",
            (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
            F.col("revenue").cast(MONEY),
        )
    )


def buyer_activity(star: Star) -> DataFrame:
    """Return each buyer's ``orders`` count, ``spend`` and ``recency_days`` since their last order.

    Recency is relative to the latest purchase by any buyer. The aggregate is materialized for reuse.
    """
    buyers = materialize(
        _purchases(star)
        .groupBy("customer_unique_id")
        .agg(
            F.unix_date(F.to_date(F.max(PURCHASED))).alias("last_day"),
            F.count("*").alias("orders"),
            sum_or_zero("payment_value").cast(MONEY).alias("spend"),
        )
    )
    latest_day = buyers.agg(F.max("last_day")).first()[0] or 0
    recency_days = (latest_day - F.col("last_day")).alias("recency_days")
    return buyers.select("customer_unique_id", recency_days, "orders", "spend")


def rfm_scores(star: Star) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend.

    A buyer gains a point for each full 20% of buyers that rank strictly lower. This equals the
    number of exact quintile cutoffs the buyer exceeds, so twelve cutoffs replace three global ranks.
    """
    buyers = buyer_activity(star)
    # The metric behind each score, as an integer where higher is better.
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "spend_score": (F.col("spend") * 100).cast("bigint"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(F.count("*").alias("frequency"))
    )
    quintiles = exact_quantiles(histogram, ["score"], "merit", _QUINTILES)
    cutoffs = {name: values for name, *values in quintiles.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            F.lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def resolve_identities(extracts: Extracts) -> DataFrame:
    """Resolve customer records to persons by linking shared buyer ids transitively.

    Each record is represented by its smallest buyer id. Only records with multiple buyer ids add
    edges, so the iterative connected components step runs on those few instead of all customers.
    """
    customers = extracts.keyed(CUSTOMERS, "customer_unique_id")
    id_pairs = materialize(
        customers.selectExpr("customer_id", "customer_unique_id AS buyer").distinct()
    )
    records = id_pairs.groupBy("customer_id").agg(
        F.min("buyer").alias("node"), F.count("buyer").alias("buyers")
    )
    edges = lookup_join(
        id_pairs.dropna(), records.filter("buyers > 1"), ["customer_id"], "inner"
    )
    roots = find_component_roots(edges, "buyer", "node")

    # A record with no buyer id is treated as a separate person.
    resolved = lookup_join(records, roots, ["node"]).select(
        "customer_id",
        F.isnotnull("node").alias("has_buyer"),
        F.coalesce("root", "node", "customer_id").alias("root"),
    )
    person_keys = ["has_buyer", "root"]
    merged_id_counts = (
        roots.withColumn("has_buyer", F.lit(True)).groupBy(person_keys).count()
    )
    persons = (
        resolved.groupBy(person_keys)
        .agg(
            F.min("customer_id").alias("person_id"),
            F.count("*").alias("customer_records"),
        )
        .join(merged_id_counts, person_keys, "left")
        .withColumn("buyer_ids", F.col("has_buyer").cast("int") + F.zeroifnull("count"))
    )
    return lookup_join(resolved, persons, person_keys).select(
        "customer_id", "person_id", "customer_records", "buyer_ids"
    )


def query_buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of new buyers."""
    return cohort_retention(Star.derived(spark, folder))


def query_buyer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer."""
    return rfm_scores(Star.derived(spark, folder))


def query_resolve_buyer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer record to a person id, for an accurate count of unique customers."""
    return resolve_identities(Extracts.from_parquet(spark, folder))
