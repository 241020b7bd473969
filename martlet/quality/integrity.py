"""Referential integrity checks between the fact table and its dimensions, with revenue impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numbers import MONEY, money_sum, sum_or_zero
from martlet.operators.frames import from_records, union_all
from martlet.operators.joins import lookup_join
from martlet.plans.dimensions import deduplicate_source
from martlet.plans.star import DerivedStar, Star
from martlet.plans.tables import DIMENSIONS
from martlet.sources.catalog import CATEGORY_NAMES, PRODUCTS
from martlet.sources.extracts import Extracts


def check_references(star: Star) -> DataFrame:
    """For each dimension, count items with matched, null or orphaned keys, and unreferenced rows.

    The fact table's four foreign keys are unpivoted, unioned with the dimension keys and aggregated
    by id, so the fact table is scanned once and no join is needed.
    """
    dim_names = [table.name for table in DIMENSIONS]
    foreign_keys = (
        star.items(*(table.key[0] for table in DIMENSIONS), "payment_value")
        .toDF(*dim_names, "payment_value")
        .unpivot("payment_value", dim_names, "dimension", "id")
    )
    dim_keys = (
        star.table(table, *table.key)
        .toDF("id")
        .withColumns({"dimension": F.lit(table.name), "entry": F.lit(True)})
        for table in DIMENSIONS
    )
    key_stats = (
        union_all([foreign_keys, *dim_keys])
        .groupBy("dimension", "id")
        .agg(
            F.count_if(F.isnull("entry")).alias("items"),
            (F.count("entry") > 0).alias("is_known"),
            F.sum("payment_value").alias("revenue"),
        )
    )

    # Seed rows affect no totals but ensure one output row per dimension when all tables are empty.
    seed_rows = from_records(
        foreign_keys.sparkSession,
        [{"dimension": n} for n in dim_names],
        "dimension STRING",
    )
    is_known = F.col("is_known")
    is_orphan = ~is_known & F.isnotnull("id")
    return (
        union_all([key_stats, seed_rows])
        .groupBy("dimension")
        .agg(
            sum_or_zero("items", where=is_known).alias("matched_items"),
            sum_or_zero("items", where=F.isnull("id")).alias("null_items"),
            sum_or_zero("items", where=is_orphan).alias("orphan_items"),
            F.count_if(is_orphan).alias("orphan_ids"),
            F.count_if(F.col("items") == 0).alias("unused_rows"),
            sum_or_zero("revenue", where=~is_known).cast(MONEY).alias("lost_revenue"),
        )
    )


def untranslated_categories(extracts: Extracts) -> DataFrame:
    """Return source categories that become null in the product dimension, with reason and sales."""
    products = deduplicate_source(extracts, PRODUCTS, "product_category_name")
    translations = deduplicate_source(extracts, CATEGORY_NAMES).withColumn(
        "is_listed", F.lit(True)
    )
    sales = (
        DerivedStar(extracts)
        .items("product_id", "payment_value")
        .groupBy("product_id")
        .agg(F.count("*").alias("items"), F.sum("payment_value").alias("revenue"))
    )
    reason = (
        F.when(F.isnull("product_category_name"), "no_category")
        .when(F.col("is_listed"), "no_translation")
        .otherwise("not_listed")
    )
    return (
        lookup_join(products, translations, CATEGORY_NAMES.key)
        .filter("product_category_name_english IS NULL")
        .join(sales, "product_id", "left")
        .groupBy(
            F.col("product_category_name").alias("local_name"), reason.alias("reason")
        )
        .agg(
            F.count("*").alias("products"),
            sum_or_zero("items").alias("items"),
            money_sum("revenue").alias("revenue"),
        )
    )


def query_check_star_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item count and revenue that reports silently lose to unmatched keys, per dimension."""
    return check_references(Star.derived(spark, folder))


def query_untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Break down sales in the null category by untranslated source category name."""
    return untranslated_categories(Extracts.from_parquet(spark, folder))
