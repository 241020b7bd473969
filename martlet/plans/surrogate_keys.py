"""Integer surrogate keys for dimension rows. A key never changes once assigned."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.frames import union_all
from martlet.operators.joins import lookup_join
from martlet.plans.star import DerivedStar, Star
from martlet.plans.tables import DIMENSIONS, FACT, Table
from martlet.session import run_concurrently
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Transaction, Warehouse

KEYED_FACT_TABLE = "fact_order_items_keyed"

# Used in the keyed fact table when an id is null or missing from its dimension. Real keys are positive.
UNKNOWN_MEMBER_KEY = 0

# New ids are numbered independently within each hash bucket, so no single task processes them all.
_HASH_BUCKETS = 65_536


def key_map_name(dimension: Table) -> str:
    """Return the name of the table that maps the dimension's business ids to surrogate keys."""
    return f"{dimension.name}_keys"


def extend_key_maps(extracts: Extracts, warehouse: Warehouse) -> None:
    """Assign surrogate keys to new business ids in all four dimensions, in one transaction."""
    with warehouse.transaction() as changes:
        run_no = changes.next_number("key_runs")
        jobs = (
            partial(_extend_key_map, changes, extracts, table, run_no)
            for table in DIMENSIONS
        )
        run_concurrently(warehouse.spark, jobs)


def read_key_maps(warehouse: Warehouse) -> DataFrame:
    """Return the union of the four published key maps, tagged with a ``dimension`` column."""
    snapshot = warehouse.snapshot()
    return union_all(
        snapshot.read(key_map_name(table)).withColumn("dimension", F.lit(table.name))
        for table in DIMENSIONS
    )


def generate_surrogate_keys(ids: DataFrame, after: int) -> DataFrame:
    """Assign each distinct ``business_id`` a unique ``surrogate_key`` greater than ``after``.

    Ids are hashed into buckets whose key sequences interleave. Keys are deterministic for a given
    set of ids, so task retries reproduce them, and nearly contiguous once the buckets fill up.
    """
    bucket = F.pmod(F.xxhash64("business_id"), _HASH_BUCKETS)
    index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("business_id"))
        .cast("bigint")
        - 1
    )
    return ids.select(
        "business_id",
        (index * _HASH_BUCKETS + bucket + (after + 1)).alias("surrogate_key"),
    )


def _extend_key_map(
    changes: Transaction, extracts: Extracts, dimension: Table, run_no: int
) -> None:
    name = key_map_name(dimension)
    ids = extracts.keyed(dimension.source, *dimension.key).select(*dimension.key)
    new_ids = ids.toDF("business_id").distinct()
    max_key = 0
    if changes.has(name):
        existing_keys = changes.read(name)
        new_ids = new_ids.join(existing_keys, "business_id", "left_anti")
        max_key = existing_keys.agg(F.max("surrogate_key")).first()[0] or 0
    changes.append(
        name,
        generate_surrogate_keys(new_ids, max_key).withColumn(
            "loaded_in_run", F.lit(run_no)
        ),
    )


def publish_keyed_fact(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the keyed fact table, a copy of the fact with a surrogate key for each dimension.

    Key maps are read from ``warehouse``. ``customer_key`` is added for ``customer_id``, and so on.
    """
    snapshot = warehouse.snapshot()
    fact = star.table(FACT)
    key_columns = {
        table: table.key[0].removesuffix("_id") + "_key" for table in DIMENSIONS
    }
    for table, key_column in key_columns.items():
        key_map = snapshot.read(key_map_name(table)).select(
            "business_id", "surrogate_key"
        )
        fact = lookup_join(fact, key_map.toDF(*table.key, key_column), table.key)
    added_columns = list(key_columns.values())
    keyed_fact = fact.select(*FACT.columns, *added_columns).fillna(
        UNKNOWN_MEMBER_KEY, added_columns
    )
    return warehouse.publish(KEYED_FACT_TABLE, keyed_fact)


def query_publish_keyed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with surrogate keys for its four dimensions, using 0 for unknown ids."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    extend_key_maps(extracts, warehouse)
    return publish_keyed_fact(DerivedStar(extracts), warehouse)
