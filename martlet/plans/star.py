"""Read interface to the star schema, either stored in a warehouse or derived from extracts.

A report requests columns at a given grain, and only the tables that contain those columns are
joined::

    star.items("seller_state", "payment_value")
    star.orders("customer_state", items=F.count("*"))
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.errors import MartletError
from martlet.functions.values import TEXT
from martlet.operators.changes import pack_stored_columns, classify_against_stored
from martlet.operators.frames import union_all
from martlet.operators.joins import lookup_join, salted_lookup
from martlet.operators.sizing import find_hot_keys
from martlet.plans.dimensions import build_dimension, deduplicate_by_key
from martlet.plans.rollups import ROLLUPS, build_order_rollups
from martlet.plans.tables import (
    DIM_CUSTOMERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIMENSIONS,
    FACT,
    ORDER_LEVEL_COLUMNS,
    Table,
)
from martlet.sources.catalog import ORDER_ITEMS, find_column, get_column_aliases
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Warehouse

MAX_ROWS_PER_ORDER = 50_000


class MissingColumnError(MartletError):
    """Raised when a stored table has neither a required column nor any of its aliases."""


class Star(ABC):
    """Read access to the five star schema tables and their joins."""

    @staticmethod
    def stored(warehouse: Warehouse) -> StoredStar:
        """Return a snapshot of the latest published star schema, unaffected by later loads."""
        return StoredStar(warehouse.snapshot().read)

    @staticmethod
    def derived(spark: SparkSession, folder: str) -> DerivedStar:
        """Return the star schema that loading the Parquet extracts in ``folder`` would produce."""
        return DerivedStar(Extracts.from_parquet(spark, folder))

    @abstractmethod
    def table(self, table: Table, *columns: str) -> DataFrame:
        """Return the given ``columns`` of a table, or all columns by default."""

    @abstractmethod
    def items(self, *columns: str) -> DataFrame:
        """Return one row per item, with ``columns`` from the fact table or any dimension.

        If a foreign key has no match in its dimension, that dimension's columns are null.
        """

    @abstractmethod
    def orders(self, *columns: str, **measures: Column) -> DataFrame:
        """Return one row per order that has items, to avoid double-counting payments and scores.

        ``columns`` are order or customer columns; ``measures`` are aggregates over the order's
        items, each aliased to its keyword. If items have conflicting order-level values, those of
        the item with the highest ``order_item_id`` are used.
        """

    @abstractmethod
    def items_with_order_value(self, column: str, *columns: str) -> DataFrame:
        """Return ``items(*columns)`` plus the order-level ``column``, aliased to ``order_value``.

        The value is resolved as in ``orders``. ``columns`` must include ``order_id``.
        """

    @abstractmethod
    def items_agree_on(self, *columns: str) -> bool:
        """Return whether these order-level ``columns`` are consistent across each order's items.

        They can differ after multiple loads, when a late-arriving item gets newer values than the
        items already stored.
        """

    def order_values(self, column: str) -> DataFrame:
        """Return all values of an order-level ``column`` across items, possibly with duplicates."""
        return self.items(column)

    def _describe(
        self, df: DataFrame, dimensions: Sequence[Table], columns: Collection[str]
    ) -> DataFrame:
        for dimension in dimensions:
            if attributes := _intersect_columns(dimension.attributes, columns):
                df = lookup_join(
                    df,
                    self.table(dimension, *dimension.key, *attributes),
                    dimension.key,
                )
        return df


class StoredStar(Star):
    """A star schema backed by stored tables, which are loaded by name through ``read``.

    Columns stored under a legacy name are aliased to their current name.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = cache(read)

    def spelling(self, table: Table, column: str) -> str:
        """Return the stored name of ``column``, preferring the current name to the legacy one."""
        if stored_name := find_column(column, self._read(table.name).columns):
            return stored_name
        raise MissingColumnError(
            f"{table.name} has no column {' or '.join(get_column_aliases(column))}"
        )

    def table(self, table: Table, *columns: str) -> DataFrame:
        return self._read(table.name).selectExpr(
            *(
                f"{self.spelling(table, name)} AS {name}"
                for name in columns or table.columns
            )
        )

    def items(self, *columns: str) -> DataFrame:
        items = self.table(
            FACT, *_intersect_columns(FACT.columns, _with_dimension_keys(columns))
        )
        return self._describe(items, DIMENSIONS, columns).selectExpr(*columns)

    def orders(self, *columns: str, **measures: Column) -> DataFrame:
        order_columns = _intersect_columns(
            ORDER_LEVEL_COLUMNS, _with_dimension_keys(columns)
        )
        items = (
            self.table(FACT)
            if measures
            else self.table(FACT, *FACT.key, *order_columns)
        )
        last_item_values = {
            name: F.max_by(name, "order_item_id") for name in order_columns
        }
        orders = _aggregate_by_order(items, last_item_values | measures)
        enriched = self._describe(orders, (DIM_ORDERS, DIM_CUSTOMERS), columns)
        return enriched.selectExpr(*columns, *measures)

    def items_with_order_value(self, column: str, *columns: str) -> DataFrame:
        order_values = self.orders("order_id", column).toDF("order_id", "order_value")
        return lookup_join(self.items(*columns), order_values, ["order_id"])

    def items_agree_on(self, *columns: str) -> bool:
        distinct_values = self.table(FACT, "order_id", *columns).distinct()
        return distinct_values.groupBy("order_id").count().filter("count > 1").isEmpty()


class DerivedStar(Star):
    """A star schema whose tables are defined as query plans over the extracts.

    Order and customer attributes are combined at order grain first, so the items, by far the
    largest source, need only one join to get them. Normally a single shuffle of the items by order
    serves both deduplication and the join. If sampling finds a skewed order too large for one task,
    the items are deduplicated by their full key instead, and that order is salted for the join.
    """

    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    def table(self, table: Table, *columns: str) -> DataFrame:
        if table is FACT:
            return self.items(*(columns or FACT.columns))
        return build_dimension(self.extracts, table, *columns)

    def items(self, *columns: str) -> DataFrame:
        details = self._order_details(columns)
        dimensions = (DIM_SELLERS, DIM_PRODUCTS)
        # If order_id is kept, rows are narrowest before the order details join, so join dimensions first.
        join_dims_first = details is not None and "order_id" in columns
        early_dims, late_dims = (
            (dimensions, ()) if join_dims_first else ((), dimensions)
        )
        items = self._raw_items(
            *_intersect_columns(ORDER_ITEMS.columns, _with_dimension_keys(columns))
        )
        items = self._first_items(self._describe(items, early_dims, columns))
        if details is not None:
            items = _join_order_details(items, details, self._hot_orders)
        return self._describe(items, late_dims, columns).selectExpr(*columns)

    def fact_changes(
        self, stored_fact: DataFrame | None, orders: DataFrame | None = None
    ) -> DataFrame:
        """Return the fact rows with their ``change_type`` relative to ``stored_fact``, if any.

        Stored and raw items share one shuffle, which avoids another to compare them afterwards.
        If ``orders`` is given, only the items of those order ids are computed.
        """
        if stored_fact is None:
            return self.table(FACT).withColumn("change_type", F.lit("inserted"))
        hot_orders = [
            *self._hot_orders,
            *find_hot_keys(stored_fact, "order_id", MAX_ROWS_PER_ORDER),
        ]
        raw_items = self.extracts.keyed(ORDER_ITEMS)
        items = union_all(
            [raw_items, pack_stored_columns(stored_fact, FACT.key, FACT.attributes)]
        )
        if not hot_orders:
            items = items.repartition("order_id")
        # An item's stored row, if any, sorts immediately before its first raw row.
        key_window = Window.partitionBy(*FACT.key).orderBy("is_raw", "row_pos")
        items = (
            items.withColumn("is_raw", F.isnull("stored"))
            .withColumn("copy_no", F.row_number().over(key_window))
            .filter("copy_no <= 2")
            .withColumn("stored", F.lag("stored").over(key_window))
            .filter("is_raw AND (copy_no = 1 OR stored IS NOT NULL)")
        )
        details = self._order_details(FACT.columns)
        if orders is None:
            items = _join_order_details(items, details, hot_orders)
        else:
            requested_orders = (
                orders.select("order_id")
                .distinct()
                .withColumn("is_wanted", F.lit(True))
            )
            details = requested_orders.join(details, "order_id", "left")
            items = _join_order_details(items, details, hot_orders).filter("is_wanted")
        return classify_against_stored(
            items.select(*FACT.columns, "stored"), FACT.attributes
        )

    def orders(self, *columns: str, **measures: Column) -> DataFrame:
        if measures:
            items = self._first_items(self._raw_items(*ORDER_ITEMS.columns))
        else:
            items = self.extracts.keyed(ORDER_ITEMS, *FACT.key)
        orders = _aggregate_by_order(items, measures)
        if (details := self._order_details(columns)) is not None:
            orders = orders.join(details, "order_id", "left")
        return orders.selectExpr(*columns, *measures)

    def items_with_order_value(self, column: str, *columns: str) -> DataFrame:
        items = self.items(*dict.fromkeys((*columns, column)))
        return items.select(*columns, F.col(column).alias("order_value"))

    def items_agree_on(self, *columns: str) -> bool:
        return True

    def order_values(self, column: str) -> DataFrame:
        return self.orders(column)

    @cached_property
    def _hot_orders(self) -> list[str]:
        """Ids of skewed orders with too many rows for a single task."""
        return find_hot_keys(
            self.extracts.raw(ORDER_ITEMS), TEXT.read("order_id"), MAX_ROWS_PER_ORDER
        )

    def _raw_items(self, *columns: str) -> DataFrame:
        return self.extracts.keyed(ORDER_ITEMS, *FACT.key, *columns)

    def _first_items(self, items: DataFrame) -> DataFrame:
        if not self._hot_orders:
            items = items.repartition("order_id")
        return deduplicate_by_key(items, FACT.key)

    def _order_details(self, columns: Collection[str]) -> DataFrame | None:
        rollup_columns = _intersect_columns(ROLLUPS, _with_dimension_keys(columns))
        if not rollup_columns:
            return None
        return self._describe(
            build_order_rollups(self.extracts, rollup_columns),
            (DIM_CUSTOMERS,),
            columns,
        )


def _join_order_details(
    items: DataFrame, details: DataFrame, hot_orders: Sequence[str]
) -> DataFrame:
    if hot_orders:
        return salted_lookup(items, details, "order_id", hot_orders, "order_item_id")
    return items.join(details, "order_id", "left")


def _aggregate_by_order(items: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    if not measures:
        return items.select("order_id").distinct()
    return items.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def _intersect_columns(
    candidates: Collection[str], requested: Collection[str]
) -> list[str]:
    return [name for name in candidates if name in requested]


def _with_dimension_keys(columns: Collection[str]) -> set[str]:
    """Return ``columns`` plus the join keys of any dimensions they come from."""
    required_dims = (
        table for table in DIMENSIONS if _intersect_columns(table.attributes, columns)
    )
    return {*columns, *(name for table in required_dims for name in table.key)}
