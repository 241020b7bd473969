"""Star schema table definitions: four dimensions and the order item fact table."""

from dataclasses import dataclass

from martlet.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)

# Fact columns at order grain. Within one load, all items of an order get the same values.
ORDER_LEVEL_COLUMNS = (
    "customer_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_score",
)


@dataclass(frozen=True)
class Table:
    """A star schema table with one row per key of its primary ``source``."""

    name: str
    source: Source
    columns: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return self.source.key

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.key)


DIM_CUSTOMERS = Table("dim_customers", CUSTOMERS, tuple(CUSTOMERS.columns))
DIM_SELLERS = Table("dim_sellers", SELLERS, tuple(SELLERS.columns))
DIM_PRODUCTS = Table("dim_products", PRODUCTS, tuple(PRODUCTS.columns))
DIM_ORDERS = Table(
    "dim_orders_context",
    ORDERS,
    tuple(column for column in ORDERS.columns if column != "customer_id"),
)
FACT = Table(
    "fact_order_items",
    ORDER_ITEMS,
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "review_score",
    ),
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_SELLERS, DIM_PRODUCTS, DIM_ORDERS)
TABLES = (*DIMENSIONS, FACT)
