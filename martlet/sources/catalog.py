"""Definitions of the eight marketplace extracts: columns, data types and business keys."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from martlet.functions.values import AMOUNT, INTEGER, TEXT, TIMESTAMP, ColumnType

# Short names for the five order timestamp columns.
PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# Maps current column names to the names used in older exports and fact tables.
LEGACY_COLUMN_NAMES = {
    "shipping_limit_date": "shipping_date_limit",
    "payment_installments": "payment_installment",
}


def get_column_aliases(column: str) -> tuple[str, ...]:
    """Return the accepted names for a column, preferred name first."""
    return (
        (column, LEGACY_COLUMN_NAMES[column])
        if column in LEGACY_COLUMN_NAMES
        else (column,)
    )


def find_column(column: str, available: Collection[str]) -> str | None:
    """Return the first accepted name for ``column`` found in ``available``, or None."""
    return next(
        (name for name in get_column_aliases(column) if name in available), None
    )


@dataclass(frozen=True, eq=False)
class Source:
    """An extract definition. Rows contain ``row_pos``, the columns as strings, and ``extract_date``.

    ``row_pos`` is unique and defines the file order that "first" and "last" refer to. A file may
    omit the ``optional`` columns.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, ColumnType]
    optional: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def schema(self) -> str:
        fields = ", ".join(f"{column} STRING" for column in self.columns)
        return f"row_pos BIGINT, {fields}, extract_date DATE"

    def columns_of(self, column_type: ColumnType) -> list[str]:
        return [
            column for column, dtype in self.columns.items() if dtype is column_type
        ]


CUSTOMERS = Source(
    "customers",
    key=("customer_id",),
    columns={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": INTEGER,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
)

SELLERS = Source(
    "sellers",
    key=("seller_id",),
    columns={
        "seller_id": TEXT,
        "seller_zip_code_prefix": INTEGER,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
)

PRODUCTS = Source(
    "products",
    key=("product_id",),
    columns={
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": INTEGER,
        "product_length_cm": INTEGER,
        "product_height_cm": INTEGER,
        "product_width_cm": INTEGER,
    },
)

CATEGORY_NAMES = Source(
    "category_names",
    key=("product_category_name",),
    columns={"product_category_name": TEXT, "product_category_name_english": TEXT},
)

ORDERS = Source(
    "orders",
    key=("order_id",),
    columns={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        PURCHASED: TIMESTAMP,
        APPROVED: TIMESTAMP,
        SHIPPED: TIMESTAMP,
        DELIVERED: TIMESTAMP,
        ESTIMATED: TIMESTAMP,
    },
)

ORDER_ITEMS = Source(
    "order_items",
    key=("order_id", "order_item_id"),
    columns={
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIMESTAMP,
        "price": AMOUNT,
        "freight_value": AMOUNT,
    },
)

PAYMENTS = Source(
    "payments",
    key=("order_id",),
    columns={
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": AMOUNT,
    },
)

REVIEWS = Source(
    "reviews",
    key=("order_id",),
    columns={
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    optional=(
        "review_id",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
)

SOURCES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    CATEGORY_NAMES,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
)
