"""Detect numbers that are invalid in an integer column, such as 1.5, 1e30 or Infinity.

Unlike unparseable text, they suggest that an export's semantics have changed, so a strict load
rejects them and a lenient load reports them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.errors import MartletError
from martlet.functions.values import INTEGER
from martlet.plans.tables import DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SELLERS, FACT
from martlet.sources.catalog import CUSTOMERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS
from martlet.sources.extracts import Extracts

# Sources whose integers are stored unchanged, mapped to their target tables.
_CHECKED_SOURCES = {
    CUSTOMERS: DIM_CUSTOMERS,
    SELLERS: DIM_SELLERS,
    PRODUCTS: DIM_PRODUCTS,
    ORDER_ITEMS: FACT,
    PAYMENTS: FACT,
}


class InvalidIntegersError(MartletError):
    """Raised when a strict load finds invalid integers. ``counts`` holds the count per table."""

    def __init__(self, counts: Mapping[str, int], example: str):
        self.counts = dict(counts)
        per_table = ", ".join(
            f"{count} for {name}" for name, count in sorted(counts.items())
        )
        super().__init__(
            f"integer columns hold unfit values ({per_table}), such as {example}"
        )


def find_invalid_integers(extracts: Extracts) -> DataFrame:
    """Return invalid integers in rows that have a business id, with their target ``star_table``."""
    target_tables = {
        source.table_name: table.name for source, table in _CHECKED_SOURCES.items()
    }
    return (
        extracts.cells(_CHECKED_SOURCES, INTEGER)
        .filter(
            (INTEGER.fault("raw_value") == INTEGER.wrong_value)
            & F.isnotnull("business_id")
        )
        .withColumn("star_table", F.col("table_name"))
        .replace(target_tables, subset=["star_table"])
    )


def require_valid_integers(extracts: Extracts) -> None:
    """Raise ``InvalidIntegersError`` if the extracts contain any invalid integers."""
    example = F.format_string(
        "%s in %s.%s of %s", "raw_value", "table_name", "column_name", "business_id"
    )
    summary_rows = (
        find_invalid_integers(extracts)
        .groupBy("star_table")
        .agg(F.count("*").alias("unfit_values"), F.min(example).alias("example"))
        .collect()
    )
    if summary_rows:
        counts = {row.star_table: row.unfit_values for row in summary_rows}
        raise InvalidIntegersError(counts, min(row.example for row in summary_rows))
