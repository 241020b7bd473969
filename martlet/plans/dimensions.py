"""Build dimension tables by deduplicating raw rows to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martlet.operators.dedupe import keep_first
from martlet.operators.joins import lookup_join
from martlet.plans.tables import Table
from martlet.sources.catalog import CATEGORY_NAMES, Source
from martlet.sources.extracts import Extracts


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key in file order. Later rows never update it or fill its nulls."""
    if set(df.columns) == {*key_columns, "row_pos"}:
        return df.select(*key_columns).distinct()
    return keep_first(df, key_columns).drop("row_pos")


def deduplicate_source(extracts: Extracts, source: Source, *columns: str) -> DataFrame:
    """Return a source's first row per key, selecting the key and ``columns`` (default: all)."""
    return deduplicate_by_key(extracts.keyed(source, *columns), source.key)


def translate_categories(products_df: DataFrame, extracts: Extracts) -> DataFrame:
    """Replace each category name with its English translation, or null if there is none."""
    translations_df = deduplicate_source(extracts, CATEGORY_NAMES)
    return (
        lookup_join(products_df, translations_df, CATEGORY_NAMES.key)
        .drop("product_category_name")
        .withColumnRenamed("product_category_name_english", "product_category_name")
    )


def build_dimension(extracts: Extracts, table: Table, *columns: str) -> DataFrame:
    """Build a dimension table with the given ``columns`` (default: all)."""
    columns = columns or table.columns
    dimension_df = deduplicate_source(extracts, table.source, *columns)
    if "product_category_name" in columns:
        dimension_df = translate_categories(dimension_df, extracts)
    return dimension_df.selectExpr(*columns)
