"""The datasets behind the three dashboards. Drawing them is left to a charting tool."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.frames import union_all
from martlet.plans.load import load_temporary
from martlet.plans.star import Star
from martlet.plans.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT
from martlet.reports import metrics
from martlet.reports.publishing import (
    Report,
    get_label_and_value_columns,
    store_reports,
)
from martlet.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """A named set of charts. A chart goes by the name of its report function."""

    name: str
    charts: tuple[Report, ...]

    def table_name(self, chart: Report) -> str:
        return f"{self.name}_{chart.__name__}"


EXECUTIVE = Dashboard(
    "executive",
    (
        metrics.monthly_revenue,
        metrics.orders_by_month,
        metrics.revenue_by_category,
        metrics.revenue_by_seller,
        metrics.revenue_by_customer_state,
        metrics.average_review_score,
    ),
)
OPERATIONS = Dashboard(
    "operations",
    (
        metrics.orders_by_payment_type,
        metrics.orders_by_review_score,
        metrics.top_sellers_by_revenue,
        metrics.top_categories_by_revenue,
        metrics.order_value_by_review_score,
        metrics.freight_by_installments,
    ),
)
TREND = Dashboard(
    "trend",
    (
        metrics.total_revenue,
        metrics.total_orders,
        metrics.average_review_score,
        metrics.monthly_revenue,
        metrics.revenue_by_payment_type,
        metrics.top_categories_by_revenue,
        metrics.top_sellers_by_revenue,
        metrics.order_value_by_review_score,
    ),
)
DASHBOARDS = {dashboard.name: dashboard for dashboard in (EXECUTIVE, OPERATIONS, TREND)}


def refresh_dashboard(
    dashboard: Dashboard, warehouse: Warehouse, output: Warehouse
) -> DataFrame:
    """Replace all of a dashboard's datasets at once, from one published state of the star.

    Returns the stored datasets in one shape: ``chart``, ``label`` and ``value``.
    """
    with output.transaction() as changes:
        reports = {dashboard.table_name(chart): chart for chart in dashboard.charts}
        store_reports(changes, Star.stored(warehouse), reports)

    def listed(chart: Report) -> DataFrame:
        dataset = changes.read(dashboard.table_name(chart))
        return dataset.select(
            F.lit(chart.__name__).alias("chart"), *get_label_and_value_columns(dataset)
        )

    return union_all(map(listed, dashboard.charts))


def query_refresh_executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at a glance: revenue by month, category, seller and state, orders and satisfaction."""
    warehouse = load_temporary(spark, folder, DIM_CUSTOMERS, DIM_PRODUCTS, FACT)
    return refresh_dashboard(EXECUTIVE, warehouse, Warehouse.temporary(spark))


def query_refresh_operations_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """How orders are paid, scored and shipped, with the leading sellers and categories."""
    warehouse = load_temporary(spark, folder, DIM_PRODUCTS, FACT)
    return refresh_dashboard(OPERATIONS, warehouse, Warehouse.temporary(spark))


def query_refresh_trend_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The three headline figures, and where revenue comes from over time."""
    warehouse = load_temporary(spark, folder, DIM_PRODUCTS, FACT)
    return refresh_dashboard(TREND, warehouse, Warehouse.temporary(spark))
