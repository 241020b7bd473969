"""Write a set of reports in one transaction, and read any report as label/value pairs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.errors import MartletError
from martlet.functions.dates import month_label
from martlet.plans.star import Star
from martlet.session import run_concurrently
from martlet.storage.warehouse import Transaction

# A report has an optional group column followed by one measure.
Report = Callable[[Star], DataFrame]


class ReportError(MartletError):
    """Raised when a report cannot be computed. No report in the same set is published."""


def store_reports(
    transaction: Transaction, star: Star, reports: Mapping[str, Report]
) -> None:
    """Compute the reports concurrently, overwriting the table named after each one."""

    def write_report(name: str, report: Report) -> None:
        try:
            transaction.replace(name, report(star))
        except Exception as error:
            raise ReportError(f"{name} could not be computed: {error}") from error

    run_concurrently(
        transaction.spark, (partial(write_report, *entry) for entry in reports.items())
    )


def get_label_and_value_columns(report_df: DataFrame) -> tuple[Column, Column]:
    """Return the report's group as a string ``label`` and its measure as a double ``value``."""
    (group, group_type), measure = report_df.dtypes[0], report_df.columns[-1]
    if group == measure:
        label = F.lit(None)
    else:
        label = month_label(group) if group_type == "timestamp_ntz" else F.col(group)
    return label.cast("string").alias("label"), F.col(measure).cast("double").alias(
        "value"
    )
