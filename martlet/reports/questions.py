"""The eleven predefined business questions and the job that answers them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.frames import from_records, union_all
from martlet.plans.load import load_temporary
from martlet.plans.star import Star, StoredStar
from martlet.plans.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT
from martlet.reports import metrics
from martlet.reports.publishing import (
    Report,
    get_label_and_value_columns,
    store_reports,
)
from martlet.storage.warehouse import Snapshot, Warehouse

QUESTIONS_TABLE = "questions"


@dataclass(frozen=True)
class Question:
    """A business question and its report. Rankings sort by revenue, other answers by group."""

    number: int
    wording: str
    answer: Report
    is_ranking: bool = False
    is_series: bool = False

    @property
    def is_ordered(self) -> bool:
        """Whether row order is part of the answer."""
        return self.is_ranking or self.is_series

    @property
    def table_name(self) -> str:
        return f"question_{self.number:02d}"


QUESTIONS = {
    question.number: question
    for question in (
        Question(1, "What is the total revenue?", metrics.total_revenue),
        Question(2, "How many orders have been placed?", metrics.total_orders),
        Question(3, "How many unique customers are there?", metrics.total_customers),
        Question(4, "What is the average review score?", metrics.average_review_score),
        Question(
            5,
            "What is the revenue of each month?",
            metrics.monthly_revenue,
            is_series=True,
        ),
        Question(
            6,
            "Which ten categories earn the most?",
            metrics.top_categories_by_revenue,
            is_ranking=True,
        ),
        Question(
            7,
            "Which ten sellers earn the most?",
            metrics.top_sellers_by_revenue,
            is_ranking=True,
        ),
        Question(
            8,
            "How do orders divide among payment types?",
            metrics.orders_by_payment_type,
        ),
        Question(
            9,
            "How does order value vary with review score?",
            metrics.order_value_by_review_score,
            is_series=True,
        ),
        Question(
            10,
            "How does freight vary with installments?",
            metrics.freight_by_installments,
            is_series=True,
        ),
        Question(
            11,
            "What does each customer state bring in?",
            metrics.revenue_by_customer_state,
            is_ranking=True,
        ),
    )
}

# Questions that use a column with a different name in legacy fact tables.
_RENAMED_COLUMN_BY_QUESTION = {5: "shipping_limit_date", 10: "payment_installments"}


def answer_questions(warehouse: Warehouse, output: Warehouse) -> DataFrame:
    """Answer every question from one star schema snapshot and write the answers atomically.

    Each answer is written to a ``question_NN`` table with its own schema, alongside a table of the
    question text. Raises ``ReportError``, naming the question, if one cannot be answered. Returns
    the stored answers in the ``read_answers`` format.
    """
    question_records = [
        {
            "question_no": number,
            "wording": question.wording,
            "table_name": question.table_name,
        }
        for number, question in QUESTIONS.items()
    ]
    with output.transaction() as transaction:
        reports = {
            question.table_name: question.answer for question in QUESTIONS.values()
        }
        store_reports(transaction, Star.stored(warehouse), reports)
        schema = "question_no INT, wording STRING, table_name STRING"
        transaction.replace(
            QUESTIONS_TABLE, from_records(output.spark, question_records, schema)
        )
    return read_answers(transaction)


def read_answers(snapshot: Snapshot) -> DataFrame:
    """Return all stored answers as ``question_no``, ``position``, ``label`` and ``value`` rows."""

    def read_answer(question: Question) -> DataFrame:
        answer_df = snapshot.read(question.table_name)
        return answer_df.select(
            F.lit(question.number).alias("question_no"),
            *get_label_and_value_columns(answer_df),
            (F.col("revenue") if question.is_ranking else F.lit(None)).alias(
                "ranked_by"
            ),
            F.col(answer_df.columns[0]).alias(question.table_name),
        )

    # Keep each answer's group key in a separate column so that it sorts by its original type.
    sort_keys = (
        F.asc_nulls_last(question.table_name) for question in QUESTIONS.values()
    )
    window = Window.partitionBy("question_no").orderBy(
        F.desc_nulls_first("ranked_by"), *sort_keys
    )
    return union_all(map(read_answer, QUESTIONS.values())).select(
        "question_no", F.row_number().over(window).alias("position"), "label", "value"
    )


def compare_answers_across_schemas(fact_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the monthly revenue and freight answers per fact table, with the column name used.

    Shows that fact tables with legacy and current column names produce the same answers.
    """

    def compute_answer(layout: str, question_no: int, column: str) -> DataFrame:
        star = StoredStar(lambda _: fact_dfs[layout])
        answer_df = QUESTIONS[question_no].answer(star)
        label, value = get_label_and_value_columns(answer_df)
        return answer_df.select(
            F.lit(layout).alias("layout"),
            F.lit(question_no).alias("question_no"),
            label,
            F.lit(star.spelling(FACT, column)).alias("column_used"),
            value,
        )

    return union_all(
        compute_answer(layout, question_no, column)
        for layout in fact_dfs
        for question_no, column in _RENAMED_COLUMN_BY_QUESTION.items()
    )


def query_run_business_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all eleven answers from a single load, with each row's position within its answer."""
    warehouse = load_temporary(spark, folder, DIM_CUSTOMERS, DIM_PRODUCTS, FACT)
    return answer_questions(warehouse, Warehouse.temporary(spark))
