"""Run ad hoc SQL on the star schema and grade candidate queries against reference answers.

Text-to-SQL output is graded on its results, not its query text: a candidate is correct if it
returns the reference rows, regardless of column names. If the question specifies a sort order, the
rows must also follow it, though the position of ties and nulls is ignored.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, TimestampType

from martlet.errors import MartletError
from martlet.functions.numbers import sum_or_zero
from martlet.operators.frames import from_records, union_all
from martlet.plans.load import load_temporary
from martlet.plans.star import Star
from martlet.plans.tables import FACT, TABLES
from martlet.reports.questions import QUESTIONS, Question
from martlet.session import run_concurrently
from martlet.storage.files import FileSystem
from martlet.storage.scratch import materialize

# Compare numbers to four decimal places so that decimal and floating-point means can match.
_COMPARISON_DECIMAL_TYPE = "decimal(38,4)"
# Spark rounds a mean of amounts to this scale. Round other numbers to it first for consistency.
_DECIMAL_MEAN_SCALE = 6
_GRADES_SCHEMA = """
    candidate_no BIGINT, candidate STRING, question_no INT, verdict STRING, expected_rows BIGINT,
    returned_rows BIGINT, matching_rows BIGINT, score DOUBLE, detail STRING
"""
# SQLSTATE classes caused by the query itself: unsupported features, cardinality violations, data
# exceptions, syntax errors, and user-raised errors.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "P0")

_TRAILING_SEMICOLON_PATTERN = r";(?:[\s;]|--[^\n]*$|/\*(?:(?!\*/).)*\*/)*\Z"
# Ways to access tables or code that do not appear as relations in the parsed plan.
_INDIRECT_ACCESS_PATTERN = r"UnresolvedIdentifier|'(?:try_)?reflect\(|'java_method\("


class DisallowedReadError(MartletError):
    """Raised when a query reads anything other than the five star schema tables."""


@dataclass(frozen=True)
class Candidate:
    """A named Spark SQL query submitted as the answer to a business question."""

    name: str | None
    question_no: int | None
    sql: str | None
    candidate_no: int | None = None


@dataclass(frozen=True)
class _Grade:
    verdict: str
    expected_rows: int | None = None
    returned_rows: int | None = None
    matching_rows: int | None = None
    score: float = 0.0
    detail: str | None = None


def read_candidates(spark: SparkSession, path: str) -> list[Candidate]:
    """Read candidates from a Parquet table or a ``.json`` array of ``Candidate`` objects.

    They are collected to the driver because this session has to plan each query.
    """
    if path.endswith(".json"):
        return [
            Candidate(**entry)
            for entry in json.loads(FileSystem(spark, path).read_text(path))
        ]
    df = spark.read.parquet(path).select(
        "name", "question_no", "sql_text", "candidate_no"
    )
    return [Candidate(*row) for row in df.collect()]


def run_sql(spark: SparkSession, star: Star, sql: str) -> DataFrame:
    """Run one query on the star schema tables without leaving views registered in the session.

    The query is wrapped in parentheses, so commands fail with a syntax error. Referencing other
    tables or files raises ``DisallowedReadError``. This catches mistakes but is not a sandbox.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    relations = set(re.findall(r"'UnresolvedRelation \[(.*?)\]", plan))
    ctes = {
        name
        for names in re.findall(r"CTE \[(.*?)\]", plan)
        for name in names.split(", ")
    }
    disallowed = set(map(str.lower, relations)) - {
        *map(str.lower, ctes),
        *(t.name for t in TABLES),
    }
    if disallowed or re.search(_INDIRECT_ACCESS_PATTERN, plan, re.IGNORECASE):
        raise DisallowedReadError(
            f"the query reads {', '.join(sorted(disallowed)) or 'indirectly'}"
        )

    used_tables = {FACT, *(table for table in TABLES if table.name in sql.lower())}
    table_dfs = {table.name: star.table(table) for table in used_tables}
    definitions = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in table_dfs
    )
    body = re.sub(_TRAILING_SEMICOLON_PATTERN, "", sql, flags=re.MULTILINE | re.DOTALL)
    body = body.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {definitions} (\n{body}\n)", **table_dfs)


def evaluate_candidates(
    spark: SparkSession, star: Star, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return one grade per candidate. Query errors are graded as failed; cluster errors are raised.

    ``verdict`` is correct, wrong_order, wrong_rows, wrong_columns, failed or unknown_question.
    ``score`` gives partial credit: the row-level F1 score (the harmonic mean of precision and
    recall), or 0.5 for the correct rows in the wrong order.
    """
    numbers = sorted(
        QUESTIONS.keys() & {candidate.question_no for candidate in candidates}
    )

    def compute_expected(question_no: int) -> DataFrame:
        return materialize(QUESTIONS[question_no].answer(star))

    expected = dict(
        zip(
            numbers,
            run_concurrently(spark, (partial(compute_expected, n) for n in numbers)),
        )
    )

    def grade_query(question_no: int | None, sql: str | None) -> _Grade:
        if question_no not in expected:
            return _Grade("unknown_question")
        try:
            return _compare_results(
                QUESTIONS[question_no],
                expected[question_no],
                run_sql(spark, star, sql or ""),
            )
        except DisallowedReadError as error:
            return _Grade("failed", detail=str(error))
        except (PySparkException, Py4JJavaError) as error:
            if not (error_name := _get_query_error_name(error)):
                raise
            return _Grade("failed", detail=error_name)

    def grade_candidate(candidate: Candidate) -> dict:
        grade = grade_query(candidate.question_no, candidate.sql)
        return {**asdict(candidate), "candidate": candidate.name, **asdict(grade)}

    grades = run_concurrently(
        spark, (partial(grade_candidate, candidate) for candidate in candidates)
    )
    return from_records(spark, grades, _GRADES_SCHEMA)


def _compare_results(
    question: Question, expected_df: DataFrame, actual_df: DataFrame
) -> _Grade:
    """Compare results as multisets in Spark, as a wrong query may return the entire fact table."""
    num_columns = len(expected_df.columns)
    if len(actual_df.columns) != num_columns:
        return _Grade(
            "wrong_columns",
            detail=f"{len(actual_df.columns)} columns instead of {num_columns}",
        )
    columns = [f"cell_{index}" for index in range(num_columns)]
    combined_df = union_all(
        _normalize_for_comparison(df.toDF(*columns)).withColumn(side, F.lit(1))
        for side, df in (("wanted", expected_df), ("given", actual_df))
    )
    num_expected, num_actual, num_matching = (
        combined_df.groupBy(columns)
        .agg(F.count("wanted").alias("wanted"), F.count("given").alias("given"))
        .agg(
            sum_or_zero("wanted"),
            sum_or_zero("given"),
            sum_or_zero(F.least("wanted", "given")),
        )
        .first()
    )
    if not num_expected == num_actual == num_matching:
        return _Grade(
            "wrong_rows",
            num_expected,
            num_actual,
            num_matching,
            score=2 * num_matching / (num_expected + num_actual),
        )
    if question.is_ordered and not _is_sorted(question, actual_df.toDF(*columns)):
        return _Grade("wrong_order", num_expected, num_actual, num_matching, score=0.5)
    return _Grade("correct", num_expected, num_actual, num_matching, score=1.0)


def _is_sorted(question: Question, df: DataFrame) -> bool:
    """Check the sort order on the driver.

    Only called once the rows match the reference answer, which is small enough to collect (one row
    per month, score or state).
    """
    column = df.columns[-1 if question.is_ranking else 0]
    values = df.select(column).toArrow()[column].drop_null().to_pylist()
    return values == sorted(values, reverse=question.is_ranking)


def _normalize_for_comparison(df: DataFrame) -> DataFrame:
    """Cast every column to a canonical string so that equal values of different types match."""

    def normalize_column(field: StructField) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, NumericType):
            rounded = F.round(column, _DECIMAL_MEAN_SCALE).try_cast(
                _COMPARISON_DECIMAL_TYPE
            )
            return F.coalesce(rounded.cast("string"), column.cast("string"))
        if isinstance(field.dataType, DateType | TimestampType):
            column = column.cast("timestamp_ntz")
        return column.cast("string")

    return df.withColumns({field.name: normalize_column(field) for field in df.schema})


def _get_query_error_name(error: Exception) -> str | None:
    """Return the error name if the query caused it, or None for cluster or storage failures."""
    sqlstate = re.search(r"SQLSTATE: (\w\w)", str(error))
    if isinstance(error, AnalysisException) or (
        sqlstate and sqlstate[1] in _QUERY_ERROR_SQLSTATE_CLASSES
    ):
        condition = re.search(r"\[([A-Z_][A-Z0-9_.]+)\]", str(error))
        return condition[1] if condition else type(error).__name__
    return None


def query_evaluate_candidate_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema and grade every query in the folder's ``candidate_queries`` table."""
    candidates = read_candidates(spark, f"{folder}/candidate_queries.parquet")
    return evaluate_candidates(
        spark, Star.stored(load_temporary(spark, folder, *TABLES)), candidates
    )
