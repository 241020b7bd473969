"""Parse raw extract strings into typed values.

Parsing is lenient: a string that is invalid for the column's type becomes null and never fails a
job. Spark's built-in casts are both too permissive (``1d`` is a double, ``2023-05`` a timestamp)
and too strict (``12.0`` is not a bigint), so every cast is guarded by a regex.

The rules apply to every column of every source. They are written in SQL because Spark parses a SQL
expression in a single call, whereas building it from ``Column`` operators would take dozens.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens written by spreadsheets and dataframe tools. Matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MAX_MISSING_TOKEN_LENGTH = max(map(len, MISSING_TOKENS))

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ZERO_PATTERN = r"\A(?![^eE]*[1-9])" + _NUMBER_PATTERN
_MAX_19_DIGITS_PATTERN = (
    r"\A(?![^1-9eE]*+[1-9](?:\.?\d){18}[\d.]*[1-9])" + _NUMBER_PATTERN
)
_INFINITY_PATTERN = r"(?i)\A\s*[+-]?inf(?:inity)?\s*\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}\z"
_PLAIN_AMOUNT_PATTERN = r"\A\d{1,10}\.\d\d\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NONZERO_YEAR_TIMESTAMP_PATTERN = r"\A(?!0000)" + _TIMESTAMP_PATTERN


def _text_sql(raw: str) -> str:
    """Build SQL to replace missing-value tokens with null. A length check short-circuits most values."""
    is_missing_token = f"octet_length({raw}) <= {_MAX_MISSING_TOKEN_LENGTH} AND {raw} IN {MISSING_TOKENS}"
    return f"IF({is_missing_token}, NULL, {raw})"


def _integer_sql(raw: str) -> str:
    """Build SQL to parse any exact integer that fits in a bigint: ``007``, ``12.0``, ``1e3``.

    Such a number has at most 19 significant digits, so decimal(38,19) stores it without rounding
    and formats it with an all-zero fraction. The magnitude is checked as a double first, because
    rescaling ``1e-999999999`` as a decimal would stall the task. Each cast appears once, which
    keeps the generated code for many integer columns small enough for the JVM to compile.
    """
    is_digit = f"octet_length({raw}) = 1 AND {raw} >= '0' AND {raw} <= '9'"
    has_safe_magnitude = f"abs(log10(abs(try_cast({raw} AS DOUBLE)))) < 19"
    decimal_string = f"string(try_cast({raw} AS DECIMAL(38, 19)))"
    return f"""try_cast(CASE
        WHEN {is_digit} OR {raw} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN {raw}
        WHEN {raw} RLIKE r'{_ZERO_PATTERN}' THEN '0'
        WHEN {raw} RLIKE r'{_MAX_19_DIGITS_PATTERN}' AND {has_safe_magnitude}
            THEN replace({decimal_string}, '.' || repeat('0', 19))
    END AS BIGINT)"""


def _amount_sql(raw: str) -> str:
    """Build SQL to parse any number that fits in decimal(12,2), rounding half cents away from zero."""
    magnitude = f"abs(try_cast({raw} AS DOUBLE))"
    return f"""CASE
        WHEN {raw} RLIKE r'{_PLAIN_AMOUNT_PATTERN}' THEN CAST({raw} AS DECIMAL(12, 2))
        WHEN {raw} RLIKE r'{_NUMBER_PATTERN}' THEN CASE
            WHEN {magnitude} < 1e-3 THEN CAST(0 AS DECIMAL(12, 2))
            WHEN {magnitude} < 1e11 THEN try_cast({raw} AS DECIMAL(12, 2))
        END
    END"""


def _timestamp_sql(raw: str) -> str:
    """Build SQL to parse a valid ``yyyy-MM-dd HH:mm:ss`` date and time as ``timestamp_ntz``."""
    return f"IF({raw} RLIKE r'{_NONZERO_YEAR_TIMESTAMP_PATTERN}', try_cast({raw} AS TIMESTAMP_NTZ), NULL)"


def is_missing(column: str) -> Column:
    """Check whether the named string column is null or a missing-value token. Never returns null."""
    return F.isnull(F.expr(_text_sql(column)))


@dataclass(frozen=True)
class ColumnType:
    """The parsing rule and error codes for a column type.

    An unparseable string is reported as ``wrong_value`` if it matches the ``shape`` regex, and as
    ``wrong_shape`` otherwise.
    """

    sql: Callable[[str], str]
    shape: str = ""
    wrong_value: str = ""
    wrong_shape: str = ""

    def read(self, column: str) -> Column:
        """Parse the named string column, returning null for missing or invalid values."""
        return F.expr(self.sql(column))

    def fault(self, column: str) -> Column:
        """Return the error code for an unparseable value, or null if the value is valid or missing."""
        return (
            F.when(F.isnotnull(self.read(column)) | is_missing(column), None)
            .when(F.regexp_like(column, F.lit(self.shape)), self.wrong_value)
            .otherwise(self.wrong_shape)
        )


TEXT = ColumnType(_text_sql)
INTEGER = ColumnType(
    _integer_sql,
    f"{_NUMBER_PATTERN}|{_INFINITY_PATTERN}",
    "unfit_integer",
    "not_a_number",
)
AMOUNT = ColumnType(_amount_sql, _NUMBER_PATTERN, "amount_too_large", "not_a_number")
TIMESTAMP = ColumnType(
    _timestamp_sql, _TIMESTAMP_PATTERN, "impossible_time", "bad_time_format"
)
