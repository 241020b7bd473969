"""DuckDB reference queries that compute each job's expected result from the raw tables.

The queries live in the ``sql`` folder next to each job's code. They favour clarity over
scalability, so that they are a meaningful check on the Spark jobs. A file's ``-- uses:`` line lists
the other queries it reads as tables. ``typed_<source>`` is a source parsed into typed columns, and
``early_<name>`` is a query restricted to source rows extracted before ``DEFAULT_CUTOFF``.
``$missing_tokens`` and ``$source_columns`` are placeholders for the corresponding lists.
"""

import re
from functools import cache
from pathlib import Path

from martlet.functions.values import AMOUNT, INTEGER, MISSING_TOKENS, TEXT, TIMESTAMP
from martlet.plans.rehearsals import DEFAULT_CUTOFF
from martlet.sources.catalog import SOURCES, Source

_NUMBER_PATTERN = (
    r"'^[[:space:]]*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?[[:space:]]*$'"
)


def duckdb_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies inlined."""
    return with_dependencies(_files()[name].read_text())


def with_dependencies(query: str, row_filter: str = "true") -> str:
    """Prepend a query's dependencies as CTEs, filtering the source rows by ``row_filter``."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", "".join(re.findall(r"(?m)^-- uses:(.*)$", sql))):
            if name not in ctes:
                definition = _definition_sql(name, row_filter)
                if name in _files():
                    add_dependencies(definition)
                ctes[name] = definition

    add_dependencies(query)
    ctes["result"] = query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    sql = f"WITH {definitions}\nSELECT * FROM result"
    columns = (
        str((source.table_name, name)) for source in SOURCES for name in source.columns
    )
    sql = sql.replace("$source_columns", ", ".join(columns))
    return sql.replace("$missing_tokens", str(MISSING_TOKENS))


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _definition_sql(name: str, row_filter: str) -> str:
    prefix, _, base_name = name.partition("_")
    if prefix == "typed":
        columns = _typed_columns_sql(
            next(source for source in SOURCES if source.name == base_name)
        )
        return f"SELECT row_pos, {columns}, extract_date FROM raw_{base_name} WHERE {row_filter}"
    if prefix == "early":
        return with_dependencies(
            _files()[base_name].read_text(), f"extract_date < '{DEFAULT_CUTOFF}'"
        )
    return _files()[name].read_text()


def _typed_columns_sql(source: Source) -> str:
    parsers = {
        TEXT: _text_sql,
        INTEGER: _integer_sql,
        AMOUNT: _amount_sql,
        TIMESTAMP: _timestamp_sql,
    }
    return ", ".join(
        f"{parsers[col_type](name)} AS {name}"
        for name, col_type in source.columns.items()
    )


def _text_sql(raw: str) -> str:
    return f"CASE WHEN {raw} NOT IN {MISSING_TOKENS} THEN {raw} END"


def _number_parts_sql(raw: str) -> tuple[str, str, str]:
    """Build SQL for a number's sign, its digits without leading zeros, and the decimal point's offset."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({raw}, {_NUMBER_PATTERN}, {group})" for group in range(1, 5)
    )
    digits = f"ltrim(nullif({integer_part} || {fraction}, ''), '0')"
    decimal_pos = f"length({digits}) - length({fraction}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    return sign, digits, f"least(greatest({decimal_pos}, -30), 30)::INTEGER"


def _integer_sql(raw: str) -> str:
    sign, digits, decimal_pos = _number_parts_sql(raw)
    return f"""CASE WHEN {digits} = '' THEN 0 WHEN length(rtrim({digits}, '0')) <= {decimal_pos}
        THEN try_cast({sign} || rpad({digits}, {decimal_pos}, '0') AS BIGINT) END"""


def _amount_sql(raw: str) -> str:
    sign, digits, decimal_pos = _number_parts_sql(raw)
    cents = f"(('0' || rpad({digits}, {decimal_pos} + 3, '0'))::HUGEINT + 5) // 10"
    return f"(try_cast({sign} || ({cents}) AS DECIMAL(12, 0)) * 0.01)::DECIMAL(12, 2)"


def _timestamp_sql(raw: str) -> str:
    parsed = f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN {parsed}::VARCHAR = {raw} AND length({raw}) = 19 THEN {parsed} END"
    )
