"""Parse and validate CSV text stored in a string column.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a quote runs
to its closing quote, with ``""`` as an escaped quote. Other quotes and backslashes are literal
characters. Spark's CSV reader silently repairs malformed quoting, so it cannot be used to validate
a file. All repeating quantifiers below are possessive, so matching takes linear time and constant
stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\r?\n|\z)"


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR, if any, from a line that was split on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and carriage returns."""
    return F.btrim(line, F.lit(" \r")) == ""


def has_valid_quoting(text: ColumnOrName) -> Column:
    """Check that every quoted field is closed and followed by a comma or the end of the record."""
    return F.regexp_like(text, F.lit(rf"\A(?:{_RECORD}{_RECORD_END})*+\z"))


def split_records(text: ColumnOrName) -> Column:
    """Split text into an array of records, skipping empty lines and stopping at malformed quoting."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"\G({_RECORD}){_RECORD_END}")), ""
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
