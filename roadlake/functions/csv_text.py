"""Column expressions for parsing CSV lines whose delimiter varies by row.

Spark's CSV reader supports one delimiter and one column order per scan, and silently repairs malformed quoting.
These expressions allow files of any layout to be read in a single scan and malformed quoting to be reported.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from roadlake.functions.text import null_if_empty

QUOTE = '"'


def detect_delimiter(header: Column) -> Column:
    """Return a semicolon if the header contains one, otherwise a comma."""
    return when(header.contains(";"), ";").otherwise(",")


def _dispatch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    # One branch per delimiter keeps the regex patterns constant, so Spark compiles each only once.
    return when(delimiter == ";", build_expr(";")).otherwise(build_expr(","))


def _field_pattern(sep: str) -> str:
    return rf'"(?:[^"]++|"")*+"|(?!")[^{sep}]*+'


def has_valid_quoting(line: Column, delimiter: Column) -> Column:
    """Return whether every quoted field is closed immediately before a delimiter or the end of the line."""

    def matches_line_pattern(sep: str) -> Column:
        field = f"(?:{_field_pattern(sep)})"
        return line.rlike(rf"^{field}(?:{sep}{field})*+\z")

    return ~line.contains(QUOTE) | _dispatch_on_delimiter(
        delimiter, matches_line_pattern
    )


def split_ignoring_quotes(line: Column, delimiter: Column) -> Column:
    """Split a line on every delimiter, including those inside quotes."""
    return _dispatch_on_delimiter(delimiter, lambda sep: split(line, sep))


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""

    def extract_fields(sep: str) -> Column:
        return regexp_extract_all(
            concat(line, lit(sep)), lit(f"({_field_pattern(sep)}){sep}")
        )

    return when(~line.contains(QUOTE), split_ignoring_quotes(line, delimiter)).when(
        has_valid_quoting(line, delimiter),
        _dispatch_on_delimiter(delimiter, extract_fields),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` element and unescape its doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith(QUOTE), replace(inner, lit(QUOTE * 2), lit(QUOTE))
    ).otherwise(field)


def field_value(fields: Column, index: Column) -> Column:
    """Return the unquoted value at a zero-based index, or null if it is empty or the index is out of bounds."""
    return null_if_empty(unquote(get(fields, index)))
