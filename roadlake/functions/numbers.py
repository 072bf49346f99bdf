"""Column expressions for parsing and formatting numbers.

Spark's built-in cast parses ``1d`` as 1 and ``nan`` as NaN, so strings are validated against a regex first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    repeat,
    replace,
    rpad,
    substr,
    substring_index,
    translate,
    when,
)

_DECIMAL = r"[+-]?[0-9]+(?:[.,][0-9]+)?"
_NUMBER = rf"^ *{_DECIMAL} *\z"
_SCIENTIFIC_NUMBER = rf"^ *{_DECIMAL}(?:[eE][+-]?[0-9]+)? *\z"


def parse_number(text: Column, allow_exponent: bool = False) -> Column:
    """Parse a double, accepting a point or comma as the decimal separator. Return null for invalid input."""
    is_number = text.rlike(_SCIENTIFIC_NUMBER if allow_exponent else _NUMBER)
    return when(is_number, replace(text, lit(","), lit("."))).cast("double")


def parse_integer(text: Column) -> Column:
    """Like ``parse_number``, but truncate toward zero and return null on 32-bit overflow."""
    integer_part = substring_index(substring_index(text, ".", 1), ",", 1)
    return when(text.rlike(_NUMBER), integer_part).try_cast("int")


def integer_code(text: Column) -> Column:
    """Cast a category code to an integer if it is 1 to 9 digits with an optional minus sign; otherwise null."""
    return when(text.rlike(r"^-?[0-9]{1,9}\z"), text).cast("int")


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number.cast("double")) < math.inf, number)


def to_plain_notation(number: Column) -> Column:
    """Format a finite double without scientific notation, as a string that round-trips exactly."""
    text = number.cast("string")
    sign = when(number < 0, "-").otherwise("")
    digits = translate(substring_index(text, "E", 1), "-.", "")
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    below_one = concat(sign, lit("0."), repeat(lit("0"), -decimal_pos), digits)
    above_one = concat(
        sign,
        rpad(digits, decimal_pos, "0"),
        lit("."),
        substr(digits, decimal_pos + 1),
        lit("0"),
    )
    return (
        when(~text.contains("E"), text)
        .when(text.contains("E-"), below_one)
        .otherwise(above_one)
    )
