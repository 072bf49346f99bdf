"""Row-level cleaning of accident records, for both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, coalesce, col, isnan, lit, when

from roadlake.functions import clock
from roadlake.functions.numbers import parse_integer, parse_number
from roadlake.functions.text import pad_code, restore_code, null_if_missing_marker
from roadlake.schema import FATAL, FIELD_TYPES, FIELDS, FIRST_YEAR, LAST_YEAR, UNINJURED


def typed_field(name: str) -> Column:
    """Parse an accident field from its string, returning null for missing-value markers and invalid values."""
    if name == "adr":
        return null_if_missing_marker(col(name))
    parse = {"int": parse_integer, "double": parse_number, "string": restore_code}[
        FIELD_TYPES[name]
    ]
    return parse(col(name))


def is_missing_field(name: str) -> Column:
    """Check whether ``typed_field`` is null; for string fields this is much cheaper than parsing the value."""
    return (
        null_if_missing_marker(col(name))
        if FIELD_TYPES[name] == "string"
        else typed_field(name)
    ).isNull()


def restore_types(df: DataFrame) -> DataFrame:
    """Parse the accident fields from strings to their schema types. Other columns pass through."""
    input_cols = set(df.columns)
    return df.withColumns(
        {name: typed_field(name) for name in FIELDS if name in input_cols}
    )


def normalize_records(
    df: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize the year, time and commune strings, where present, to the landing format; add the integer ``year``.

    ``defaults`` overrides the fill values for missing fields: year 0, time ``0000`` and commune ``0000``.
    """
    df = df.fillna(dict(defaults)) if defaults else df
    normalizers = {
        "an": clock.normalize_year,
        "hrmn": clock.normalize_clock,
        "com": pad_code,
    }
    normalized = df.withColumns(
        {
            name: func(col(name))
            for name, func in normalizers.items()
            if name in df.columns
        }
    )
    year_cols = {"year": col("an"), "an": col("an").cast("string")}
    return normalized.withColumns(year_cols) if "an" in df.columns else normalized


def accident_hour() -> Column:
    """Derive the hour from ``hrmn``."""
    return clock.derive_hour(col("hrmn"))


def accident_date() -> Column:
    """Derive the date of a typed record."""
    return clock.derive_date(col("an"), col("mois"), col("jour"))


def has_severity() -> Column:
    """Check whether ``grav`` is a valid severity code."""
    return col("grav").between(UNINJURED, FATAL)


def is_fatal() -> Column:
    """Check whether ``grav`` marks a fatal accident."""
    return col("grav") == FATAL


def with_hour(df: DataFrame) -> DataFrame:
    """Add the ``hour`` column."""
    return df.withColumn("hour", accident_hour())


def with_accident_time(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``minute``, ``accident_date`` and the local ``accident_time``."""
    return with_hour(df).withColumns(
        {
            "minute": clock.derive_minute(col("hrmn")),
            "accident_date": accident_date(),
            "accident_time": clock.derive_timestamp(
                col("an"), col("mois"), col("jour"), col("hrmn")
            ),
        }
    )


def broken_rules(with_severity: bool = True) -> Column:
    """Validate a typed record against the documented value ranges and return the names of the violated rules."""

    def in_range(name: str, low: int, high: int) -> Column:
        return coalesce(col(name).between(low, high), lit(False))

    def exceeds_abs_limit(name: str, limit: int) -> Column:
        return (F.abs(name) > limit) & ~isnan(name)

    valid_year = in_range("an", FIRST_YEAR, LAST_YEAR)
    valid_month = in_range("mois", 1, 12)
    valid_day = in_range("jour", 1, 31)
    violations = {
        "year": ~valid_year,
        "month": ~valid_month,
        "day": ~valid_day,
        "date": valid_year & valid_month & valid_day & accident_date().isNull(),
        "time": accident_hour().isNull(),
        "severity": ~has_severity() if with_severity else lit(False),
        "coordinates": exceeds_abs_limit("lat", 90) | exceeds_abs_limit("lon", 180),
        "department": col("dep").isNull() | (col("dep") == ""),
    }
    return array_remove(
        array(
            *[when(failed, rule).otherwise("") for rule, failed in violations.items()]
        ),
        "",
    )
