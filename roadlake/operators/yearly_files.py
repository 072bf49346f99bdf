"""Parsing of the yearly CSV files, whose delimiter, quoting and columns change from year to year.

Each file's header becomes one row of a small layout table, which is joined onto the lines. All files are
thus parsed in one scan without a shuffle, regardless of the number of layouts or the size of any file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    trim,
    when,
)

from roadlake.functions import csv_text
from roadlake.functions.text import matches_glob, null_if_empty, text_array
from roadlake.operators.frames import split_by_validity, with_column_no_pushdown
from roadlake.operators.joins import Lookup
from roadlake.schema import FIELDS, SOURCE_NAMES
from roadlake.workspace import materialize

# Glob pattern matching the published yearly accident files.
FILE_PATTERN = "caracteristique-*.csv"
# Column limit of Spark's CSV reader.
MAX_COLUMNS = 20_480


def _place(field: str) -> Column:
    """Return the zero-based position of an accident field in the line's file, or -1 if it is absent."""
    return col("places")[FIELDS.index(field)]


def _value_at(position: Column) -> Column:
    return csv_text.field_value(col("fields"), position)


def _column_positions(column_names: Sequence[str]) -> Column:
    return transform(
        text_array(column_names),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )


def _is_well_formed() -> Column:
    return array_size("fields").eqNullSafe(col("n_columns"))


def _has_id() -> Column:
    return _value_at(_place("num_acc")).isNotNull()


def _n_extra_fields() -> Column:
    return array_size("fields") - col("n_columns")


def _repaired_value(field: str) -> Column:
    """Extract a field value, treating the line's extra fields as parts of its address."""
    address_pos = _place("adr")
    field_pos = _place(field)
    if field != "adr":
        return _value_at(
            when(field_pos > address_pos, field_pos + _n_extra_fields()).otherwise(
                field_pos
            )
        )
    parts = F.slice(
        "fields", when(address_pos >= 0, address_pos + 1), _n_extra_fields() + 1
    )
    return null_if_empty(
        call_function(
            "array_join", transform(parts, csv_text.unquote), col("delimiter")
        )
    )


def _is_repairable() -> Column:
    return (
        (_n_extra_fields() > 0)
        & (_place("adr") >= 0)
        & _repaired_value("num_acc").isNotNull()
    )


class YearlyFiles:
    """The lines of a set of CSV files, with the layout that each file's header declares.

    ``lines`` has ``file_name``, ``line_text`` and optionally ``line_no``; ``headers`` has one
    ``header`` per ``file_name``.
    """

    def __init__(self, lines: DataFrame, headers: DataFrame):
        header = col("header")
        delimiter = col("delimiter")
        column_names = transform(
            csv_text.split_fields(header, delimiter), csv_text.unquote
        )
        self._lines = lines
        self._position = [
            name for name in ("file_name", "line_no") if name in lines.columns
        ]
        self._layouts = Lookup.of(
            headers.withColumn("delimiter", csv_text.detect_delimiter(header))
            .withColumn(
                "names",
                coalesce(
                    column_names, csv_text.split_ignoring_quotes(header, delimiter)
                ),
            )
            .withColumns(
                {
                    "n_columns": size("names"),
                    "places": _column_positions(list(SOURCE_NAMES.values())),
                }
            )
        )

    @classmethod
    def from_numbered_lines(
        cls, lines: DataFrame, pattern: str = FILE_PATTERN
    ) -> "YearlyFiles":
        """Build from the lines of files matching ``pattern``, using each file's lowest ``line_no`` as its header."""
        lines = lines.where(matches_glob(col("file_name"), pattern))
        file_starts = lines.groupBy("file_name").agg(F.min("line_no").alias("start"))
        # The literal bound is pushed down to the scan, so finding the headers does not read all the text.
        leading_lines = lines.where(
            col("line_no") <= lit(file_starts.agg(F.max("start")).first()[0])
        )
        return cls(
            lines,
            leading_lines.groupBy("file_name").agg(
                min_by("line_text", "line_no").alias("header")
            ),
        )

    def _data_lines(self, layouts: Lookup | None = None) -> DataFrame:
        """Return the non-blank, non-header lines with their layout and split ``fields``."""
        line = col("line_text")
        lines = (layouts or self._layouts).attach(self._lines, ["file_name"], "inner")
        data_lines = lines.where((line != col("header")) & (trim(line) != ""))
        return with_column_no_pushdown(
            data_lines, "fields", csv_text.split_fields(line, col("delimiter"))
        )

    def layout_report(self) -> DataFrame:
        """Report each file's delimiter, deviations from the standard schema, and malformed line count."""
        counts = (
            self._data_lines()
            .groupBy("file_name")
            .agg(
                count("*").alias("n_data_lines"),
                count_if(~_is_well_formed()).alias("n_malformed"),
            )
        )
        expected_names = text_array(SOURCE_NAMES.values())
        return self._layouts.table.join(counts, "file_name", "left").select(
            "file_name",
            "delimiter",
            "n_columns",
            array_join(array_except(expected_names, "names"), ",").alias(
                "missing_columns"
            ),
            (col("n_columns") - size(array_intersect(expected_names, "names"))).alias(
                "n_extra"
            ),
            (col("names") == expected_names).alias("is_standard"),
            coalesce("n_data_lines", lit(0)).alias("n_data_lines"),
            coalesce("n_malformed", lit(0)).alias("n_malformed"),
        )

    def clean(self, repair_addresses: bool = False) -> tuple[DataFrame, DataFrame]:
        """Return the accident fields of valid lines as strings, and the rejected lines with a ``reason``.

        With ``repair_addresses``, lines that ``repair_split_addresses`` recovers also count as valid. The lines are
        parsed once into a materialized table that backs both results.
        """
        is_usable = (_is_well_formed() & _has_id()) | (
            _is_repairable() & repair_addresses
        )
        reason = (
            when(is_usable, None)
            .when(_is_well_formed(), "missing_id")
            .otherwise("malformed")
        )
        lines = self._data_lines().withColumn("reason", reason)
        is_valid = col("reason").isNull()
        values = {
            field: (
                _repaired_value(field) if repair_addresses else _value_at(_place(field))
            )
            for field in FIELDS
        }
        parsed = lines.select(
            "reason",
            *[when(is_valid, value).alias(field) for field, value in values.items()],
            *[
                when(~is_valid, col(name)).alias(name)
                for name in (*self._position, "line_text")
            ],
        )
        valid_df, rejected_df = split_by_validity(materialize(parsed), is_valid)
        return valid_df.select(*FIELDS), rejected_df.select(
            *self._position, "reason", "line_text"
        )

    def repair_split_addresses(self) -> DataFrame:
        """Parse lines with too many fields, assuming an unquoted delimiter split the address."""
        values = [_repaired_value(field).alias(field) for field in FIELDS]
        lines = self._data_lines().where(_is_repairable())
        return lines.select(
            *self._position, _n_extra_fields().alias("n_surplus"), *values
        )

    def conform_columns(self) -> DataFrame:
        """Map well-formed lines to the standard schema by name, or by position if the header has too many columns."""
        by_position = col("n_columns") > len(FIELDS)
        values = [
            _value_at(when(by_position, position).otherwise(_place(field))).alias(field)
            for position, field in enumerate(FIELDS)
        ]
        lines = self._data_lines().where(_is_well_formed())
        return lines.select(*self._position, by_position.alias("by_position"), *values)

    def header_names(self) -> dict[str, int]:
        """Return the number of files containing each column name, ordered by average header position."""
        column_stats = (
            self._layouts.table.select(
                posexplode(array_distinct("names")).alias("place", "name")
            )
            .groupBy("name")
            .agg(avg("place").alias("place"), count("*").alias("n_files"))
            .orderBy("place", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(column_stats) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than the {MAX_COLUMNS} columns that one file can hold"
            )
        return {row["name"]: row["n_files"] for row in column_stats}

    def stack(self, column_names: Sequence[str]) -> DataFrame:
        """Select the given columns from all well-formed lines; columns missing from a file are null."""
        layouts = Lookup.of(
            self._layouts.table.withColumn("places", _column_positions(column_names))
        )
        values = [
            _value_at(col("places")[position]).alias(name)
            for position, name in enumerate(column_names)
        ]
        return self._data_lines(layouts).where(_is_well_formed()).select(*values)
