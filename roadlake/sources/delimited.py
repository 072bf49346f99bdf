"""Latin-1 CSV readers and writers for the yearly source files and the cleaned file derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
)

from roadlake.functions.numbers import parse_integer, parse_number
from roadlake.functions.text import matches_glob, to_latin1_characters
from roadlake.operators.yearly_files import FILE_PATTERN, YearlyFiles
from roadlake.schema import CLEANED_TYPES, SOURCE_NAMES, ddl
from roadlake.session import (
    WRITE_PARALLELISM_SETTINGS,
    CODEGEN_SETTINGS,
    PARTITION_DISCOVERY_SETTINGS,
    bind_to_session,
    with_session_defaults,
    clone_session,
)
from roadlake.sources.editions import OutputKind, current_edition_path
from roadlake.sources.zones import replacement_edition
from roadlake.workspace import observe_row_count

ENCODING = "ISO-8859-1"
# Semicolon-delimited with a header row. Embedded quotes are doubled and whitespace is preserved.
DIALECT = {
    "header": True,
    "sep": ";",
    "encoding": ENCODING,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path).where(n_quotes % 2 == 1).count() > 0


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, **options
) -> DataFrame:
    """Read a CSV file or directory as string columns, named positionally by ``columns`` or else by the header.

    Quoted values may contain newlines. An initial scan checks for them, since multiline mode limits each file
    to a single task; pass ``multiLine`` to skip the scan. ``options`` override the ``DIALECT`` defaults.
    """
    path = current_edition_path(spark, path)
    if "multiLine" not in options:
        options["multiLine"] = _has_multiline_values(spark, path)
    reader = spark.read.options(**(DIALECT | {"mode": "FAILFAST"} | options))
    if columns is not None:
        reader = reader.schema(ddl(dict.fromkeys(columns, "string")))
    return reader.csv(path)


def write_delimited(df: DataFrame, output_path: str) -> int:
    """Overwrite the output with quoted CSV and return the row count. Non-Latin-1 characters become ``?``."""
    observed_df, get_row_count = observe_row_count(df)
    with replacement_edition(df, output_path, OutputKind.CSV) as edition_path:
        with_session_defaults(observed_df, CODEGEN_SETTINGS).write.mode(
            "append"
        ).options(**DIALECT, quoteAll=True).csv(edition_path)
    return get_row_count()


def read_cleaned(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read cleaned accidents and cast them to ``CLEANED_TYPES``, omitting columns missing from the source.

    ``source`` is a DataFrame, the path of a ``.csv`` file or directory, or the path of a Parquet table.
    """
    if isinstance(source, str):
        is_csv = source.rstrip("/").endswith(".csv")
        source = (
            read_delimited(spark, source)
            if is_csv
            else spark.read.parquet(current_edition_path(spark, source))
        )
    renamed_df = source.withColumnsRenamed(
        {source_name: field for field, source_name in SOURCE_NAMES.items()}
    )
    source_types = dict(renamed_df.dtypes)

    def cast_column(name: str) -> Column:
        target_type = CLEANED_TYPES[name]
        if source_types[name] != "string" or target_type == "string":
            return col(name).cast(target_type)
        return (
            parse_integer(col(name))
            if target_type == "int"
            else parse_number(col(name), allow_exponent=True)
        )

    return renamed_df.select(
        *[
            cast_column(name).alias(name)
            for name in CLEANED_TYPES
            if name in source_types
        ]
    )


def _decode_line(raw_line: Column) -> Column:
    """Decode a Latin-1 line that Spark read as raw bytes, stripping the trailing carriage return of a CRLF."""
    line_bytes = raw_line.cast("binary")
    return decode(
        left(line_bytes, length(line_bytes) - raw_line.endswith("\r").cast("int")),
        ENCODING,
    )


def read_mixed_delimited(
    spark: SparkSession, input_dir: str, pattern: str = FILE_PATTERN
) -> YearlyFiles:
    """Read the Latin-1 files whose names match a glob pattern, regardless of their delimiters and columns.

    ``input_dir`` contains either plain files or the directories of part files written by ``write_line_files``.
    """
    raw_df = bind_to_session(
        clone_session(spark, PARTITION_DISCOVERY_SETTINGS).read.text(
            input_dir, lineSep="\n"
        ),
        spark,
    )
    file_name = (
        col("file_name").cast("string")
        if "file_name" in raw_df.columns
        else col("_metadata.file_name")
    )
    lines_df = raw_df.where(matches_glob(file_name, pattern)).select(
        file_name.alias("file_name"), "value", "_metadata"
    )
    part_file_name = col("_metadata.file_name")
    headers_df = (
        lines_df.where(col("_metadata.file_block_start") == 0)
        .withColumn(
            "reading_order",
            struct(
                length(part_file_name), part_file_name, monotonically_increasing_id()
            ),
        )
        .groupBy("file_name")
        .agg(_decode_line(min_by("value", "reading_order")).alias("header"))
    )
    return YearlyFiles(
        lines_df.select("file_name", _decode_line(col("value")).alias("line_text")),
        headers_df,
    )


def write_line_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write numbered lines as Latin-1 text partitioned by file name, with part files written in parallel."""
    encoded_text = encode(to_latin1_characters(col("line_text")), ENCODING).cast(
        "string"
    )
    sorted_df = (
        lines_df.withColumn("line_text", encoded_text)
        .orderBy("file_name", "line_no")
        .drop("line_no")
    )
    with_session_defaults(sorted_df, WRITE_PARALLELISM_SETTINGS).write.partitionBy(
        "file_name"
    ).text(output_dir, lineSep="\r\n")
