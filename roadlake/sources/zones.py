"""Partitioned Parquet zones: raw (string columns, by year) and processed (typed, by year and department)."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, when

from roadlake.schema import PROCESSED_TYPES, RAW_TYPES, ddl
from roadlake.session import (
    WRITE_PARALLELISM_SETTINGS,
    CODEGEN_SETTINGS,
    PARTITION_DISCOVERY_SETTINGS,
    bind_to_session,
    with_session_defaults,
    clone_session,
)
from roadlake.sources import files
from roadlake.sources.editions import OutputKind, current_edition_path, new_edition
from roadlake.workspace import observe_row_count

# File streams skip files older than maxFileAge. Set it high so that copies with preserved timestamps are not missed.
_MAX_FILE_AGE = "36500d"
# Use enough shuffle partitions to mostly isolate a hot key; AQE coalesces the small ones afterwards.
_MIN_SHUFFLE_PARTITIONS = 256
# Bounds on shuffle bytes per write task. Shuffle data is compressed, so sorting needs several times as much memory.
_LEAST_TASK_BYTES = 8 << 20
_MOST_TASK_BYTES = 64 << 20
# Each task keeps up to this many partition files open. Beyond that, it falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _reads_from(rows: DataFrame, folder: str) -> bool:
    prefix = f"{urlsplit(files.qualify_path(rows.sparkSession, folder)).path}/"
    return any(
        unquote(urlsplit(path).path).startswith(prefix) for path in rows.inputFiles()
    )


def replacement_edition(
    rows: DataFrame, output: str, kind: OutputKind
) -> AbstractContextManager[str]:
    """Return a ``new_edition`` context for replacing ``output`` with ``rows``, which may be read from it."""
    spark = rows.sparkSession
    return new_edition(
        spark,
        output,
        kind,
        is_also_input=files.exists(spark, output) and _reads_from(rows, output),
    )


def replace_table(rows: DataFrame, output: str) -> DataFrame:
    """Write the rows as a new edition of an unpartitioned table and read them back."""
    with replacement_edition(rows, output, OutputKind.TABLE) as folder:
        rows.write.mode("append").parquet(folder)
    return read_partitioned(rows.sparkSession, output, dict(rows.dtypes))


def _task_size_settings(rows: DataFrame) -> dict[str, str]:
    """Return settings that produce large files for large inputs while still using all cores for small ones."""
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )
    bytes_per_core = input_bytes // rows.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, _LEAST_TASK_BYTES), _MOST_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)
    } | WRITE_PARALLELISM_SETTINGS


def write_partitioned(
    rows: DataFrame,
    folder: str,
    by: Sequence[str],
    widen: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    options: Mapping[str, str | int] | None = None,
    few_partitions: bool = False,
) -> int:
    """Append partitioned Parquet to a folder using the writer ``options``, and return the row count.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks. Add large derived
    columns in ``widen``, which runs after the shuffle and sort. With ``few_partitions``, concurrent writers
    stream rows directly to their files, so tasks do not have to buffer them for sorting.
    """
    n_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_SHUFFLE_PARTITIONS,
    )
    balanced = rows.hint("rebalance", n_partitions, *by)
    df, get_row_count = observe_row_count(
        widen(balanced if few_partitions else balanced.sortWithinPartitions(*by))
    )
    settings = (
        _task_size_settings(rows)
        | CODEGEN_SETTINGS
        | (_CONCURRENT_WRITER_SETTINGS if few_partitions else {})
    )
    writer = with_session_defaults(df, settings).write.options(**(options or {}))
    writer.mode("append").partitionBy(*by).parquet(folder)
    return get_row_count()


def read_partitioned(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read a zone with its partition columns. The explicit schema stops department ``01`` being inferred as 1."""
    reader = clone_session(spark, PARTITION_DISCOVERY_SETTINGS).read.schema(ddl(types))
    return bind_to_session(
        reader.parquet(current_edition_path(spark, path)), spark
    ).select(*types)


def read_processed_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed zone."""
    return read_partitioned(spark, path, PROCESSED_TYPES)


def read_raw_zone(
    spark: SparkSession, path: str, types: Mapping[str, str] = RAW_TYPES
) -> DataFrame:
    """Read the accident fields as strings, adding ``folder_year`` and ``file_name`` from each row's source path.

    Files are found recursively because loaders use different layouts. Columns missing from a file are null.
    """
    file_path = col("_metadata.file_path")
    path_suffix = when(
        file_path.contains("/year="), substring_index(file_path, "/year=", -1)
    )
    folder_year = substring_index(path_suffix, "/", 1).try_cast("int")
    file_name = coalesce(concat(lit("year="), path_suffix), "_metadata.file_name")
    records = spark.read.schema(ddl(types)).parquet(
        current_edition_path(spark, path), recursiveFileLookup=True
    )
    return records.select(
        *types, folder_year.alias("folder_year"), file_name.alias("file_name")
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a path, processing each new file once."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(ddl(types)).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **rate_limit
    )
    return reader.parquet(path)
