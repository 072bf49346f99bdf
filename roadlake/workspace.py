"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import sys
import tempfile
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from roadlake.session import SHUFFLE_CLEANUP_SETTINGS, with_session_defaults
from roadlake.sources.files import remove

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_ID = f"roadlake-{uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadlake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory in shared storage."""
    return f"{shared_folder(spark)}/{_RUN_ID}/{prefix}-{uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from a ``scratch_path``."""
    remove(spark, f"{shared_folder(spark)}/{_RUN_ID}")


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that returns its row count after it has been written.

    Apply this last: Spark counts a retried task only once in the write stage, but may overcount in earlier stages.
    """
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("n_rows")),
        lambda: observation.get["n_rows"],
    )


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet with the given ``options``.

    Unlike an RDD checkpoint, the output is columnar and gives the optimizer accurate size statistics.
    Upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with_session_defaults(df, SHUFFLE_CLEANUP_SETTINGS).write.options(
        **(options or {})
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the number of rows written."""
    observed_df, get_row_count = observe_row_count(df)
    return materialize(observed_df), get_row_count()


def materialize_head(df: DataFrame, n_rows: int) -> tuple[DataFrame, int]:
    """Collect the first ``n_rows`` of a DataFrame into a local relation and return it with its row count.

    For a few narrow rows, this avoids a Parquet round trip while still surviving executor loss.
    """
    spark = df.sparkSession
    rows = with_session_defaults(
        df.limit(n_rows), SHUFFLE_CLEANUP_SETTINGS
    )._jdf.collectAsList()
    return (
        DataFrame(spark._jsparkSession.createDataFrame(rows, df._jdf.schema()), spark),
        rows.size(),
    )


def register_pickle_by_value(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
