"""SparkSession setup for standalone jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Whole-stage codegen fuses a stage into one method, but the JVM does not JIT-compile methods above this size.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Each file has a fixed overhead regardless of size, so parallelize even small writes across all cores.
WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# The defaults run one listing job per year and one task per directory, whose overhead exceeds the listing time.
PARTITION_DISCOVERY_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}
# Without this, Spark keeps a completed step's shuffle files until garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **PARTITION_DISCOVERY_SETTINGS,
    **CODEGEN_SETTINGS,
    **SHUFFLE_CLEANUP_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("roadlake").config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``defaults`` to the config keys that are not already set.

    The original session is never modified, and is returned as is if every key is already set.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    if not unset_keys:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key in unset_keys:
        cloned_session.conf.set(key, defaults[key])
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to another session in the same application."""
    if spark is df.sparkSession:
        return df
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def with_session_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a session with ``defaults`` applied by ``clone_session``."""
    return bind_to_session(df, clone_session(df.sparkSession, defaults))
