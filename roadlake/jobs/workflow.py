"""Restartable end-to-end pipeline from the cleaned file to the SQL table and the search export."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit

from roadlake.functions.clock import normalize_year
from roadlake.jobs.ingest import land_and_check, publish_accidents
from roadlake.jobs.preprocess import build_processed_zone
from roadlake.jobs.serve import batches_folder, export_documents, publish_tables
from roadlake.operators.frames import repartition_if_small, union_by_name
from roadlake.operators.messages import decode_json
from roadlake.sources import bulk, files
from roadlake.sources.delimited import read_cleaned
from roadlake.sources.topics import FolderTopic, Topic
from roadlake.sources.zones import read_raw_zone

log = logging.getLogger(__name__)


def _run_with_retry(name: str, stage: Callable, retry_pause_s: float):
    try:
        return stage()
    except Exception:
        log.exception(
            "stage %s failed and is tried once more in %s seconds", name, retry_pause_s
        )
        time.sleep(retry_pause_s)
        return stage()


def reconcile_stages(
    source: DataFrame,
    messages: DataFrame,
    raw: DataFrame,
    table: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Return per-year row counts for each stage's output, along with summary metrics from the table."""

    def count_by_year(
        df: DataFrame, year: Column, name: str, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(coalesce(year, lit(0)).alias("an")).agg(
            count("*").alias(name), *extra_aggs
        )

    table_metrics = (
        count_distinct("dep").alias("n_deps"),
        count("hour").alias("n_with_hour"),
        avg("lat").alias("mean_lat"),
        avg("lon").alias("mean_lon"),
    )
    stage_counts = [
        count_by_year(source, col("an"), "n_source"),
        count_by_year(
            decode_json(repartition_if_small(messages), ["an"]),
            normalize_year(col("an")),
            "n_published",
        ),
        count_by_year(raw, col("folder_year"), "n_landed"),
        count_by_year(table, col("an"), "n_in_table", *table_metrics),
        count_by_year(documents, col("an"), "n_exported"),
    ]
    count_cols = (
        "n_source",
        "n_published",
        "n_landed",
        "n_in_table",
        "n_exported",
        "n_deps",
        "n_with_hour",
    )
    max_exprs = [
        F.max(name).alias(name) for name in (*count_cols, "mean_lat", "mean_lon")
    ]
    return (
        union_by_name(stage_counts)
        .groupBy("an")
        .agg(*max_exprs)
        .fillna(0, list(count_cols))
    )


def run_workflow(
    spark: SparkSession,
    source: DataFrame | str,
    root: str,
    schema: str,
    topic: Topic | None = None,
    retry_pause_s: float = 10,
) -> DataFrame:
    """Publish, land, preprocess, register and export under ``root``, and return the ``reconcile_stages`` report.

    Each stage starts only after the previous one succeeds and is retried once on failure. A restart skips
    completed stages and reruns the interrupted one without losing or duplicating data.
    """
    accidents_df, topic = read_cleaned(spark, source), topic or FolderTopic(
        f"{root}/topic"
    )
    raw, processed, warehouse, export = (
        f"{root}/{name}" for name in ("raw", "processed", "warehouse", "export")
    )

    def run_if_incomplete(name: str, stage: Callable) -> None:
        marker_path = f"{root}/finished/{name}.json"
        if not files.exists(spark, marker_path):
            files.create_json(
                spark, marker_path, repr(_run_with_retry(name, stage, retry_pause_s))
            )

    run_if_incomplete("publish", lambda: publish_accidents(spark, accidents_df, topic))
    run_if_incomplete("land", lambda: land_and_check(accidents_df, topic, raw))
    run_if_incomplete("preprocess", lambda: build_processed_zone(spark, raw, processed))
    # The catalog may not persist across sessions, so this stage is never skipped.
    names = _run_with_retry(
        "register",
        lambda: publish_tables(spark, processed, schema, warehouse),
        retry_pause_s,
    )
    run_if_incomplete("export", lambda: export_documents(spark, processed, export))

    documents_df = bulk.read_entries(
        spark, batches_folder(export), {"an": "int"}
    ).select("document.an")
    raw_df = read_raw_zone(spark, raw)
    table_df = spark.table(names.table)
    return reconcile_stages(
        accidents_df, topic.read(spark), raw_df, table_df, documents_df
    )
