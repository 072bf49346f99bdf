"""Serving layer queries over the processed zone: SQL tables, search documents and the dashboard."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, size

from roadlake.jobs import serve
from roadlake.jobs.workflow import run_workflow
from roadlake.operators.documents import DOCUMENT_TYPES, INDEX_NAME
from roadlake.operators.frames import literal_frame, union_by_name
from roadlake.operators.records import with_hour
from roadlake.plans.common import (
    read_imputed_records,
    message_topic,
    materialize_processed_zone,
)
from roadlake.sources.bulk import read_entries
from roadlake.sources.catalog import create_namespace, query_table
from roadlake.sources.search_service import HttpSearchService
from roadlake.sources.tables import read_table, table_path
from roadlake.streaming.landing import RawZoneLoader
from roadlake.workspace import materialize, scratch_path

SEARCH_URL_SETTING = "spark.roadlake.searchUrl"

MONTHLY_NIGHT_SHARE = """
SELECT an, dep, mois,
       count(*) AS n_rows,
       count_if(hour >= 22 OR hour <= 5) AS n_night,
       try_divide(count_if(hour >= 22 OR hour <= 5), count(hour)) AS night_share,
       count_if(atm <> '1') AS n_bad_weather
FROM IDENTIFIER(:table)
WHERE an BETWEEN 2015 AND 2020 AND dep IN ('75', '01', '2A')
GROUP BY an, dep, mois
"""


def _new_schema_name() -> str:
    return f"roadlake_{uuid4().hex}"


def _build_and_publish_tables(
    spark: SparkSession, data_dir: str
) -> serve.PublishedNames:
    processed_path = materialize_processed_zone(spark, data_dir)
    return serve.publish_tables(
        spark, processed_path, _new_schema_name(), scratch_path(spark, "schema")
    )


def _build_and_export_documents(
    spark: SparkSession, data_dir: str
) -> tuple[str, serve.ExportReport]:
    export_path = scratch_path(spark, "export")
    return export_path, serve.export_documents(
        spark, materialize_processed_zone(spark, data_dir), export_path
    )


def register_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed zone as an external table and return its per-partition counts."""
    return (
        spark.table(_build_and_publish_tables(spark, data_dir).table)
        .groupBy("an", "dep")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("num_acc").alias("n_accidents"),
            count("hour").alias("n_with_hour"),
            F.max(size("lum_ohe")).alias("lum_slots"),
        )
    )


def register_narrow_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the 14-column view over the processed zone and return its rows."""
    return spark.table(_build_and_publish_tables(spark, data_dir).narrow_view)


def query_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts and the night-time share for three departments, using partition pruning."""
    return query_table(
        spark, MONTHLY_NIGHT_SHARE, _build_and_publish_tables(spark, data_dir).table
    )


def refresh_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-partition counts before and after rebuilding the table's zone in place from the topic."""
    schema = _new_schema_name()
    processed_path = scratch_path(spark, "processed")
    reloaded_raw_path = scratch_path(spark, "raw")
    table = f"{schema}.{serve.TABLE_NAME}"

    def aggregate_by_partition(
        df: DataFrame, count_alias: str, *metrics: Column
    ) -> DataFrame:
        return df.groupBy("an", "dep").agg(count("*").alias(count_alias), *metrics)

    create_namespace(spark, schema, scratch_path(spark, "schema"))
    serve.refresh_table(spark, table_path(data_dir, "raw_zone"), processed_path, table)
    before_df = materialize(aggregate_by_partition(spark.table(table), "n_before"))
    RawZoneLoader(spark, message_topic(data_dir), reloaded_raw_path).reload()
    serve.refresh_table(spark, reloaded_raw_path, processed_path, table)

    metrics = avg("lat").alias("mean_lat"), F.max(size("atm_ohe")).alias("atm_slots")
    table_stats_df = aggregate_by_partition(spark.table(table), "n_in_table", *metrics)
    storage_counts_df = aggregate_by_partition(
        spark.read.schema("an int, dep string").parquet(processed_path), "n_at_location"
    )
    count_columns = ["n_before", "n_in_table", "n_at_location"]
    agg_exprs = [
        F.max(name).alias(name) for name in (*count_columns, "mean_lat", "atm_slots")
    ]
    return (
        union_by_name([before_df, table_stats_df, storage_counts_df])
        .groupBy("an", "dep")
        .agg(*agg_exprs)
        .fillna(0, count_columns)
    )


def audit_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each processed partition's files and row counts before and after the search export's coordinate filter."""
    return serve.audit_processed_files(
        spark, materialize_processed_zone(spark, data_dir), scratch_path(spark, "audit")
    )


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed zone as search documents and read them back from the bulk batches."""
    output_fields = ("an", "dep", "gps", "com", "adr", "hrmn", "hour", "lum_ohe")
    export_path, _ = _build_and_export_documents(spark, data_dir)
    field_types = {name: DOCUMENT_TYPES[name] for name in (*output_fields, "location")}
    return read_entries(spark, serve.batches_folder(export_path), field_types).select(
        "index_name",
        "doc_id",
        *[f"document.{name}" for name in output_fields],
        *[
            col(f"document.location.{axis}").alias(f"location_{axis}")
            for axis in ("lat", "lon")
        ],
    )


def load_search_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported documents into the service at ``spark.roadlake.searchUrl`` and return a one-row summary.

    If the URL is not configured, the load is skipped and all documents are reported as unsent.
    """
    export_path, export_report = _build_and_export_documents(spark, data_dir)
    summary = False, export_report.n_exported, 0, 0, export_report.n_exported
    if url := spark.conf.get(SEARCH_URL_SETTING, None):
        load_report = serve.load_search_service(
            spark, export_path, HttpSearchService(url)
        )
        summary = (
            load_report.index_created,
            export_report.n_exported,
            load_report.n_accepted,
            load_report.n_failed,
            0,
        )
    column_types = {"index_name": "string", "index_created": "boolean"}
    column_types |= dict.fromkeys(
        ("n_exported", "n_accepted", "n_failed", "n_unsent"), "bigint"
    )
    return literal_frame(spark, [(INDEX_NAME, *summary)], column_types)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the dashboard data: the heatmap, accidents by hour and accidents by department."""
    return serve.refresh_dashboard(
        with_hour(read_imputed_records(spark, data_dir)),
        scratch_path(spark, "dashboard"),
    )


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow from the cleaned file to the search export and return each stage's row count per year."""
    accidents_df = read_table(spark, data_dir, "accidents")
    return run_workflow(
        spark, accidents_df, scratch_path(spark, "workflow"), _new_schema_name()
    )
