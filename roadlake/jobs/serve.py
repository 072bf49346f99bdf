"""Serve the processed zone as SQL tables, search documents and dashboard panels."""

import logging
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from roadlake.functions.geo import is_valid_point
from roadlake.jobs.preprocess import PreprocessReport, build_processed_zone
from roadlake.operators.audit import audit_coordinates_by_file
from roadlake.operators.documents import (
    INDEX_NAME,
    SEARCHED_FIELDS,
    index_mapping,
    to_documents,
    with_location,
)
from roadlake.operators.hotspots import dashboard_panels
from roadlake.operators.records import with_hour
from roadlake.schema import NARROW_COLUMNS, PARTITION_COLUMNS, PROCESSED_TYPES
from roadlake.session import clone_session
from roadlake.sources import bulk, catalog, files
from roadlake.sources.editions import OutputKind, new_edition
from roadlake.sources.search_service import (
    ACCEPTED,
    SearchService,
    ensure_index,
    send_batches,
)
from roadlake.sources.zones import (
    read_partitioned,
    read_processed_zone,
    replace_table,
    write_partitioned,
)
from roadlake.workspace import materialize

log = logging.getLogger(__name__)

TABLE_NAME = "accidents_processed"
NARROW_VIEW_NAME = "accidents_narrow"

# Spark's default 4 MB open cost per file dominates with small files, packing all the largest ones into one task.
_SMALL_FILE_READ_CONF = {"spark.sql.files.openCostInBytes": "16k"}


class PublishedNames(NamedTuple):
    """Catalog names of the processed zone's full table and narrow view."""

    table: str
    narrow_view: str


class ExportReport(NamedTuple):
    """Counts of processed rows read, dropped and exported."""

    n_read: int
    n_dropped: int
    n_exported: int


class LoadReport(NamedTuple):
    """Result of loading an export into a search service; ``failures`` counts failed documents by error type."""

    index_created: bool
    n_accepted: int
    n_failed: int
    failures: dict[str, int]


def publish_tables(
    spark: SparkSession, processed: str, schema: str, schema_location: str | None = None
) -> PublishedNames:
    """Register the processed zone as an external table and a narrow view. Rerun after each rebuild."""
    names = PublishedNames(f"{schema}.{TABLE_NAME}", f"{schema}.{NARROW_VIEW_NAME}")
    catalog.create_namespace(spark, schema, schema_location)
    catalog.register_table(
        spark, names.table, PROCESSED_TYPES, processed, PARTITION_COLUMNS
    )
    catalog.register_view(spark, names.narrow_view, names.table, NARROW_COLUMNS)
    return names


def refresh_table(
    spark: SparkSession, raw: str, processed: str, table: str
) -> PreprocessReport:
    """Rebuild the processed zone from a raw zone and sync the table's partitions with the new data."""
    report = build_processed_zone(spark, raw, processed)
    catalog.register_table(spark, table, PROCESSED_TYPES, processed, PARTITION_COLUMNS)
    return report


def audit_processed_files(
    spark: SparkSession, processed: str, report: str
) -> DataFrame:
    """Write per-file row counts before and after the coordinate filter, and return the totals per partition."""
    audit_df = replace_table(
        audit_coordinates_by_file(read_processed_zone(spark, processed)), report
    )
    count_cols = [name for name in audit_df.columns if name.startswith("n_")]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return audit_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_files"), *sum_exprs
    )


def batches_folder(export: str) -> str:
    """Return the path of an export's bulk batches."""
    return f"{export}/batches"


def export_documents(
    spark: SparkSession,
    processed: str,
    export: str,
    index: str = INDEX_NAME,
    batch_size: int = bulk.BATCH_SIZE,
) -> ExportReport:
    """Write the index mapping if it is missing and export the documents, replacing any previous ones."""
    if not files.exists(spark, f"{export}/mapping.json"):
        files.create_json(spark, f"{export}/mapping.json", index_mapping())
    observation = Observation()
    processed_df = read_processed_zone(
        clone_session(spark, _SMALL_FILE_READ_CONF), processed
    ).observe(
        observation,
        count("*").alias("n_read"),
        count_if(is_valid_point()).alias("n_valid"),
    )
    entry = bulk.index_entry(index, col("num_acc"), struct("*"))
    with new_edition(spark, batches_folder(export), OutputKind.BULK_BATCHES) as folder:
        bulk.write_batches(to_documents(processed_df), entry, folder, batch_size)
    n_read = observation.get["n_read"]
    n_valid = observation.get["n_valid"]
    report = ExportReport(n_read, n_read - n_valid, n_valid)
    log.info("%s", report)
    return report


def export_changes(
    changes_df: DataFrame, export: str, index: str = INDEX_NAME
) -> DataFrame:
    """Write ``document_changes`` as bulk batches with their ``_counts.json``, and give the changes.

    A changed document is updated in part, so it keeps the fields that a change does not carry. Sending a batch
    twice does no harm.
    """
    changes_df = materialize(changes_df)
    action = col("index_action")
    doc_id = col("num_acc")
    document = struct("num_acc", *SEARCHED_FIELDS, "hour", "location")
    entry = (
        when(action == "create", bulk.index_entry(index, doc_id, document))
        .when(action == "update", bulk.update_entry(index, doc_id, document))
        .otherwise(bulk.delete_entry(index, doc_id))
    )
    action_counts = dict(changes_df.groupBy("index_action").count().collect())
    with new_edition(
        changes_df.sparkSession, batches_folder(export), OutputKind.BULK_BATCHES
    ) as folder:
        bulk.write_batches(with_location(with_hour(changes_df)), entry, folder)
        files.create_json(
            changes_df.sparkSession, f"{folder}/_counts.json", action_counts
        )
    log.info("index actions: %s", action_counts)
    return changes_df


def load_search_service(
    spark: SparkSession,
    export: str,
    service: SearchService,
    index: str = INDEX_NAME,
    max_connections: int = 64,
) -> LoadReport:
    """Create the index if needed and send an export's batches from at most ``max_connections`` concurrent tasks."""
    has_mapping = files.exists(spark, f"{export}/mapping.json")
    mapping = (
        files.read_json(spark, f"{export}/mapping.json")
        if has_mapping
        else index_mapping()
    )
    index_created = ensure_index(service, index, mapping)
    # Materialized results survive executor loss, so a completed task never reruns and resends its batches.
    results_df = materialize(
        send_batches(
            bulk.read_batches(spark, batches_folder(export)).coalesce(max_connections),
            service,
        )
    )
    outcome_counts = Counter(
        dict(results_df.groupBy("outcome").sum("n_documents").collect())
    )
    n_accepted = outcome_counts.pop(ACCEPTED, 0)
    report = LoadReport(
        index_created, n_accepted, outcome_counts.total(), dict(outcome_counts)
    )
    log.info("%s", report)
    return report


def refresh_dashboard(processed: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the data for the three dashboard panels and return the stored result."""
    panels_df = dashboard_panels(processed)
    with new_edition(
        processed.sparkSession, output_path, OutputKind.DASHBOARD
    ) as folder:
        write_partitioned(panels_df, folder, ["panel"])
    return read_partitioned(processed.sparkSession, output_path, dict(panels_df.dtypes))
