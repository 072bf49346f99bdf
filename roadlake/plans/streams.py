"""Streaming queries that process all available input and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs.preprocess import save_fill_values
from roadlake.jobs.train import fit_classifier
from roadlake.ml.features import SEVERITY
from roadlake.plans.common import message_topic
from roadlake.schema import MESSAGE_ID
from roadlake.sources.tables import read_table, table_path
from roadlake.streaming import alerts, documents, enrich, landing, monitors
from roadlake.workspace import scratch_path


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unparseable messages to the dead-letter directory without blocking the stream, and return them."""
    _, dead_letter_df = landing.quarantine_messages(
        spark, message_topic(data_dir), scratch_path(spark, "sorted")
    )
    return dead_letter_df


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parseable messages so that producer retries do not create duplicate accidents."""
    return landing.drop_repeats(
        spark, message_topic(data_dir), scratch_path(spark, "distinct")
    )


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes, unparseable payloads and missing coordinates per minute."""
    return monitors.throughput(
        spark, message_topic(data_dir), scratch_path(spark, "throughput")
    )


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic's messages into load sessions using a five-second inactivity gap."""
    return monitors.load_sessions(
        spark, message_topic(data_dir), scratch_path(spark, "sessions")
    )


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard counts by department and hour as messages arrive."""
    return monitors.dashboard_counts(
        spark, message_topic(data_dir), scratch_path(spark, "counts")
    )


def stream_fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each department's mean coordinates and most frequent GPS zone as raw files arrive."""
    stats_df = monitors.update_imputation_statistics(
        spark, table_path(data_dir, "raw_zone"), scratch_path(spark, "statistics")
    )
    return stats_df.select(
        "dep",
        "n_rows",
        "n_lat",
        "n_lon",
        "mean_lat",
        "mean_lon",
        "mode_gps",
        "mode_rows",
    )


def stream_fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in incoming messages using fill values computed from the raw zone."""
    fill_values_path = scratch_path(spark, "fill-values")
    save_fill_values(spark, table_path(data_dir, "raw_zone"), fill_values_path)
    imputed_df = enrich.impute_messages(
        spark, message_topic(data_dir), fill_values_path, scratch_path(spark, "filled")
    )
    return imputed_df.select(
        *MESSAGE_ID, "num_acc", "an", "dep", "com", "adr", "gps", "lat", "lon", "hour"
    )


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest search document for each accident from the stream of reports and corrections."""
    return documents.index_documents(
        spark, message_topic(data_dir), scratch_path(spark, "documents")
    )


def stream_hotspot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geohash cell in the stream with the time, if any, at which it reached five distinct accidents."""
    return alerts.hotspot_alerts(
        spark, message_topic(data_dir), scratch_path(spark, "alerts")
    )


def stream_score_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a severity model, then use it to score incoming messages, which have no severity label."""
    model_path = scratch_path(spark, "model")
    fit_classifier(read_table(spark, data_dir, "accidents"), SEVERITY, "forest").save(
        spark, model_path
    )
    return enrich.score_severity(
        spark, message_topic(data_dir), model_path, scratch_path(spark, "scores")
    )
