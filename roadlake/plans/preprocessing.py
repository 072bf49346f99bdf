"""Queries on the preprocessing of raw records: type casting, imputation and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlake.jobs.preprocess import load_vocabulary, save_category_index
from roadlake.operators import impute, records
from roadlake.operators.encode import count_unseen, one_hot_encode
from roadlake.operators.fill_values import CONSTANT_FILLS, COORDINATES, FillValues
from roadlake.operators.messages import decode_typed_messages
from roadlake.plans.common import (
    read_imputed_records,
    read_topic_messages,
    materialize_processed_zone,
    read_typed_records,
)
from roadlake.schema import MESSAGE_ID, ONE_HOT_COLUMNS, ONE_HOT_FIELDS
from roadlake.sources.tables import read_table
from roadlake.sources.zones import read_processed_zone
from roadlake.workspace import scratch_path


def preprocess_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed zone: typed, imputed records with the hour and five one-hot encoded columns."""
    return read_processed_zone(spark, materialize_processed_zone(spark, data_dir))


def restore_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw zone to its schema types, replacing missing-value markers and invalid values with null."""
    return read_typed_records(spark, data_dir)


def _imputed_with_original_department(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_imputed_records(spark, data_dir).select(
        "num_acc", col("unfilled_dep").alias("dep"), *columns
    )


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute coordinates with the department mean, falling back to the global mean, and report each value's source."""
    return _imputed_with_original_department(
        spark, data_dir, "lat", "lon", "lat_source", "lon_source"
    )


def impute_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the coordinate zone with the department mode, falling back to the global mode, and report its source."""
    return _imputed_with_original_department(spark, data_dir, "gps", "gps_source")


def impute_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute address and commune with constants, and department with the global mode."""
    code_columns = ("adr", "com", "dep")
    n_filled = sum(col(name).isNull().cast("int") for name in code_columns)
    typed_df = read_typed_records(spark, data_dir).select(
        "num_acc", *code_columns, n_filled.alias("n_filled")
    )
    return impute.impute_global_mode(
        impute.impute_constants(typed_df, CONSTANT_FILLS), "dep"
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputation counts and fill values per department."""
    return FillValues.learn(read_typed_records(spark, data_dir)).report()


def impute_cleaned_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the cleaned file's coordinates and coordinate zone in stages for modelling, treating NaN as missing."""
    return (
        read_table(spark, data_dir, "accidents")
        .select("num_acc", "dep", *COORDINATES, "gps")
        .transform(impute.impute_group_mean, COORDINATES, ["dep"])
        .transform(impute.impute_global_mean, COORDINATES)
        .transform(impute.impute_group_mode, "gps", "dep")
        .transform(impute.impute_global_mode, "gps")
    )


def derive_accident_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each accident's hour, minute, date and local timestamp."""
    timestamped_df = records.with_accident_time(
        read_table(spark, data_dir, "accidents")
    )
    return timestamped_df.select(
        "num_acc", "hour", "minute", "accident_date", "accident_time"
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a frequency-ordered index for each categorical column."""
    return save_category_index(
        read_table(spark, data_dir, "accidents"), scratch_path(spark, "index")
    )


def encode_with_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new messages with the cleaned file's vocabulary to keep feature indices consistent."""
    index_path = scratch_path(spark, "index")
    save_category_index(
        read_table(spark, data_dir, "accidents"), index_path, ONE_HOT_FIELDS
    )
    vocabulary = load_vocabulary(spark, index_path)
    messages = decode_typed_messages(
        read_topic_messages(spark, data_dir), ["num_acc", *ONE_HOT_FIELDS]
    )
    n_unseen = count_unseen(vocabulary).alias("n_unseen")
    return one_hot_encode(messages, vocabulary).select(
        *MESSAGE_ID, "num_acc", *ONE_HOT_COLUMNS, n_unseen
    )
