"""Data profiling and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lower, trim

from roadlake.functions.numbers import integer_code
from roadlake.functions.text import null_if_empty
from roadlake.jobs import quality
from roadlake.operators import association, audit, profile, sketches
from roadlake.operators.records import with_hour
from roadlake.plans.common import read_typed_records
from roadlake.schema import KEY_COLUMNS, ONE_HOT_FIELDS
from roadlake.sources.tables import read_table
from roadlake.workspace import scratch_path


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of the cleaned file."""
    return profile.table_shape(read_table(spark, data_dir, "accidents"))


def preview_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of the first five accidents, ordered by accident ID."""
    return profile.preview(
        read_table(spark, data_dir, "accidents").select(*KEY_COLUMNS), "num_acc"
    )


def explore_cleaned_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column and compute exact statistics for the key columns."""
    return quality.explore(
        spark, read_table(spark, data_dir, "accidents"), scratch_path(spark, "report")
    )


def validate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate accidents against the documented value ranges and return one row per rule violation."""
    output_dir = scratch_path(spark, "validated")
    invalid_df = quality.validate(
        read_table(spark, data_dir, "accidents"),
        f"{output_dir}/passed",
        f"{output_dir}/failed",
    )
    return invalid_df.select("num_acc", explode("broken_rules").alias("rule_name"))


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw field completeness by year, counting nulls, null markers and invalid values separately."""
    return audit.null_profile_by_year(read_table(spark, data_dir, "raw_zone"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features and labels, parsing category codes as integers."""
    code_columns = {name: integer_code(col(name)) for name in ONE_HOT_FIELDS}
    features_df = with_hour(read_table(spark, data_dir, "accidents")).withColumns(
        code_columns
    )
    return association.feature_correlations(
        features_df, [*code_columns, "an", "mois", "hour", "lat", "lon", "grav"]
    )


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V for every pair of categorical features and labels."""
    columns = [*ONE_HOT_FIELDS, "com", "dep", "gps", "grav"]
    return association.category_associations(
        read_table(spark, data_dir, "accidents"), columns
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the coordinates and hour per department."""
    accidents_df = with_hour(read_table(spark, data_dir, "accidents"))
    quartiles_df = sketches.approx_quartiles(
        accidents_df, ["lat", "lon", "hour"], ["dep"]
    )
    return quartiles_df.withColumnRenamed("column_name", "feature")


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accident and address counts in the raw zone per partition, per year and overall."""
    return quality.summarize_distinct(
        read_typed_records(spark, data_dir), scratch_path(spark, "summaries")
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that occur in at least 0.1% of accidents, using bounded memory."""
    address = null_if_empty(lower(trim("adr"))).alias("address")
    return sketches.frequent_values(
        read_table(spark, data_dir, "accidents").select(address), "address", 0.001
    )


def sample_for_prototyping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of accidents, stratified by lighting class."""
    return quality.save_sample(
        read_table(spark, data_dir, "accidents"), scratch_path(spark, "sample")
    )
