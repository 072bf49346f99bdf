"""Queries that count accidents by time, department and conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from roadlake.operators import histograms
from roadlake.operators.fill_values import has_observed_point
from roadlake.operators.records import with_hour
from roadlake.plans.common import read_imputed_records
from roadlake.sources.tables import read_table


def department_hour_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count and centroid per department and hour."""
    return (
        with_hour(read_imputed_records(spark, data_dir))
        .groupBy("dep", "hour")
        .agg(
            count("*").alias("n_rows"),
            avg("lat").alias("centre_lat"),
            avg("lon").alias("centre_lon"),
            count_if(~has_observed_point()).alias("n_filled"),
        )
    )


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by hour of day."""
    buckets = histograms.histogram(
        with_hour(read_table(spark, data_dir, "accidents")), "hour"
    )
    return buckets.select(col("bucket").cast("int").alias("hour"), "n_rows")


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by year as stored, without normalizing abbreviated years."""
    buckets = histograms.histogram(read_table(spark, data_dir, "accidents"), "an")
    return buckets.select(col("bucket").cast("int").alias("an"), "n_rows")


def compare_hour_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the parsed hour with the hour taken from the first two characters of the time."""
    return histograms.compare_hour_rules(read_table(spark, data_dir, "accidents"))


def department_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per department and year, including empty years and the year-over-year change."""
    return histograms.department_year_histogram(
        read_table(spark, data_dir, "accidents")
    )


def weekday_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and fatal accidents by weekday and hour."""
    return histograms.weekday_hour_histogram(read_table(spark, data_dir, "accidents"))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent departments and lighting codes, for the pie charts."""
    return histograms.top_terms(
        read_table(spark, data_dir, "accidents"), ["dep", "lum"], k=10
    )


def severity_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate severity by lighting, weather and built-up area, with all subtotals."""
    return histograms.severity_by_conditions(
        read_table(spark, data_dir, "accidents"), ["lum", "atm", "agg"]
    )
