"""Geospatial queries on accident hotspots and clusters."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import centres, hotspots, neighbourhoods
from roadlake.operators.fill_values import has_observed_point
from roadlake.plans.common import read_imputed_records
from roadlake.sources.tables import read_table


def _read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidents")


def heatmap_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count and centroid per geohash cell at each zoom level, from region to street."""
    return hotspots.geo_grid(_read_accidents(spark, data_dir), lengths=range(2, 8))


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 street-level geohash cells by accident count."""
    return hotspots.top_hotspots(_read_accidents(spark, data_dir), length=7, k=100)


def department_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top five geohash cells by accident count."""
    return hotspots.group_hotspots(
        _read_accidents(spark, data_dir), "dep", length=6, k=5
    )


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geohash cells that rank in the top 50 by accident count in at least three years."""
    return hotspots.persistent_hotspots(
        _read_accidents(spark, data_dir), length=6, k=50, min_years=3
    )


def false_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the dashboard's top 100 hotspots are artifacts of mean-imputed coordinates."""
    return hotspots.false_hotspots(
        read_imputed_records(spark, data_dir), has_observed_point(), length=6, k=100
    )


def worst_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top ten streets by accident count. Coordinates are not required."""
    return hotspots.worst_streets(_read_accidents(spark, data_dir), k=10)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense grid cells into contiguous regions."""
    return hotspots.hotspot_regions(_read_accidents(spark, data_dir))


def repeat_accidents_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accident, count those within 100 metres in the preceding 30 days to detect emerging hotspots."""
    return neighbourhoods.find_nearby_precursors(
        _read_accidents(spark, data_dir), radius_m=100, n_days=30
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each year's accidents with DBSCAN, so that hotspots follow roads instead of a grid."""
    return neighbourhoods.cluster_by_density(
        _read_accidents(spark, data_dir), radius_m=100, min_accidents=4
    )


def accident_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five zone centroids per department with ten k-means iterations, for a map summary."""
    return centres.zone_centres(
        _read_accidents(spark, data_dir), "dep", n_zones=5, n_iterations=10
    )


def department_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's geometric median, which is more robust to outliers than the mean."""
    return centres.median_centres(_read_accidents(spark, data_dir), "dep")
