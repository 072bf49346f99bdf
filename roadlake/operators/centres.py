"""Per-group accident centres, using Euclidean distance in degrees. All groups are processed together."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    atan2,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from roadlake.functions.geo import is_located
from roadlake.operators.frames import union_by_name
from roadlake.operators.joins import Lookup
from roadlake.operators.ranking import top_k_rows
from roadlake.operators.weiszfeld import update_centres_to_medians
from roadlake.workspace import materialize

_AXES = ("lat", "lon")
# A bin's width is about 1/20 of its distance from the anchor, which keeps the distance error under 0.03%.
_SECTOR_ANGLE = 2 * math.pi / 128
_MAX_PASSES = 20
# Floating-point precision limit of a coordinate, in degrees.
_PRECISION = 1e-13


def _squared_distance(lat_col: str, lon_col: str) -> Column:
    d_lat = col("lat") - col(lat_col)
    d_lon = col("lon") - col(lon_col)
    return d_lat * d_lat + d_lon * d_lon


def _nearest_zone(zones: range) -> Column:
    """Return the zone nearest to a point, given its group's centres in ``lat_<zone>`` and ``lon_<zone>`` columns."""
    distances = array(
        *[_squared_distance(f"lat_{zone}", f"lon_{zone}") for zone in zones]
    )
    return array_position(distances, array_min(distances))


def _centroid_update_aggs(zones: range) -> list[Column]:
    """Build the aggregates that compute each zone's count and updated centroid from a group's points."""
    aggs = []
    for zone in zones:
        weight = when(col("zone") == zone, col("weight"))
        aggs.append(coalesce(F.sum(weight), lit(0)).alias(f"n_{zone}"))
        for axis in _AXES:
            mean = F.sum(weight * col(axis)) / F.sum(weight)
            aggs.append(coalesce(mean, F.max(f"{axis}_{zone}")).alias(f"{axis}_{zone}"))
    return aggs


def zone_centres(
    accidents: DataFrame, by: str, n_zones: int, n_iterations: int
) -> DataFrame:
    """Run k-means per group, initialized from the distinct points with the smallest accident numbers.

    Ties are assigned to the lowest zone number, and an empty cluster keeps its previous centre.
    """
    zones = range(1, n_zones + 1)
    points = materialize(
        accidents.where(is_located())
        .groupBy(*_AXES, by)
        .agg(count("*").alias("weight"), F.min("num_acc").alias("first_num_acc"))
    )
    init_aggs = [
        F.max(when(col("zone") == zone, col(axis))).alias(f"{axis}_{zone}")
        for zone in zones
        for axis in _AXES
    ]
    centres = (
        top_k_rows(points, ["first_num_acc"], n_zones, "zone", [by])
        .groupBy(by)
        .agg(*init_aggs)
    )
    nearest_zone = _nearest_zone(zones)
    update_aggs = _centroid_update_aggs(zones)
    for _ in range(n_iterations):
        centres = (
            Lookup.of(centres)
            .attach(points, [by])
            .withColumn("zone", nearest_zone)
            .groupBy(by)
            .agg(*update_aggs)
        )
    zone_structs = [
        struct(
            lit(zone).alias("zone_no"),
            *[col(f"{axis}_{zone}").alias(f"centre_{axis}") for axis in _AXES],
            col(f"n_{zone}").alias("n_rows"),
        )
        for zone in zones
    ]
    return centres.select(by, inline(array(*zone_structs))).where(
        col("centre_lat").isNotNull()
    )


def _aggregate_polar_bins(points: DataFrame, anchors: Lookup, by: str) -> DataFrame:
    """Compute the point count and centroid of each log-polar bin (ring and sector) around a group's anchor.

    Rings widen with distance, so a group has fewer than 150,000 bins regardless of its point count.
    """
    d_lat, d_lon = (col(axis) - col(f"centre_{axis}") for axis in _AXES)
    distance = greatest(hypot(d_lat, d_lon), "resolution")
    return (
        anchors.attach(points, [by], "inner")
        .groupBy(
            *anchors.table.columns,
            floor(log(distance) / _SECTOR_ANGLE).alias("ring"),
            floor(atan2(d_lat, d_lon) / _SECTOR_ANGLE).alias("sector"),
        )
        .agg(
            count("*").alias("weight"),
            avg(d_lat).alias("north"),
            avg(d_lon).alias("east"),
        )
    )


def median_centres(
    accidents: DataFrame, by: str, tolerance: float = 0.001
) -> DataFrame:
    """Compute each group's geometric median, with a mean distance within relative ``tolerance`` of the minimum.

    To avoid dozens of scans, one pass aggregates the points into polar bins, from which a task computes the
    median. Replacing points with their bin centroids never increases the mean distance, so the bins also give
    a lower bound that a second pass uses to verify the result. Unconverged groups restart from that result.
    """
    points = accidents.where(is_located()).select(by, *_AXES)
    # The minimum mean distance exceeds extent / (2 n), so points much closer to the anchor count as coincident.
    extent = hypot(*[F.max(axis) - F.min(axis) for axis in _AXES])
    anchors = Lookup.of(
        points.groupBy(by).agg(
            *[
                percentile_approx(axis, 0.5, 1000).alias(f"centre_{axis}")
                for axis in _AXES
            ],
            (extent / count("*") * tolerance / 100).alias("resolution"),
        )
    )
    is_converged = (
        col("mean_distance") <= col("lower_bound") * (1 + tolerance) + _PRECISION
    )
    converged = []
    for _ in range(_MAX_PASSES):
        candidates = Lookup.of(
            update_centres_to_medians(
                _aggregate_polar_bins(points, anchors, by), anchors.table.columns
            )
        )
        evaluated = materialize(
            candidates.attach(points, [by], "inner")
            .groupBy(*anchors.table.columns, "lower_bound")
            .agg(
                count("*").alias("n_rows"),
                avg(sqrt(_squared_distance("centre_lat", "centre_lon"))).alias(
                    "mean_distance"
                ),
                avg(sqrt(_squared_distance("mean_lat", "mean_lon"))).alias(
                    "mean_distance_to_mean"
                ),
            )
        )
        converged.append(evaluated.where(is_converged))
        anchors = Lookup.of(
            evaluated.where(~is_converged).select(*anchors.table.columns)
        )
        if anchors.n_rows == 0:
            columns = (
                by,
                "n_rows",
                "centre_lat",
                "centre_lon",
                "mean_distance",
                "mean_distance_to_mean",
            )
            return union_by_name(converged).select(*columns)
    raise RuntimeError(
        f"no median within {tolerance} could be proven for {anchors.n_rows} groups"
    )
