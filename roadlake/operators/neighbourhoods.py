"""Spatial neighbourhood analysis: recent nearby accidents (precursors) and density-based clustering.

Accidents with identical coordinates are first aggregated into one weighted *site*, so a hotspot costs no more
than a single accident. Site IDs are assigned in tie-breaking order, so searches only need to compare IDs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from roadlake.functions.geo import chord_length, to_cartesian, is_located
from roadlake.operators.components import with_component
from roadlake.operators.frames import union_by_name
from roadlake.operators.joins import join_back, join_salted
from roadlake.operators.proximity import (
    AXES,
    CUBE,
    CUBE_CAPACITY,
    cube_of,
    find_connected_cube_pairs,
    join_within_distance,
)
from roadlake.operators.ranking import Order, with_ordered_id
from roadlake.operators.records import accident_date
from roadlake.workspace import materialize

# A dense cube with more sites than this fraction of the capacity is linked as a whole, not site by site.
_DENSE_FRACTION = 1 / 8


def _aggregate_sites(points: DataFrame, time_col: str, order: Order) -> DataFrame:
    """Aggregate by point and ``time_col`` into ``n_accidents``, ``first_num_acc``, a ``site`` ID and a 3D position."""
    sites = points.groupBy("lat", "lon", time_col).agg(
        count("*").alias("n_accidents"), F.min("num_acc").alias("first_num_acc")
    )
    return with_ordered_id(sites, order, "site").withColumns(
        to_cartesian(col("lat"), col("lon"))
    )


def find_nearby_precursors(
    accidents: DataFrame, radius_m: float, n_days: int, capacity: int = CUBE_CAPACITY
) -> DataFrame:
    """For each geolocated, dated accident, find those within the radius in the preceding ``n_days`` days.

    Returns ``n_precursors``, ``last_precursor`` (ties broken by smallest accident number) and ``days_since`` it.
    """
    points = accidents.where(is_located()).select(
        "num_acc", "lat", "lon", unix_date(accident_date()).alias("day")
    )
    points = points.where(col("day").isNotNull())
    sites = _aggregate_sites(points, "day", [desc("day"), "first_num_acc"])

    # Join within time buckets twice as long as the lookback window, so each window overlaps at most two.
    day, period_days = col("day"), 2 * n_days
    periods = sequence(
        floor((day - n_days) / period_days), floor((day - 1) / period_days)
    )
    probes = sites.select("site", "day", *AXES, explode(periods).alias("period"))
    candidates = sites.select(
        *AXES,
        floor(day / period_days).alias("period"),
        day.alias("earlier_day"),
        col("n_accidents").alias("n_precursors"),
        col("site").alias("last_site"),
    )
    measures = {"n_precursors": F.sum, "last_site": F.min}
    precursors = (
        join_within_distance(
            probes,
            candidates,
            chord_length(radius_m),
            ["period"],
            ["earlier_day"],
            measures,
            capacity,
        )
        .where((day - col("earlier_day")).between(1, n_days))
        .groupBy("site")
        .agg(
            *[agg_fn(name).alias(name) for name, agg_fn in measures.items()],
            F.min(day - col("earlier_day")).alias("days_since"),
        )
    )
    accident_ids = sites.select(
        col("site").alias("last_site"), col("first_num_acc").alias("last_precursor")
    )
    precursors_with_ids = join_salted(
        materialize(precursors), accident_ids, ["last_site"], "inner"
    ).drop("last_site")
    site_results = sites.select("site", "lat", "lon", "day", "n_accidents").join(
        precursors_with_ids, "site", "left"
    )
    return join_back(
        points, materialize(site_results), ["lat", "lon", "day"], "n_accidents"
    ).select(
        "num_acc",
        coalesce("n_precursors", lit(0)).alias("n_precursors"),
        "last_precursor",
        "days_since",
    )


def _assign_units(
    sites: DataFrame, cube_width: float, min_accidents: int, capacity: int
) -> DataFrame:
    """Assign each site a ``unit``: the smallest site ID in its cube if the cube ``is_dense``, otherwise its own ID.

    All accidents in a cube are neighbours, so those in a dense cube are all core points of one cluster.
    """
    sites_with_cube = sites.withColumns(cube_of(cube_width))
    cubes = sites_with_cube.groupBy("an", *CUBE).agg(
        count("*").alias("n_sites"),
        (F.sum("n_accidents") >= min_accidents).alias("is_dense"),
        F.min("site").alias("first_site"),
    )
    return materialize(
        join_back(sites_with_cube, materialize(cubes), ["an", *CUBE], "n_sites").select(
            *sites.columns,
            "is_dense",
            (col("is_dense") & (col("n_sites") > capacity * _DENSE_FRACTION)).alias(
                "is_crowded"
            ),
            when(col("is_dense"), col("first_site"))
            .otherwise(col("site"))
            .alias("unit"),
        )
    )


def _find_neighbour_pairs(
    units: DataFrame, max_distance: float, cube_width: float, capacity: int
) -> DataFrame:
    """Find pairs of neighbouring units ``a`` and ``b``.

    A single-site unit ``a`` is paired with every unit within ``max_distance``, including itself, and ``n_near``
    counts that unit's accidents in range. Two dense units are paired once, with ``is_dense`` set.
    """
    probes = units.where(~col("is_crowded")).select(
        "an", *AXES, col("unit").alias("a"), "is_dense"
    )
    candidates = units.withColumnsRenamed(
        {"unit": "b", "is_dense": "is_dense_too", "n_accidents": "n_near"}
    )
    group_cols = ["b", "is_dense_too", "is_crowded"]
    pairs = (
        join_within_distance(
            probes,
            candidates,
            max_distance,
            ["an"],
            group_cols,
            {"n_near": F.sum},
            capacity,
        )
        .where(
            ~col("is_dense")
            | col("is_crowded")
            | (col("is_dense_too") & (col("a") < col("b")))
        )
        .groupBy("a", "b", "is_dense")
        .agg(F.sum("n_near").alias("n_near"))
    )
    crowded_units = units.where("is_crowded")
    if not crowded_units.isEmpty():
        cube_pairs = find_connected_cube_pairs(
            crowded_units, max_distance, cube_width, ["an"], "unit"
        )
        pairs = union_by_name([pairs, cube_pairs.withColumn("is_dense", lit(True))])
    return materialize(pairs)


def _find_core_units(
    units: DataFrame, pairs: DataFrame, min_accidents: int
) -> DataFrame:
    """Return every dense ``unit`` and every single-site unit with at least ``min_accidents`` in range."""
    dense_units = units.where(col("is_dense") & (col("site") == col("unit")))
    sparse_counts = (
        pairs.where(~col("is_dense")).groupBy("a").agg(F.sum("n_near").alias("n_near"))
    )
    return materialize(
        dense_units.select("unit").union(
            sparse_counts.where(col("n_near") >= min_accidents).select("a")
        )
    )


def _label_clusters(
    units: DataFrame, core_units: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Assign a ``cluster_id`` to every core ``unit`` using connected components."""
    sparse_pairs = pairs.where(~col("is_dense"))
    sparse_edges = sparse_pairs.join(core_units.toDF("a"), "a", "left_semi").join(
        core_units.toDF("b"), "b", "left_semi"
    )
    members = with_component(
        core_units, "unit", union_by_name([pairs.where("is_dense"), sparse_edges])
    )
    clusters = members.groupBy("component").agg(
        F.min("unit").alias("site"), count("*").alias("n_units")
    )
    clusters_with_ids = clusters.join(
        units.select("site", col("first_num_acc").alias("cluster_id")), "site"
    )
    return join_back(
        members, materialize(clusters_with_ids), ["component"], "n_units"
    ).select("unit", "cluster_id")


def cluster_by_density(
    accidents: DataFrame,
    radius_m: float,
    min_accidents: int,
    capacity: int = CUBE_CAPACITY,
) -> DataFrame:
    """Run exact DBSCAN on each year's geolocated accidents, returning their ``point_kind`` and ``cluster_id``.

    An accident is ``core`` with at least ``min_accidents`` within the radius (including itself), ``border`` if
    it neighbours a core point, and ``noise`` otherwise. A cluster's ID is its smallest core accident number,
    and a border point joins the neighbouring cluster with the smallest ID.
    """
    max_distance = chord_length(radius_m)
    # Size the cubes so that even opposite corners are within range of each other.
    cube_width = 0.999 * max_distance / math.sqrt(len(AXES))
    points = accidents.where(is_located()).select("num_acc", "lat", "lon", "an")
    units = _assign_units(
        _aggregate_sites(points, "an", ["first_num_acc"]),
        cube_width,
        min_accidents,
        capacity,
    )
    pairs = _find_neighbour_pairs(units, max_distance, cube_width, capacity)
    core_units = _find_core_units(units, pairs, min_accidents)
    clusters = _label_clusters(units, core_units, pairs)
    border_units = (
        pairs.where(~col("is_dense"))
        .join(core_units.toDF("a"), "a", "left_anti")
        .join(clusters.toDF("b", "cluster_id"), "b")
        .groupBy(col("a").alias("unit"))
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    units_by_kind = {"core": clusters, "border": border_units}
    unit_labels = union_by_name(
        df.withColumn("point_kind", lit(kind)) for kind, df in units_by_kind.items()
    )
    site_labels = units.select("unit", "lat", "lon", "an", "n_accidents").join(
        unit_labels, "unit", "left"
    )
    labelled_df = join_back(
        points, materialize(site_labels), ["lat", "lon", "an"], "n_accidents"
    )
    return labelled_df.select(
        "num_acc",
        coalesce("point_kind", lit("noise")).alias("point_kind"),
        "cluster_id",
    )
