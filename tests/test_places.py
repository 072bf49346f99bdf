"""Test distance joins, spatial clustering and geometric medians against brute-force results."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, rand, spark_partition_id

from roadlake.operators import centres
from roadlake.operators.components import connected_components
from roadlake.operators.hotspots import hotspot_regions
from roadlake.operators.joins import ROWS_PER_TASK_SETTING
from roadlake.operators.neighbourhoods import cluster_by_density, find_nearby_precursors
from roadlake.operators.proximity import join_within_distance
from tests.helpers import (
    make_accidents_df,
    assert_same_rows,
    make_df,
    collect_rows,
    with_settings,
)

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def generate_dense_clusters(seed):
    """Generate clusters with spreads of up to 400 metres in Paris, across the date line and at the North Pole."""
    rng, points = random.Random(seed), []
    for lat, lon in [(48.85, 2.31), (-16.5, 180.0)]:
        for spread in (0, 0.001, 3, 3, 3, 15, 15, 15, 60, 400):
            north = rng.uniform(-220, 220)
            east = rng.uniform(-220, 220)
            for _ in range(30):
                shifted_lon = (
                    lon + (east + rng.uniform(-spread, spread)) * DEGREES_PER_METRE
                )
                points.append(
                    (
                        lat
                        + (north + rng.uniform(-spread, spread)) * DEGREES_PER_METRE,
                        (shifted_lon + 180) % 360 - 180,
                    )
                )
    return points + [
        (90 - rng.uniform(0, 150) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(30)
    ]


def neighbour_matrix(points):
    lat, lon = np.radians(points).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
        <= 100
    )


@pytest.mark.parametrize("capacity", [8, 256])
def test_nearby_precursors_match_brute_force(spark, capacity):
    rng = random.Random(5)
    points = generate_dense_clusters(5)
    rng.shuffle(points)
    dates = [date(2015, 12, 1) + timedelta(rng.randrange(70)) for _ in points]
    rows = [
        dict(lat=lat, lon=lon, an=day.year, mois=day.month, jour=day.day)
        for (lat, lon), day in zip(points, dates)
    ]
    expected = []
    for i, is_neighbour in enumerate(neighbour_matrix(points)):
        candidates = [
            ((dates[i] - dates[j]).days, f"{j:06}")
            for j in np.flatnonzero(is_neighbour)
        ]
        precursors = [candidate for candidate in candidates if 1 <= candidate[0] <= 30]
        expected.append(
            (
                f"{i:06}",
                len(precursors),
                *reversed(min(precursors, default=(None, None))),
            )
        )
    assert_same_rows(
        find_nearby_precursors(make_accidents_df(spark, rows), 100, 30, capacity),
        expected,
    )


def clusters_by_brute_force(points, years):
    adjacency = neighbour_matrix(points) & np.equal.outer(
        np.array(years), np.array(years)
    )
    is_core = adjacency.sum(axis=1) >= 4
    noise_label = len(points)
    labels = np.where(is_core, np.arange(noise_label), noise_label)
    while not np.array_equal(
        labels,
        next_labels := np.where(adjacency & is_core, labels, noise_label).min(axis=1),
    ):
        labels = next_labels
    point_types = np.where(
        is_core, "core", np.where(labels < noise_label, "border", "noise")
    ).tolist()
    return [
        (f"{i:06}", point_types[i], f"{label:06}" if label < noise_label else None)
        for i, label in enumerate(labels)
    ]


@pytest.mark.parametrize("capacity", [8, 256])
def test_density_clusters_match_brute_force(spark, capacity):
    rng = random.Random(6)
    points = generate_dense_clusters(6)
    rng.shuffle(points)
    years = [rng.choice([2015, 2015, 2015, 2016, None]) for _ in points]
    expected = clusters_by_brute_force(points, years)
    assert {point_type for _, point_type, _ in expected} == {"core", "border", "noise"}
    accidents_df = make_accidents_df(
        spark, [dict(lat=lat, lon=lon, an=an) for (lat, lon), an in zip(points, years)]
    )
    assert_same_rows(cluster_by_density(accidents_df, 100, 4, capacity), expected)


def test_dense_clusters_merge_only_if_a_pair_is_within_radius(spark):
    def make_parallel_streets(an, gap_m):
        offsets = [
            (across, along)
            for across in (0, gap_m)
            for along in np.arange(0, 120, 0.25)
        ]
        return [
            dict(
                an=an,
                lat=(a + b) * DEGREES_PER_METRE / 2**0.5,
                lon=10 + (b - a) * DEGREES_PER_METRE / 2**0.5,
            )
            for a, b in offsets
        ]

    clusters_df = cluster_by_density(
        make_accidents_df(
            spark, make_parallel_streets(1, 99.99) + make_parallel_streets(2, 100.01)
        ),
        100,
        4,
    )
    assert_same_rows(
        clusters_df.groupBy("cluster_id").count(),
        [("000000", 960), ("000960", 480), ("001440", 480)],
    )


def test_cluster_fully_within_radius_is_counted_without_enumerating_pairs(spark):
    points_df = spark.range(20_000).select(
        *[(rand(seed) * 30 + 200).alias(axis) for seed, axis in enumerate("xyz")]
    )
    joined_df = join_within_distance(
        points_df, points_df.withColumn("n", lit(1)), 100, [], [], {"n": F.sum}
    )
    assert collect_rows(joined_df.groupBy("n").count()) == [(20_000, 20_000)]


def test_distance_join_distributes_skewed_probes_across_partitions(spark):
    coordinate_exprs = [
        "if(id % 3 = 0, 40D, id * 80 + 40D) AS x",
        "40D AS y",
        "40D AS z",
    ]
    probes_df = spark.range(0, 2400, numPartitions=8).selectExpr(
        "id", *coordinate_exprs
    )
    points_df = probes_df.drop("id").distinct().withColumn("weight", lit(1))
    small_task_settings = {
        ROWS_PER_TASK_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, small_task_settings):
        joined_df = join_within_distance(
            probes_df, points_df, 10, [], [], {"weight": F.sum}
        )
        partition_counts = collect_rows(
            joined_df.groupBy(spark_partition_id()).agg(count_if(col("id") % 3 == 0))
        )
    assert (
        sum(n_hot for _, n_hot in partition_counts) == 800
        and max(n_hot for _, n_hot in partition_counts) <= 400
    )


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    chain_df = spark.range(400).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 1301).selectExpr("1000L AS a", "id AS b")
    with with_settings(spark, {ROWS_PER_TASK_SETTING: "150"}):
        components = connected_components(chain_df.union(star_df)).groupBy("component")
    assert_same_rows(
        components.agg(F.min("node"), count("*")).drop("component"),
        [(0, 401), (1000, 301)],
    )


def test_connected_components_of_long_chains_and_star_graph(spark):
    edges = (
        [(i, i + 1) for i in range(3000) if i != 999]
        + [(-1, -i) for i in range(2, 500)]
        + [(9999, 9999)]
    )
    components_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 999, 1000), (1000, 3000, 2001), (-499, -1, 499)])


def test_hotspot_regions_connect_diagonally_but_not_across_date_line(spark):
    dense_points = [
        (10.0, 180.0),
        (10.0, -180.0),
        (10.02, -180.0),
        (1.0, 1.02),
        (1.02, 1.0),
    ]
    points = dense_points * 9 + [(float(lat), 50.0) for lat in range(20)]
    regions_df = hotspot_regions(
        make_accidents_df(spark, [{"lat": lat, "lon": lon} for lat, lon in points])
    )
    actual_df = regions_df.select(
        "region_y", "region_x", "region_cells", "region_rows"
    ).distinct()
    assert_same_rows(
        actual_df, [(640, 11520, 1, 9), (640, -11520, 2, 18), (64, 65, 2, 18)]
    )


def mean_distance(points, lat, lon):
    return float(np.hypot(*(np.array(points) - (lat, lon)).T).mean())


def convex_minimum(objective, low, high):
    for _ in range(60):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def test_median_centres_minimize_mean_distance_within_tolerance(spark):
    rng = random.Random(7)

    def make_blob(n, lat, lon, stddev):
        return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(n)]

    groups = {
        "one point": [(48.1, 2.3)] * 7,
        "two points": [(48.0, 2.0), (49.0, 3.0)],
        "on a line": [
            (40.0 + offset, 1.0 + offset) for offset in (0, 1, 2, 10, 11, 30)
        ],
        "wide angle": [(40.0, 1.0), (40.0, 3.0), (40.5773, 2.0)],
        "black spot": [(45.0, 5.0)] * 40 + make_blob(45, 46, 6, 0.5),
        "two towns": make_blob(51, 44, 1, 1e-4)
        + make_blob(50, 48, -3, 1e-4)
        + make_blob(2, 49, 7, 1),
        "far from the start": make_blob(45, 45, 2, 0.01)
        + make_blob(28, 47, 3, 0.01)
        + make_blob(27, 43, 3, 0.01),
        None: make_blob(150, 48.8, 2.3, 0.02) + make_blob(5, 2.3, 48.8, 0.02),
    }
    rows = [
        dict(dep=dep, lat=lat, lon=lon)
        for dep, points in groups.items()
        for lat, lon in points
    ]
    invalid_rows = [
        dict(dep="none", lat=0.0, lon=0.0),
        dict(dep="one point", lat=math.nan, lon=1.0),
    ]
    actual = collect_rows(
        centres.median_centres(make_accidents_df(spark, rows + invalid_rows), "dep")
    )
    assert {dep: n_rows for dep, n_rows, *_ in actual} == {
        dep: len(points) for dep, points in groups.items()
    }
    for dep, _, lat, lon, distance, distance_to_mean in actual:
        points = np.array(groups[dep])
        min_distance = convex_minimum(
            lambda y: convex_minimum(lambda x: mean_distance(points, y, x), -9, 60),
            0,
            80,
        )
        assert (
            distance == pytest.approx(mean_distance(points, lat, lon))
            and distance <= min_distance * 1.001
        )
        assert distance_to_mean == pytest.approx(
            mean_distance(points, *points.mean(axis=0))
        )


def test_median_centres_handle_nearly_identical_points(spark):
    lat = math.nextafter(45.0, 90)
    lon = math.nextafter(40.0, 90)
    accidents_df = make_accidents_df(
        spark,
        [dict(lat=45.0, lon=40.0), dict(lat=lat, lon=40.0), dict(lat=45.0, lon=lon)],
    )
    assert_same_rows(
        centres.median_centres(accidents_df, "dep"), [(None, 3, 45.0, 40.0, 0.0, 0.0)]
    )
