"""Heatmaps and hotspots on a spatial grid.

Accidents are pre-aggregated per cell before any shuffle, and top-k limits are applied within each task, so
dense cells and large departments do not cause skew.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    left,
    lit,
    min_by,
    row_number,
)

from roadlake.functions.geo import (
    encode_geohash_cell,
    geohash_position,
    is_located,
    is_valid_point,
)
from roadlake.functions.text import street_name
from roadlake.operators.components import with_component
from roadlake.operators.frames import union_by_name, with_column_no_pushdown
from roadlake.operators.groups import group_counts
from roadlake.operators.joins import join_back, join_null_safe
from roadlake.operators.ranking import most_frequent, top_k_rows
from roadlake.operators.records import is_fatal
from roadlake.workspace import materialize

_SUM_COLUMNS = ("n_rows", "sum_lat", "sum_lon")


def _cell_sums(
    points: DataFrame, length: int, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the row count, coordinate sums and ``extra`` aggregates per geohash ``cell`` and group."""
    row, column = geohash_position(col("lat"), col("lon"), length)
    return (
        points.groupBy(*by, row.alias("_row"), column.alias("_column"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("lat").alias("sum_lat"),
            F.sum("lon").alias("sum_lon"),
            *extra,
        )
        .withColumn("cell", encode_geohash_cell(col("_row"), col("_column"), length))
        .drop("_row", "_column")
    )


def _sum_aggs(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _centroid_columns() -> list[Column]:
    return [
        (col(f"sum_{axis}") / col("n_rows")).alias(f"centre_{axis}")
        for axis in ("lat", "lon")
    ]


def _top_cells(
    cells: DataFrame, k: int, by: Sequence[str] = (), count: str = "n_rows"
) -> DataFrame:
    return top_k_rows(cells, [desc(count), "cell"], k, "hotspot_rank", by)


def geo_grid(accidents: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Compute the count and centroid of geolocated accidents per cell, at each given geohash length."""
    finest_cells = _cell_sums(accidents.where(is_located()), max(lengths))
    return (
        finest_cells.withColumn("cell_length", explode(lit(list(lengths))))
        .groupBy("cell_length", left("cell", "cell_length").alias("cell"))
        .agg(*_sum_aggs(*_SUM_COLUMNS))
        .select("cell_length", "cell", "n_rows", *_centroid_columns())
    )


def top_hotspots(accidents: DataFrame, length: int, k: int) -> DataFrame:
    """Return the top ``k`` cells by accident count, with their fatal count and most frequent department."""
    department_cells = _cell_sums(
        accidents.where(is_located()),
        length,
        ["dep"],
        [count_if(is_fatal()).alias("n_fatal")],
    )
    cells = department_cells.groupBy("cell").agg(
        *_sum_aggs(*_SUM_COLUMNS, "n_fatal"),
        most_frequent("dep", null_can_win=False).alias("main_dep"),
    )
    return _top_cells(cells, k).select(
        "hotspot_rank", "cell", "n_rows", "n_fatal", *_centroid_columns(), "main_dep"
    )


def group_hotspots(accidents: DataFrame, by: str, length: int, k: int) -> DataFrame:
    """Return each group's top ``k`` cells by count, with their share of its geolocated accidents."""
    cells = materialize(_cell_sums(accidents.where(is_located()), length, [by]))
    totals = cells.groupBy(by).agg(F.sum("n_rows").alias("n_located"))
    top_df = join_null_safe(_top_cells(cells, k, [by]), totals, [by])
    share = col("n_rows") / col("n_located")
    return top_df.select(
        by, "hotspot_rank", "cell", "n_rows", share.alias("share"), *_centroid_columns()
    )


def persistent_hotspots(
    accidents: DataFrame, length: int, k: int, min_years: int
) -> DataFrame:
    """Return the cells that rank in the yearly top ``k`` by count in at least ``min_years`` years."""
    points = accidents.where(is_located() & col("an").isNotNull())
    yearly_hotspots = _top_cells(_cell_sums(points, length, ["an"]), k, ["an"])
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    run_id = col("an").cast("long") - row_number().over(
        Window.partitionBy("cell").orderBy("an")
    )
    return (
        yearly_hotspots.withColumn("run", run_id)
        .withColumn("run_length", F.count("*").over(Window.partitionBy("cell", "run")))
        .groupBy("cell")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("an").alias("first_year"),
            F.max("an").alias("last_year"),
            F.max("run_length").cast("int").alias("longest_run"),
            F.min("hotspot_rank").alias("best_rank"),
            *_sum_aggs("n_rows"),
        )
        .where(col("n_years") >= min_years)
    )


def false_hotspots(
    imputed_df: DataFrame, is_observed: Column, length: int, k: int
) -> DataFrame:
    """Return the top ``k`` cells after imputation, flagging those that rank only because of imputed coordinates."""
    observed_aggs = [count_if(is_observed).alias("n_observed")]
    cells = materialize(
        _cell_sums(imputed_df.where(is_valid_point()), length, extra=observed_aggs)
    )
    observed_hotspots = _top_cells(
        cells.where(col("n_observed") > 0), k, count="n_observed"
    )
    return (
        _top_cells(cells, k)
        .join(
            observed_hotspots.select("cell", lit(False).alias("is_false")),
            "cell",
            "left",
        )
        .select(
            "hotspot_rank",
            "cell",
            "n_rows",
            "n_observed",
            ((col("n_rows") - col("n_observed")) / col("n_rows")).alias("filled_share"),
            coalesce("is_false", lit(True)).alias("is_false"),
        )
    )


def worst_streets(accidents: DataFrame, k: int) -> DataFrame:
    """Return each department's top ``k`` streets by accident count, with fatal and distinct year counts."""
    streets = (
        with_column_no_pushdown(accidents, "street", street_name(col("adr")))
        .where(col("street").isNotNull())
        .groupBy("dep", "street")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(is_fatal()).alias("n_fatal"),
            count_distinct("an").cast("int").alias("n_years"),
        )
    )
    ranked_df = top_k_rows(
        streets, [desc("n_rows"), "street"], k, "street_rank", ["dep"]
    )
    return ranked_df.select(
        "dep", "street_rank", "street", "n_rows", "n_fatal", "n_years"
    )


def dashboard_panels(
    processed_df: DataFrame, length: int = 4, n_departments: int = 10
) -> DataFrame:
    """Compute the buckets of the ``heatmap``, ``hour`` and ``dep`` panels in a single scan."""
    cube_df = materialize(
        _cell_sums(processed_df.where(is_valid_point()), length, ["hour", "dep"])
    )

    def build_panel(name: str, column: str) -> DataFrame:
        buckets = cube_df.where(col(column).isNotNull()).groupBy(
            col(column).cast("string").alias("bucket")
        )
        return buckets.agg(*_sum_aggs(*_SUM_COLUMNS)).withColumn("panel", lit(name))

    departments = (
        build_panel("dep", "dep").orderBy(desc("n_rows"), "bucket").limit(n_departments)
    )
    bar_panels = [
        df.drop("sum_lat", "sum_lon")
        for df in (build_panel("hour", "hour"), departments)
    ]
    share = col("n_rows") / cube_df.agg(F.sum("n_rows")).scalar()
    panels = union_by_name([build_panel("heatmap", "cell"), *bar_panels])
    return panels.select(
        "panel", "bucket", "n_rows", share.alias("share"), *_centroid_columns()
    )


def hotspot_regions(
    accidents: DataFrame, cells_per_degree: int = 64, density_factor: int = 2
) -> DataFrame:
    """Group adjacent cells with at least ``density_factor`` times the mean count into connected regions."""
    cell_coords = [
        floor(col(axis) * cells_per_degree).cast("int").alias(name)
        for axis, name in (("lat", "cell_y"), ("lon", "cell_x"))
    ]
    cells = materialize(
        group_counts(
            accidents.where(is_located()).select(*cell_coords), ["cell_y", "cell_x"]
        )
    )
    n_cells, n_accidents = cells.agg(F.count("*"), F.sum("n_rows")).first()
    min_rows = (
        math.ceil(Fraction(density_factor * n_accidents, n_cells)) if n_cells else 0
    )

    # Number cells in row-major order, padding each row so that adjacency does not wrap at longitude 180.
    stride = 360 * cells_per_degree + 2
    dense_cells = cells.where(col("n_rows") >= min_rows).withColumn(
        "node", col("cell_y").cast("long") * stride + col("cell_x")
    )
    neighbour_offsets = explode(lit([1, stride - 1, stride, stride + 1]))
    edges = (
        dense_cells.select(col("node").alias("a"), neighbour_offsets.alias("step"))
        .select("a", (col("a") + col("step")).alias("b"))
        .join(dense_cells.select(col("node").alias("b")), "b", "left_semi")
    )
    members = with_component(dense_cells, "node", edges)
    regions = materialize(
        members.groupBy("component").agg(
            min_by("cell_y", "node").alias("region_y"),
            min_by("cell_x", "node").alias("region_x"),
            F.count("*").alias("region_cells"),
            F.sum("n_rows").alias("region_rows"),
        )
    )
    return join_back(members, regions, ["component"], "region_cells").drop(
        "node", "component"
    )
