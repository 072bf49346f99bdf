"""Exact distance joins that avoid all-pairs comparisons in dense areas.

Points are Cartesian coordinates ``x``, ``y``, ``z`` in metres (see ``to_cartesian``), joined on their grid cube.
Sparse cubes are compared point by point. Dense cubes are tested by their bounding box: a cube entirely
inside the search radius contributes pre-aggregated values, a cube entirely outside it is pruned, and only
a cube that crosses the search boundary is subdivided.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roadlake.operators.frames import union_by_name
from roadlake.operators.joins import Lookup, join_null_safe, join_salted
from roadlake.workspace import materialize, materialize_with_count

AXES = ("x", "y", "z")
CUBE = tuple(f"cube_{axis}" for axis in AXES)
# Maximum number of points a probe is compared with in one cube.
CUBE_CAPACITY = 256

# Root cubes are eight times as wide as the search radius, so a probe overlaps about two. Each split divides
# the width by four, down to about 1e-5 of the radius.
_ROOT_CUBE_WIDTH = 8
_SPLITS_PER_AXIS = 4
_MAX_SPLIT_DEPTH = 10
# After this many bisections, the cube width is below the precision of the coordinates.
_MAX_BISECTIONS = 40

Measures = Mapping[str, Callable[[str], Column]]


def cube_of(width: float) -> dict[str, Column]:
    """Return the ``CUBE`` index columns of a point in a grid with the given cube width."""
    return {name: floor(col(axis) / width) for name, axis in zip(CUBE, AXES)}


def _squared_length(component: Callable[[str], Column]) -> Column:
    return reduce(add, [component(axis) * component(axis) for axis in AXES])


def _squared_distance(left_prefix: str, right_prefix: str) -> Column:
    """Return the squared distance between two points, given their column prefixes."""
    return _squared_length(
        lambda axis: col(f"{left_prefix}{axis}") - col(f"{right_prefix}{axis}")
    )


def _squared_box_distance(
    left_low: str, left_high: str, right_low: str, right_high: str
) -> Column:
    """Return the minimum squared distance between two bounding boxes, given their corners' column prefixes."""

    def axis_gap(axis: str) -> Column:
        gap_after = col(f"{right_low}{axis}") - col(f"{left_high}{axis}")
        gap_before = col(f"{left_low}{axis}") - col(f"{right_high}{axis}")
        return greatest(gap_after, gap_before, lit(0.0))

    return _squared_length(axis_gap)


def _bounding_box_aggs(low_prefix: str = "", high_prefix: str = "") -> list[Column]:
    """Build aggregates for the bounding box of points, or of boxes if their corner prefixes are given."""
    return [F.min(f"{low_prefix}{axis}").alias(f"low_{axis}") for axis in AXES] + [
        F.max(f"{high_prefix}{axis}").alias(f"high_{axis}") for axis in AXES
    ]


def _explode_to_root_cubes(probes: DataFrame, radius: float, width: float) -> DataFrame:
    """Explode each probe to one row per root cube that its search range overlaps."""
    for name, axis in zip(CUBE, AXES):
        first, last = (
            floor((col(axis) + offset) / width) for offset in (-radius, radius)
        )
        probes = probes.withColumn(name, explode(sequence(first, last)))
    return probes.withColumn("depth", lit(0))


def _split_cubes(
    points: DataFrame, cube_keys: Sequence[str], subcube_width: float
) -> Lookup:
    """Build a lookup of each cube's bounding box and non-empty subcubes (``parts``, at most 64) with their boxes."""
    subcube_cols = [
        index.alias(f"part_{name}") for name, index in cube_of(subcube_width).items()
    ]
    subcubes = points.groupBy(*cube_keys, *subcube_cols).agg(*_bounding_box_aggs())
    subcube_list = collect_list(struct(*subcubes.columns[len(cube_keys) :])).alias(
        "parts"
    )
    return Lookup.of(
        subcubes.groupBy(*cube_keys).agg(
            *_bounding_box_aggs("low_", "high_"), subcube_list
        )
    )


def _descend_to_subcubes(
    probe_cubes: DataFrame, splits: Lookup, cube_keys: Sequence[str], radius: float
) -> DataFrame:
    """For each probe, replace split cubes not entirely within the radius with the subcubes that intersect it."""
    max_squared_distance = _squared_length(
        lambda axis: greatest(
            col(axis) - col(f"low_{axis}"), col(f"high_{axis}") - col(axis)
        )
    )
    is_terminal = col("part").isNull()
    next_cube_cols = {name: coalesce(f"part.part_{name}", name) for name in CUBE}
    return (
        splits.attach(probe_cubes, cube_keys)
        .select(
            *probe_cubes.columns,
            explode_outer(when(max_squared_distance > radius**2, col("parts"))).alias(
                "part"
            ),
        )
        .where(
            is_terminal
            | (_squared_box_distance("", "", "part.low_", "part.high_") <= radius**2)
        )
        .withColumns(
            next_cube_cols | {"depth": col("depth") + (~is_terminal).cast("int")}
        )
        .drop("part")
    )


def join_within_distance(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    keys: Sequence[str],
    class_cols: Sequence[str],
    measures: Measures,
    capacity: int = CUBE_CAPACITY,
) -> DataFrame:
    """Join each probe to the points that have the same keys and are at most ``radius`` away.

    The result has the probes' columns and the points' ``class_cols`` and ``measures``. One row may represent
    many points of one class, with their measures combined by the given aggregate functions; every point within
    the radius is included exactly once. ``points`` is read more than once, so it should be materialized.
    """
    cube_keys = [*CUBE, "depth", *keys]
    width = _ROOT_CUBE_WIDTH * radius
    points = points.select(*keys, *AXES, *class_cols, *measures)
    probe_cubes = _explode_to_root_cubes(probes, radius, width)
    candidate_dfs = []
    for depth in range(_MAX_SPLIT_DEPTH + 1):
        indexed_points = points.withColumns(cube_of(width) | {"depth": lit(depth)})
        dense_cubes = Lookup.of(
            indexed_points.groupBy(*cube_keys).count().where(col("count") > capacity)
        )
        if dense_cubes.n_rows == 0 or depth == _MAX_SPLIT_DEPTH:
            candidate_dfs.append(indexed_points)
            break
        candidate_dfs.append(dense_cubes.attach(indexed_points, cube_keys, "left_anti"))
        points = materialize(dense_cubes.attach(indexed_points, cube_keys, "left_semi"))
        measure_aggs = [
            agg_func(name).alias(name) for name, agg_func in measures.items()
        ]
        candidate_dfs.append(points.groupBy(*cube_keys, *class_cols).agg(*measure_aggs))
        width /= _SPLITS_PER_AXIS
        probe_cubes = _descend_to_subcubes(
            probe_cubes, _split_cubes(points, cube_keys, width), cube_keys, radius
        )

    # Candidate rows per cube are bounded, and the probe side is salted to handle skew.
    # Aggregated rows have no coordinates: a split cube still assigned to a probe is entirely within its radius.
    candidates = union_by_name(candidate_dfs).withColumnsRenamed(
        {axis: f"found_{axis}" for axis in AXES}
    )
    return (
        join_salted(probe_cubes, candidates, cube_keys, "inner")
        .where(col("found_x").isNull() | (_squared_distance("", "found_") <= radius**2))
        .select(*probes.columns, *class_cols, *measures)
    )


def _bounding_boxes(
    points: DataFrame, width: float, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Build a ``box`` struct per label and grid cube, with the cube index, bounding box and a sample point."""
    sample_aggs = [min_by(axis, xxhash64(*AXES)).alias(axis) for axis in AXES]
    boxes = (
        points.withColumns(cube_of(width))
        .groupBy(*keys, label_col, *CUBE)
        .agg(*_bounding_box_aggs(), *sample_aggs)
    )
    return boxes.select(col(label_col).alias("label"), struct("*").alias("box"))


def _nearby_box_pairs(boxes: DataFrame, keys: Sequence[str], n_cubes: int) -> DataFrame:
    """Return each unordered pair of boxes whose cubes are at most ``n_cubes`` apart along every axis."""
    indexed = boxes.withColumns({name: col(f"box.{name}") for name in (*keys, *CUBE)})
    offsets = [
        list(offset)
        for offset in product(range(-n_cubes, n_cubes + 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    neighbour_cols = {name: col(name) + col("step")[i] for i, name in enumerate(CUBE)}
    shifted = indexed.withColumn("step", explode(lit(offsets))).withColumns(
        neighbour_cols
    )
    return join_null_safe(
        _rename_for_side(shifted, "a"), _rename_for_side(indexed, "b"), [*CUBE, *keys]
    ).select("a", "box_a", "b", "box_b")


def _rename_for_side(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.withColumnsRenamed({"label": side, "box": f"box_{side}"})


def _bisect_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace both boxes of each pair with their ``child_boxes``, whose cubes are half as wide."""
    children_by_parent = child_boxes.withColumns(
        {name: shiftright(col(f"box.{name}"), 1) for name in CUBE}
    )
    for side in "ab":
        parents = pairs.withColumns(
            {name: col(f"box_{side}.{name}") for name in CUBE}
        ).drop(f"box_{side}")
        pairs = parents.join(
            _rename_for_side(children_by_parent, side), [side, *CUBE]
        ).drop(*CUBE)
    return pairs


def find_connected_cube_pairs(
    points: DataFrame, radius: float, width: float, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Find the pairs of cubes that have the same keys and a pair of points at most ``radius`` apart.

    ``label_col`` holds the integer label of each point's cube in a grid of the given width; the result has one
    row of labels ``a`` and ``b`` per pair. A cube pair is accepted once two of its points are within the radius,
    and pruned if its bounding boxes are farther apart. Only unresolved pairs are bisected and tested again.
    """
    boxes_in_range = (
        _squared_box_distance("box_a.low_", "box_a.high_", "box_b.low_", "box_b.high_")
        <= radius**2
    )
    samples_in_range = _squared_distance("box_a.", "box_b.") <= radius**2
    pairs = _nearby_box_pairs(
        _bounding_boxes(points, width, keys, label_col),
        keys,
        n_cubes=int(radius / width) + 1,
    )
    edge_dfs = []
    for _ in range(_MAX_BISECTIONS):
        candidates = materialize(pairs.where(boxes_in_range))
        edge_dfs.append(candidates.where(samples_in_range).select("a", "b").distinct())
        unresolved, n_unresolved = materialize_with_count(
            candidates.join(edge_dfs[-1], ["a", "b"], "left_anti")
        )
        if n_unresolved == 0:
            return union_by_name(edge_dfs)
        active_points = points.join(
            unresolved.select(explode(array("a", "b")).alias(label_col)),
            label_col,
            "left_semi",
        )
        width /= 2
        pairs = _bisect_box_pairs(
            unresolved, _bounding_boxes(active_points, width, keys, label_col)
        )
    raise ArithmeticError(
        "some points lie so nearly at the limit of the reach that their contact cannot be decided"
    )
