"""Geospatial column expressions: coordinate validation, geohashing and Cartesian conversion."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    cos,
    floor,
    lit,
    radians,
    shiftright,
    sin,
    substr,
)

EARTH_RADIUS_M = 6_371_000.0
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_GEOHASH_LENGTH = 12
_MAX_AXIS_BITS = 5 * MAX_GEOHASH_LENGTH // 2

# A geohash character interleaves three bits of one axis (major) with two of the other (minor). This lookup
# table is indexed by ``4 * major + minor``, which avoids bit-by-bit interleaving for every row.
_CHARACTER_BY_AXES = "".join(
    GEOHASH_ALPHABET[
        (major & 4) << 2
        | (minor & 2) << 2
        | (major & 2) << 1
        | (minor & 1) << 1
        | major & 1
    ]
    for major in range(8)
    for minor in range(4)
)


def is_valid_point(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether both coordinates are in range. Filtering on this excludes null and NaN."""
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def is_located(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether the point is valid and not (0, 0), which devices report when they have no GPS fix."""
    return is_valid_point(lat, lon) & ((col(lat) != 0) | (col(lon) != 0))


def _axis_bits(length: int) -> tuple[int, int]:
    if not 1 <= length <= MAX_GEOHASH_LENGTH:
        raise ValueError(
            f"a geohash has 1 to {MAX_GEOHASH_LENGTH} characters, not {length}"
        )
    return 5 * length // 2, (5 * length + 1) // 2


def _cell_index(degrees: Column, span: float, bits: int) -> Column:
    # Indexing from the axis midpoint keeps cell boundaries exact; adding 90 or 180 first would lose precision.
    n_cells = 1 << _MAX_AXIS_BITS
    finest_index = (
        floor(degrees * n_cells / span)
        + n_cells // 2
        - (degrees == span / 2).cast("long")
    )
    return shiftright(finest_index, _MAX_AXIS_BITS - bits).cast("int")


def geohash_position(lat: Column, lon: Column, length: int) -> tuple[Column, Column]:
    """Return the row and column of a valid point's geohash cell, a cheaper grouping key than the geohash string.

    Boundary points belong to the cell to the north or east; the North Pole and longitude 180 to the last cell.
    """
    row_bits, column_bits = _axis_bits(length)
    return _cell_index(lat, 180.0, row_bits), _cell_index(lon, 360.0, column_bits)


def encode_geohash_cell(row: Column, column: Column, length: int) -> Column:
    """Encode a row and column from ``geohash_position`` as a geohash string."""
    row_bits, column_bits = _axis_bits(length)
    major_axis = column
    major_bits = column_bits
    minor_axis = row
    minor_bits = row_bits
    characters = []
    for _ in range(length):
        major = shiftright(major_axis, major_bits - 3).bitwiseAND(7)
        minor = shiftright(minor_axis, minor_bits - 2).bitwiseAND(3)
        characters.append(
            substr(lit(_CHARACTER_BY_AXES), major * 4 + minor + 1, lit(1))
        )
        major_axis, major_bits, minor_axis, minor_bits = (
            minor_axis,
            minor_bits - 2,
            major_axis,
            major_bits - 3,
        )
    return concat(*characters)


def geohash(lat: Column, lon: Column, length: int) -> Column:
    """Return the standard geohash of a valid point."""
    return encode_geohash_cell(*geohash_position(lat, lon, length), length)


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous across the poles and antimeridian."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to the equivalent straight-line distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))
