"""DuckDB reference SQL for the ``places`` queries that have exact results."""

from roadlake.plans.common_sql import (
    ACCIDENT_DATE,
    IMPUTED_RAW_ZONE,
    LOCATED,
    VALID_POINT,
    geohash,
    words,
)

_CENTRE = "avg(lat) AS centre_lat, avg(lon) AS centre_lon"

# 0.001 degrees of latitude is 111 metres, so points within 100 metres fall in the same or an adjacent band.
_BANDS = "CAST(floor(lat * 1000) AS INTEGER) AS band"
_WITHIN_100_METRES = """a.near_band = b.band AND 2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 100"""
_PROBES = "(SELECT *, unnest([band - 1, band, band + 1]) AS near_band FROM points)"


def _rank(order_by: str, partition_by: str = "NULL") -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER)"


HEATMAP_ZOOM_LEVELS = " UNION ALL ".join(
    f"""SELECT {length} AS cell_length, {geohash(length)} AS cell, count(*) AS n_rows, {_CENTRE}
        FROM accidents WHERE {LOCATED} GROUP BY cell"""
    for length in range(2, 8)
)

TOP_HOTSPOTS = f"""
SELECT {_rank("count(*) DESC, cell")} AS hotspot_rank, cell, count(*) AS n_rows,
       count(*) FILTER (grav = 4) AS n_fatal, {_CENTRE}, first(dep ORDER BY n_in_dep DESC, dep) AS main_dep
FROM (SELECT *, {geohash(7)} AS cell, count(dep) OVER (PARTITION BY cell, dep) AS n_in_dep
      FROM accidents WHERE {LOCATED})
GROUP BY cell QUALIFY hotspot_rank <= 100"""

DEPARTMENT_HOTSPOTS = f"""
SELECT dep, {_rank("count(*) DESC, cell", "dep")} AS hotspot_rank, cell, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dep) AS share, {_CENTRE}
FROM (SELECT *, {geohash(6)} AS cell FROM accidents WHERE {LOCATED})
GROUP BY dep, cell QUALIFY hotspot_rank <= 5"""

PERSISTENT_HOTSPOTS = f"""
WITH yearly AS (
    SELECT an, cell, count(*) AS n_rows, {_rank("count(*) DESC, cell", "an")} AS place
    FROM (SELECT an, {geohash(6)} AS cell FROM accidents WHERE {LOCATED} AND an IS NOT NULL)
    GROUP BY an, cell QUALIFY place <= 50),
numbered AS (SELECT *, {_rank("an", "cell")} AS year_no FROM yearly),
runs AS (
    SELECT cell, max(b.year_no - a.year_no + 1) AS longest_run
    FROM numbered AS a JOIN numbered AS b USING (cell)
    WHERE CAST(b.an AS BIGINT) - a.an = b.year_no - a.year_no GROUP BY cell)
SELECT cell, CAST(count(*) AS INTEGER) AS n_years, min(an) AS first_year, max(an) AS last_year, longest_run,
       min(place) AS best_rank, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM yearly JOIN runs USING (cell) GROUP BY cell, longest_run HAVING count(*) >= 3"""

FALSE_HOTSPOTS = f"""
SELECT {_rank("n_rows DESC, cell")} AS hotspot_rank, cell, n_rows, n_observed,
       1 - n_observed / n_rows AS filled_share,
       n_observed = 0 OR {_rank("n_observed DESC, cell")} > 100 AS is_false
FROM (SELECT {geohash(6)} AS cell, count(*) AS n_rows, count(*) FILTER (is_observed) AS n_observed
      FROM {IMPUTED_RAW_ZONE} WHERE {VALID_POINT} GROUP BY cell)
QUALIFY hotspot_rank <= 100"""

WORST_STREETS = rf"""
SELECT dep, {_rank("count(*) DESC, street", "dep")} AS street_rank, street, count(*) AS n_rows,
       count(*) FILTER (grav = 4) AS n_fatal, CAST(count(DISTINCT an) AS INTEGER) AS n_years
FROM (SELECT *, list_position([regexp_full_match(part, '\p{{Nd}}+') FOR part IN parts], false) AS first_word,
             array_to_string(parts[first_word:], ' ') AS street
      FROM (SELECT *, {words("adr")} AS parts FROM accidents))
WHERE first_word IS NOT NULL GROUP BY dep, street QUALIFY street_rank <= 10"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE dense AS (
    SELECT CAST(floor(lat * 64) AS INTEGER) AS y, CAST(floor(lon * 64) AS INTEGER) AS x, count(*) AS n
    FROM accidents WHERE {LOCATED} GROUP BY y, x QUALIFY n >= 2 * avg(n) OVER ()),
reached AS (
    SELECT y AS cell_y, x AS cell_x, n AS n_rows, y, x, n FROM dense
    UNION
    SELECT cell_y, cell_x, n_rows, dense.*
    FROM reached JOIN dense ON abs(dense.y - reached.y) <= 1 AND abs(dense.x - reached.x) <= 1)
SELECT cell_y, cell_x, n_rows, min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, CAST(sum(n) AS BIGINT) AS region_rows
FROM reached GROUP BY cell_y, cell_x, n_rows"""

REPEAT_ACCIDENTS_NEARBY = f"""
WITH points AS (
    SELECT num_acc, lat, lon, {_BANDS}, {ACCIDENT_DATE} AS dated FROM accidents
    WHERE {LOCATED} AND dated IS NOT NULL),
pairs AS (
    SELECT a.num_acc, b.num_acc AS precursor, CAST(a.dated - b.dated AS INTEGER) AS n_days
    FROM {_PROBES} AS a JOIN points AS b ON a.dated - b.dated BETWEEN 1 AND 30 AND {_WITHIN_100_METRES})
SELECT num_acc, count(precursor) AS n_precursors,
       first(precursor ORDER BY n_days, precursor) AS last_precursor, min(n_days) AS days_since
FROM points LEFT JOIN pairs USING (num_acc) GROUP BY num_acc"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE points AS (SELECT num_acc, an, lat, lon, {_BANDS} FROM accidents WHERE {LOCATED}),
near AS MATERIALIZED (
    SELECT a.num_acc, b.num_acc AS other
    FROM {_PROBES} AS a JOIN points AS b ON a.an IS NOT DISTINCT FROM b.an AND {_WITHIN_100_METRES}),
core AS MATERIALIZED (SELECT num_acc FROM near WHERE other <> num_acc GROUP BY 1 HAVING count(*) >= 3),
reached AS (
    SELECT num_acc, num_acc AS origin FROM core
    UNION
    SELECT other, origin FROM reached JOIN near USING (num_acc)
    WHERE other IN (FROM core) AND origin < other),
labels AS (
    SELECT near.num_acc, min(origin) AS cluster_id
    FROM near JOIN reached ON reached.num_acc = near.other GROUP BY 1)
SELECT num_acc, CASE WHEN num_acc IN (FROM core) THEN 'core' WHEN cluster_id IS NULL THEN 'noise'
                     ELSE 'border' END AS point_kind, cluster_id
FROM points LEFT JOIN labels USING (num_acc)"""

_K_MEANS_STEPS = "".join(
    f""",
centres_{iteration + 1} AS MATERIALIZED (
    SELECT zone.dep, zone.zone_no, coalesce(avg(lat), zone.centre_lat) AS centre_lat,
           coalesce(avg(lon), zone.centre_lon) AS centre_lon, count(lat) AS n_rows
    FROM centres_{iteration} AS zone LEFT JOIN (
        SELECT points.*, zone_no FROM points JOIN centres_{iteration} AS zone ON points.dep IS NOT DISTINCT FROM zone.dep
        QUALIFY {_rank("(lat - centre_lat) ^ 2 + (lon - centre_lon) ^ 2, zone_no", "num_acc")} = 1) AS nearest
      ON nearest.dep IS NOT DISTINCT FROM zone.dep AND nearest.zone_no = zone.zone_no
    GROUP BY zone.dep, zone.zone_no, zone.centre_lat, zone.centre_lon)"""
    for iteration in range(10)
)

ACCIDENT_ZONE_CENTRES = f"""
WITH points AS MATERIALIZED (SELECT num_acc, dep, lat, lon FROM accidents WHERE {LOCATED}),
centres_0 AS (
    SELECT dep, {_rank("min(num_acc)", "dep")} AS zone_no, lat AS centre_lat, lon AS centre_lon
    FROM points GROUP BY dep, lat, lon QUALIFY zone_no <= 5){_K_MEANS_STEPS}
SELECT * FROM centres_10"""
