"""DuckDB SQL reference queries giving the expected results for ``serving``."""

from roadlake.plans.common_sql import (
    CATEGORIES,
    IMPUTED_RAW_ZONE,
    INGESTED_ACCIDENTS,
    LANDED_MESSAGES,
    PROCESSED_ZONE,
    VALID_POINT,
    render_for_each,
    geohash,
    typed,
    with_imputed_values,
    with_types,
)

REGISTER_PROCESSED_TABLE = f"""
SELECT an, dep, count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents, count(hour) AS n_with_hour,
       CAST(max(len(lum_ohe)) AS INTEGER) AS lum_slots
FROM {PROCESSED_ZONE} GROUP BY an, dep"""

REGISTER_NARROW_VIEW = f"""
SELECT an, dep, lat, lon, gps, adr, com, hrmn, hour, {render_for_each("{}_ohe", CATEGORIES)} FROM {PROCESSED_ZONE}"""

QUERY_PUBLISHED_TABLE = f"""
SELECT an, dep, mois, count(*) AS n_rows, count(*) FILTER (hour NOT BETWEEN 6 AND 21) AS n_night,
       n_night / nullif(count(hour), 0) AS night_share, count(nullif(atm, '1')) AS n_bad_weather
FROM {IMPUTED_RAW_ZONE} WHERE an BETWEEN 2015 AND 2020 AND dep IN ('75', '01', '2A') GROUP BY an, dep, mois"""

REFRESH_PUBLISHED_TABLE = f"""
WITH reloaded AS (FROM {with_imputed_values(with_types(LANDED_MESSAGES))})
SELECT an, dep, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_in_table,
       n_in_table AS n_at_location, avg(lat) FILTER (NOT is_old) AS mean_lat,
       CASE WHEN count(*) FILTER (NOT is_old) > 0 THEN (SELECT count(DISTINCT atm)::INTEGER FROM reloaded) END
           AS atm_slots
FROM (SELECT an, dep, lat, true AS is_old FROM {IMPUTED_RAW_ZONE} UNION ALL SELECT an, dep, lat, false FROM reloaded)
GROUP BY an, dep"""

EXPORT_SEARCH_DOCUMENTS = f"""
SELECT 'accidents' AS index_name, num_acc AS doc_id, an, dep, gps, com, adr, hrmn, hour, lum_ohe,
       lat AS location_lat, lon AS location_lon
FROM {PROCESSED_ZONE} WHERE {VALID_POINT}"""

REFRESH_DASHBOARD = f"""
WITH shown AS (FROM {IMPUTED_RAW_ZONE} WHERE {VALID_POINT})
SELECT panel, bucket, n_rows, n_rows / (SELECT count(*) FROM shown) AS share, centre_lat, centre_lon
FROM (
    SELECT 'heatmap' AS panel, {geohash(4)} AS bucket, count(*) AS n_rows,
           avg(lat) AS centre_lat, avg(lon) AS centre_lon
    FROM shown GROUP BY bucket
    UNION ALL
    SELECT 'hour', CAST(hour AS VARCHAR), count(*), NULL, NULL FROM shown WHERE hour IS NOT NULL GROUP BY hour
    UNION ALL
    (SELECT 'dep', dep, count(*), NULL, NULL FROM shown GROUP BY dep ORDER BY count(*) DESC, dep LIMIT 10))"""

_TYPED_AFTER_INGESTION = (
    f"(SELECT * REPLACE ({typed('dep')} AS dep) FROM {INGESTED_ACCIDENTS})"
)

RUN_END_TO_END = f"""
SELECT year AS an, {render_for_each("count(*) AS {}", ["n_source", "n_published", "n_landed", "n_in_table"])},
       count(*) FILTER ({VALID_POINT}) AS n_exported, count(DISTINCT dep) AS n_deps,
       count(hour) AS n_with_hour, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM {with_imputed_values(_TYPED_AFTER_INGESTION)} GROUP BY year"""
