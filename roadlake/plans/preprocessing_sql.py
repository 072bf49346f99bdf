"""DuckDB SQL reference queries giving the expected results for ``preprocessing``."""

from roadlake.plans.common_sql import (
    ACCIDENT_DATE,
    CATEGORIES,
    FIELD_LIST,
    HOUR,
    ONE_HOT,
    PROCESSED_ZONE,
    TYPED_MESSAGES,
    TYPED_RAW_ZONE,
    render_for_each,
    finite_or_null,
    vocabulary,
    with_fill_values,
)

_RAW_ZONE_WITH_FILL_VALUES = with_fill_values(TYPED_RAW_ZONE)


def _source(column: str, fallback_label: str) -> str:
    return f"""CASE WHEN {column} IS NOT NULL THEN 'observed' WHEN dep_{column} IS NOT NULL THEN 'department'
        WHEN all_{column} IS NOT NULL THEN 'overall' ELSE '{fallback_label}' END AS {column}_source"""


PREPROCESS_ACCIDENTS = f"SELECT * FROM {PROCESSED_ZONE}"

RESTORE_TYPES = f"SELECT {FIELD_LIST} FROM {TYPED_RAW_ZONE}"

IMPUTE_COORDINATES = f"""
SELECT num_acc, dep, coalesce(lat, dep_lat, all_lat) AS lat, coalesce(lon, dep_lon, all_lon) AS lon,
       {_source("lat", "none")}, {_source("lon", "none")}
FROM {_RAW_ZONE_WITH_FILL_VALUES}"""

IMPUTE_GPS = f"""
SELECT num_acc, dep, coalesce(gps, dep_gps, all_gps, 'Unknown') AS gps, {_source("gps", "default")}
FROM {_RAW_ZONE_WITH_FILL_VALUES}"""

IMPUTE_CODES = f"""
SELECT num_acc, coalesce(adr, 'adresse_inconnue') AS adr, coalesce(com, '00000') AS com,
       coalesce(dep, all_dep, 'Unknown') AS dep,
       {render_for_each("CAST({} IS NULL AS INTEGER)", ["adr", "com", "dep"], " + ")} AS n_filled
FROM {_RAW_ZONE_WITH_FILL_VALUES}"""

IMPUTATION_REPORT = f"""
SELECT dep, count(*) AS n_rows,
       {render_for_each("count(*) FILTER ({} IS NULL) AS n_{}_missing", ["lat", "lon", "gps", "adr", "com"])},
       max(coalesce(dep_lat, all_lat)) AS fill_lat, max(coalesce(dep_lon, all_lon)) AS fill_lon,
       max(coalesce(dep_gps, all_gps, 'Unknown')) AS fill_gps
FROM {_RAW_ZONE_WITH_FILL_VALUES} GROUP BY dep"""

_FINITE_ACCIDENTS = f"(SELECT * REPLACE ({finite_or_null('lat')} AS lat, {finite_or_null('lon')} AS lon) FROM accidents)"

IMPUTE_CLEANED_FILE = f"""
SELECT num_acc, dep, coalesce(lat, dep_lat, all_lat) AS lat, coalesce(lon, dep_lon, all_lon) AS lon,
       coalesce(gps, dep_gps, nullif(all_gps, ''), 'Unknown') AS gps
FROM {with_fill_values(_FINITE_ACCIDENTS)}"""

DERIVE_ACCIDENT_TIME = f"""
SELECT *, accident_date + to_hours(hour) + to_minutes(minute) AS accident_time
FROM (
    SELECT num_acc, {HOUR} AS hour,
           CASE WHEN hour IS NOT NULL
                THEN CAST(lpad(regexp_replace(hrmn, '[^0-9]', '', 'g'), 4, '0')[3:4] AS INTEGER) END AS minute,
           {ACCIDENT_DATE} AS accident_date
    FROM accidents)"""

INDEX_CATEGORIES = render_for_each(
    """
SELECT '{}' AS column_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {}) - 1 AS INTEGER) AS category_index,
       {} AS category, count(*) AS n_rows
FROM accidents WHERE {} IS NOT NULL GROUP BY {}
UNION ALL
SELECT '{}', CAST(count(DISTINCT {}) AS INTEGER), NULL, count(*) - count({}) FROM accidents""",
    [*CATEGORIES, "dep", "gps", "com"],
    " UNION ALL ",
)

ENCODE_WITH_SAVED_VOCABULARY = f"""
SELECT topic_partition, msg_offset, num_acc, {ONE_HOT},
       {render_for_each("if(NOT list_contains({}_values, {}), 1, 0)", CATEGORIES, " + ")} AS n_unseen
FROM {TYPED_MESSAGES}, {vocabulary("accidents")}"""
