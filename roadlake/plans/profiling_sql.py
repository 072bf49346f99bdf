"""DuckDB SQL reference queries giving the expected results for the exact queries in ``profiling``."""

from itertools import combinations

from roadlake.plans.common_sql import (
    ACCIDENT_DATE,
    CATEGORIES,
    FIELDS,
    HOUR,
    render_for_each,
    finite_or_null,
    typed,
    nan_to_null,
)

TABLE_SHAPE = f"""
SELECT count(*) AS n_rows, 17 AS n_columns, '{",".join(FIELDS)},grav' AS column_names FROM accidents"""

PREVIEW_ACCIDENTS = """
SELECT CAST(row_number() OVER (ORDER BY num_acc) AS INTEGER) AS row_no,
       num_acc, an, mois, jour, hrmn, grav, lat, lon, dep, atm
FROM accidents QUALIFY row_no <= 5"""

_NUMERIC_COLUMNS = ["an", "mois", "jour", "grav", "lat", "lon"]
_TEXT_COLUMNS = ["num_acc", "hrmn", "dep", "atm"]
_OTHER_COLUMNS = [
    name for name in FIELDS if name not in _NUMERIC_COLUMNS + _TEXT_COLUMNS
]

_NUMERIC_STATISTICS = f"""
SELECT '{{}}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT CAST({finite_or_null("{}")} AS DOUBLE) AS x FROM accidents)"""
_TEXT_STATISTICS = """
SELECT '{}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, first(x ORDER BY n DESC, x) AS top_value, max(nullif(n, 0)) AS top_count
FROM (SELECT {} AS x, count({}) OVER (PARTITION BY {}) AS n FROM accidents)"""
_NULL_COUNTS = "SELECT '{}' AS column_name, count(*) AS n_rows, count(*) - count({}) AS n_missing FROM accidents"

EXPLORE_CLEANED_FILE = " UNION ALL BY NAME ".join(
    template.replace("{}", name)
    for template, names in (
        (_NUMERIC_STATISTICS, _NUMERIC_COLUMNS),
        (_TEXT_STATISTICS, _TEXT_COLUMNS),
        (_NULL_COUNTS, _OTHER_COLUMNS),
    )
    for name in names
)

_RULES = {
    "year": "an IS NULL OR an NOT BETWEEN 2005 AND 2020",
    "month": "mois IS NULL OR mois NOT BETWEEN 1 AND 12",
    "day": "jour IS NULL OR jour NOT BETWEEN 1 AND 31",
    "date": f"""an BETWEEN 2005 AND 2020 AND mois BETWEEN 1 AND 12 AND jour BETWEEN 1 AND 31
                AND {ACCIDENT_DATE} IS NULL""",
    "time": f"{HOUR} IS NULL",
    "severity": "grav NOT BETWEEN 1 AND 4",
    "coordinates": f"abs({nan_to_null('lat')}) > 90 OR abs({nan_to_null('lon')}) > 180",
    "department": "coalesce(dep, '') = ''",
}

VALIDATE_ACCIDENTS = " UNION ALL ".join(
    f"SELECT num_acc, '{rule}' AS rule_name FROM accidents WHERE {failure_condition}"
    for rule, failure_condition in _RULES.items()
)

NULL_PROFILE_BY_YEAR = " UNION ALL ".join(f"""
SELECT {typed("an")} AS an, '{field}' AS column_name, count(*) AS n_rows,
       count(*) FILTER ({field} IS NULL) AS n_null,
       count(*) FILTER ({field} IN ('', 'nan', 'None')) AS n_marker,
       n_rows - count({typed(field)}) - n_null - n_marker AS n_junk,
       (n_null + n_marker + n_junk) / n_rows AS missing_share
FROM raw_zone GROUP BY 1""" for field in FIELDS)

_AS_INTEGER = (
    "CASE WHEN regexp_full_match({}, '-?[0-9]{1,9}') THEN CAST({} AS INTEGER) END AS {}"
)

FEATURE_CORRELATIONS = f"""
WITH features AS MATERIALIZED (
    SELECT an, mois, grav, {HOUR} AS hour, {finite_or_null("lat")} AS lat, {finite_or_null("lon")} AS lon,
           {render_for_each(_AS_INTEGER, CATEGORIES)}
    FROM accidents)""" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
       CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(
        "agg an atm col grav hour inter lat lon lum mois".split(), 2
    )
)

CATEGORY_ASSOCIATIONS = " UNION ALL ".join(
    f"""(
WITH seen AS (SELECT {a} AS a, {b} AS b, count(*) AS n FROM accidents
              WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT a, b, coalesce(n, 0) AS observed, n_a * n_b / (SELECT sum(n) FROM seen) AS expected
    FROM (SELECT a, sum(n) AS n_a FROM seen GROUP BY a)
    JOIN (SELECT b, sum(n) AS n_b FROM seen GROUP BY b) ON true LEFT JOIN seen USING (a, b))
SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST(coalesce(sum(observed), 0) AS BIGINT) AS n_rows,
       count(DISTINCT a) AS n_values_a, count(DISTINCT b) AS n_values_b,
       CASE WHEN least(n_values_a, n_values_b) > 1 THEN sum((observed - expected) ^ 2 / expected) END
           AS chi_square,
       sqrt(chi_square / (n_rows * (least(n_values_a, n_values_b) - 1))) AS cramers_v
FROM cells)"""
    for a, b in combinations("agg atm col com dep gps grav inter lum".split(), 2)
)
