"""DuckDB SQL reference implementations of the queries in ``charts``."""

from roadlake.plans.common_sql import (
    ACCIDENT_DATE,
    IMPUTED_RAW_ZONE,
    HOUR,
    render_for_each,
)

DEPARTMENT_HOUR_CENTRES = f"""
SELECT dep, hour, count(*) AS n_rows, avg(lat) AS centre_lat, avg(lon) AS centre_lon,
       count(*) FILTER (NOT is_observed) AS n_filled
FROM {IMPUTED_RAW_ZONE} GROUP BY dep, hour"""

HOUR_HISTOGRAM = f"SELECT {HOUR} AS hour, count(*) AS n_rows FROM accidents WHERE hour IS NOT NULL GROUP BY 1"

YEAR_HISTOGRAM = (
    "SELECT an, count(*) AS n_rows FROM accidents WHERE an IS NOT NULL GROUP BY an"
)

COMPARE_HOUR_RULES = f"""
SELECT hour, prefix_hour, count(*) AS n_rows, hour IS NOT DISTINCT FROM prefix_hour AS agree
FROM (SELECT {HOUR} AS hour,
             CASE WHEN regexp_full_match(hrmn[1:2], '[0-9]+') THEN CAST(hrmn[1:2] AS INTEGER) END
                 AS prefix_hour
      FROM accidents)
GROUP BY hour, prefix_hour"""

DEPARTMENT_YEAR_HISTOGRAM = """
SELECT dep, an, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY dep) AS share,
       CASE WHEN an > 2005 THEN n_rows / nullif(lag(n_rows) OVER (PARTITION BY dep ORDER BY an), 0) - 1 END
           AS change_rate
FROM (
    SELECT dep, an, count(num_acc) AS n_rows
    FROM (SELECT dep, CASE WHEN an BETWEEN 2005 AND 2020 THEN an END AS an, num_acc FROM accidents
          UNION ALL
          SELECT dep, CAST(unnest(range(2005, 2021)) AS INTEGER), NULL FROM accidents GROUP BY dep)
    GROUP BY dep, an)"""

WEEKDAY_HOUR_HISTOGRAM = f"""
SELECT CAST(week_day AS INTEGER) AS week_day, CAST(hour AS INTEGER) AS hour, count(num_acc) AS n_rows,
       count(*) FILTER (grav = 4) AS n_fatal,
       n_fatal / nullif(count(*) FILTER (grav BETWEEN 1 AND 4), 0) AS fatal_share
FROM (
    SELECT if(hour IS NULL, NULL, week_day) AS week_day, if(week_day IS NULL, NULL, hour) AS hour, num_acc, grav
    FROM (SELECT *, isodow({ACCIDENT_DATE}) AS week_day, {HOUR} AS hour FROM accidents)
    UNION ALL SELECT range // 24 + 1, range % 24, NULL, NULL FROM range(168)
    UNION ALL SELECT NULL, NULL, NULL, NULL)
GROUP BY 1, 2"""

TOP_TERMS = render_for_each(
    """
SELECT '{}' AS column_name, CAST(row_number() OVER (ORDER BY n_rows DESC, term) AS INTEGER) AS term_rank,
       term, n_rows, n_rows / (SELECT count({}) FROM accidents) AS share,
       CAST((SELECT count({}) FROM accidents) - sum(n_rows) OVER () AS BIGINT) AS n_other,
       (SELECT count(*) - count({}) FROM accidents) AS n_missing
FROM (SELECT {} AS term, count(*) AS n_rows FROM accidents WHERE {} IS NOT NULL
      GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)""",
    ["dep", "lum"],
    " UNION ALL ",
)

SEVERITY_BY_CONDITIONS = """
SELECT ['lum,atm,agg', 'lum,atm', 'lum,agg', 'lum', 'atm,agg', 'atm', 'agg', 'all'][
           grouping(lum, atm, agg) + 1] AS grouped_by,
       lum, atm, agg, count(*) AS n_rows, count(*) FILTER (grav BETWEEN 1 AND 4) AS n_labelled,
       count(*) FILTER (grav = 4) AS n_fatal, n_fatal / nullif(n_labelled, 0) AS fatal_share,
       avg(grav) FILTER (grav BETWEEN 1 AND 4) AS mean_grav
FROM accidents GROUP BY CUBE (lum, atm, agg) HAVING count(*) > 0"""
