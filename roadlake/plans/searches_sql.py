"""DuckDB SQL reference queries giving the expected results for ``searches``."""

from roadlake.plans.common_sql import HOUR, VALID_POINT, words

SEARCH_ACCIDENTS = f"""
SELECT num_acc, an, dep, com, adr, {HOUR} AS hour, lat, lon FROM accidents
WHERE dep IN ('75', '93') AND gps = 'M' AND an BETWEEN 2008 AND 2018 AND hour BETWEEN 7 AND 19
  AND lat BETWEEN 48.8 AND 48.95 AND lon BETWEEN 2.2 AND 2.45
  AND list_has_any({words("adr")}, ['rue', 'avenue', 'allée'])"""

RUN_SAVED_SEARCHES = f"""
WITH searchable AS MATERIALIZED (
    SELECT *, {HOUR} AS hour, {words("adr")} AS held FROM accidents WHERE {VALID_POINT}),
searches AS MATERIALIZED (SELECT *, {words("words")} AS asked FROM saved_searches)
SELECT search_id, count(num_acc) AS n_hits, coalesce(array_to_string(min(num_acc, 5), ','), '') AS first_hits
FROM searches LEFT JOIN searchable
  ON (deps IS NULL OR len(deps) = 0 OR list_contains(deps, dep))
 AND (an_from IS NULL OR an >= an_from) AND (an_to IS NULL OR an <= an_to)
 AND (hour_from IS NULL OR hour >= hour_from) AND (hour_to IS NULL OR hour <= hour_to)
 AND (box.south IS NULL OR lat >= box.south) AND (box.north IS NULL OR lat <= box.north)
 AND (box.west IS NULL OR lon >= box.west) AND (box.east IS NULL OR lon <= box.east)
 AND (words IS NULL OR list_has_any(held, asked))
GROUP BY search_id"""

RANK_ADDRESS_MATCHES = f"""
WITH addresses AS (
    SELECT *, len(held) AS dl, count(*) OVER () AS n, avg(len(held)) OVER () AS avgdl
    FROM (SELECT num_acc, adr, {words("adr")} AS held FROM accidents) WHERE len(held) > 0),
postings AS (
    SELECT num_acc, adr, dl, n, avgdl, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT *, unnest(held) AS term FROM addresses) GROUP BY num_acc, adr, dl, n, avgdl, term),
scored AS (
    SELECT search_id, num_acc, adr,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT DISTINCT search_id, unnest({words("words")}) AS term FROM saved_searches)
    JOIN postings USING (term) GROUP BY ALL)
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, num_acc) AS INTEGER)
           AS hit_rank,
       num_acc, adr, score
FROM scored QUALIFY hit_rank <= 10"""
