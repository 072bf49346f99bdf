"""DuckDB SQL reference queries for the exact queries in ``streams``, run over all messages as one batch."""

from roadlake.plans.common_sql import (
    DECODED_MESSAGES,
    HOUR,
    LANDED_MESSAGES,
    LOCATED,
    MESSAGES,
    TYPED_MESSAGES,
    TYPED_RAW_ZONE,
    VALID_POINT,
    geohash,
    latest,
    with_fill_values,
    with_types,
)

_TYPED_AFTER_LANDING = with_types(LANDED_MESSAGES)

QUARANTINE_MESSAGES = rf"""
SELECT topic_partition, msg_offset, sent_at, payload,
       if(regexp_matches(payload, '[^ \t\r\n]'), 'malformed', 'empty') AS reason
FROM {MESSAGES} WHERE NOT is_readable"""

# Streaming deduplication may keep any one of a payload's duplicates, so list all their timestamps.
DISTINCT_PAYLOADS = f"SELECT payload, num_acc, list(sent_at) AS times FROM {DECODED_MESSAGES} GROUP BY ALL"

STREAM_THROUGHPUT = f"""
SELECT date_trunc('minute', sent_at) AS window_start, count(*) AS n_messages,
       CAST(sum(coalesce(strlen(message.payload), 0)) AS BIGINT) AS n_bytes,
       count(*) FILTER (NOT is_readable) AS n_unreadable,
       count(*) FILTER (is_readable AND (lat IS NULL OR lon IS NULL)) AS n_no_point
FROM {MESSAGES} AS message LEFT JOIN {TYPED_MESSAGES} USING (topic_partition, msg_offset, sent_at)
GROUP BY 1"""

STREAM_LOAD_SESSIONS = f"""
SELECT topic_partition, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT *, count(*) FILTER (idle_us > 5000000) OVER (PARTITION BY topic_partition ORDER BY sent_at) AS run
    FROM (SELECT *, epoch_us(sent_at)
                    - lag(epoch_us(sent_at)) OVER (PARTITION BY topic_partition ORDER BY sent_at) AS idle_us
          FROM {MESSAGES}))
GROUP BY topic_partition, run"""

STREAM_DASHBOARD_COUNTS = f"""
SELECT dep, {HOUR} AS hour, count(*) AS n_messages, count(*) FILTER ({VALID_POINT}) AS n_valid_point,
       avg(lat) FILTER ({VALID_POINT}) AS centre_lat, avg(lon) FILTER ({VALID_POINT}) AS centre_lon
FROM {_TYPED_AFTER_LANDING} GROUP BY 1, 2"""

STREAM_FILL_STATISTICS = f"""
SELECT dep, count(*) AS n_rows, count(lat) AS n_lat, count(lon) AS n_lon,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon,
       first(gps ORDER BY n_in_zone DESC, gps NULLS LAST) AS mode_gps, max(n_in_zone) AS mode_rows
FROM (SELECT *, count(*) OVER (PARTITION BY dep, gps) AS n_in_zone FROM {TYPED_RAW_ZONE})
GROUP BY dep"""

STREAM_FILL_FROM_HISTORY = f"""
WITH learned AS MATERIALIZED (
    SELECT dep AS known_dep, max(COLUMNS('^(dep|all)_.*')) FROM {with_fill_values(TYPED_RAW_ZONE)} GROUP BY dep)
SELECT topic_partition, msg_offset, num_acc, an,
       coalesce(dep, (SELECT max(all_dep) FROM learned), 'Unknown') AS dep,
       coalesce(com, '00000') AS com, coalesce(adr, 'adresse_inconnue') AS adr,
       coalesce(gps, dep_gps, (SELECT max(all_gps) FROM learned), 'Unknown') AS gps,
       coalesce(lat, dep_lat, (SELECT max(all_lat) FROM learned)) AS lat,
       coalesce(lon, dep_lon, (SELECT max(all_lon) FROM learned)) AS lon, {HOUR} AS hour
FROM {_TYPED_AFTER_LANDING} LEFT JOIN learned ON dep IS NOT DISTINCT FROM known_dep"""

STREAM_INDEX_DOCUMENTS = f"""
SELECT num_acc AS doc_id, sent_at, an, dep, gps, com, adr, hrmn, {HOUR} AS hour,
       lat AS location_lat, lon AS location_lon
FROM {latest(_TYPED_AFTER_LANDING)} WHERE {VALID_POINT}"""

STREAM_HOTSPOT_ALERTS = f"""
SELECT cell, count(*) AS n_accidents, min(seen_at) AS first_sent, list_sort(list(seen_at))[5] AS alert_at
FROM (SELECT {geohash(6)} AS cell, num_acc, min(sent_at) AS seen_at FROM {TYPED_MESSAGES}
      WHERE num_acc IS NOT NULL AND {LOCATED} GROUP BY cell, num_acc)
GROUP BY cell"""
