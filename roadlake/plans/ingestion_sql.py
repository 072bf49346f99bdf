"""DuckDB reference SQL for the ``ingestion`` queries."""

from roadlake.plans.common_sql import (
    DECODED_MESSAGES,
    FIELD_LIST,
    FIELDS,
    INGESTED_ACCIDENTS,
    LANDED_MESSAGES,
    MESSAGES,
    TYPED_MESSAGES,
    TYPED_RAW_ZONE,
    VALID_POINT,
    render_for_each,
    latest,
    typed,
    nan_to_null,
)

DECODE_MESSAGES = f"SELECT * EXCLUDE (payload) FROM {DECODED_MESSAGES}"

LAND_MESSAGES = (
    f"SELECT topic_partition, msg_offset, year, {FIELD_LIST} FROM {LANDED_MESSAGES}"
)

RELOAD_RAW_ZONE = f"""
SELECT year, count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents,
       count(*) FILTER (hrmn = '0000') AS n_default_time, count(*) FILTER (com = '0000') AS n_default_com
FROM {LANDED_MESSAGES} GROUP BY year"""

INGEST_CLEANED_FILE = f"SELECT {FIELD_LIST}, year FROM {INGESTED_ACCIDENTS}"

AUDIT_TOPIC_DELIVERY = f"""
SELECT topic_partition, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS n_skipped,
       count(*) FILTER (late_us > 0) AS n_late, greatest(max(late_us), 0) AS max_late_us,
       count(*) FILTER (NOT is_readable) AS n_unreadable,
       count(*) FILTER (payload IS NOT NULL AND copy_no > 1) AS n_repeats
FROM (
    SELECT *,
           max(epoch_us(sent_at)) OVER (PARTITION BY topic_partition ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(sent_at) AS late_us,
           row_number() OVER (PARTITION BY payload ORDER BY sent_at, topic_partition, msg_offset) AS copy_no
    FROM {MESSAGES})
GROUP BY topic_partition"""

AUDIT_RAW_FILES = f"""
SELECT folder_year, file_name, count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents,
       count(*) FILTER (an IS NULL OR an <> folder_year) AS n_misfiled,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS n_no_point,
       count(*) FILTER ({VALID_POINT}) AS n_valid_point,
       n_rows - n_no_point - n_valid_point AS n_out_of_range
FROM {TYPED_RAW_ZONE} GROUP BY folder_year, file_name"""

RECONCILE_TOPIC_WITH_FILE = f"""
SELECT num_acc, status, n_messages, CASE WHEN status = 'changed' THEN differences END AS changed_fields
FROM (
    SELECT num_acc, coalesce(n_messages, 0) AS n_messages,
           concat_ws(',', {render_for_each("CASE WHEN filed.{} IS DISTINCT FROM sent.{} THEN '{}' END", FIELDS[1:])})
               AS differences,
           CASE WHEN sent.num_acc IS NULL THEN 'file_only' WHEN filed.num_acc IS NULL THEN 'topic_only'
                WHEN differences = '' THEN 'same' ELSE 'changed' END AS status
    FROM (SELECT * REPLACE ({nan_to_null("lat")} AS lat, {nan_to_null("lon")} AS lon) FROM accidents) AS filed
    FULL JOIN {latest(TYPED_MESSAGES)} AS sent USING (num_acc))"""

REPAIR_RAW_ZONE = f"""
SELECT {FIELD_LIST}, coalesce({typed("an")}, 0) AS year,
       if(accident IS NULL, 1, count(*) OVER (PARTITION BY accident)) AS n_copies
FROM (SELECT *, {typed("num_acc")} AS accident,
             {render_for_each("CAST({} IS NULL AS INTEGER)", map(typed, FIELDS), " + ")} AS n_gaps
      FROM raw_zone)
QUALIFY accident IS NULL
     OR row_number() OVER (PARTITION BY accident
                           ORDER BY n_gaps, file_name, {render_for_each("{} NULLS FIRST", FIELDS)}) = 1"""
