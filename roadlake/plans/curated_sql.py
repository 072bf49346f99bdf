"""DuckDB reference SQL for the ``curated`` queries."""

from roadlake.plans.common_sql import (
    FIELD_LIST,
    FIELDS,
    TYPED_MESSAGES,
    VALID_POINT,
    render_for_each,
    latest,
    with_types,
)
from roadlake.plans.downloads_sql import CONSOLIDATE_YEARLY_FILES


def _upsert_sql(sent_before: str) -> str:
    return f"""(
    WITH sent AS (FROM {latest(f"(FROM {TYPED_MESSAGES} WHERE sent_at < TIMESTAMP '{sent_before}')")})
    SELECT {render_for_each("sent.{}", FIELDS)}, grav, if(accidents.num_acc IS NULL, 'inserted', 'updated') AS origin
    FROM sent LEFT JOIN accidents ON sent.num_acc = accidents.num_acc
    UNION ALL BY NAME
    SELECT * REPLACE (nullif(dep, '') AS dep), 'kept' AS origin FROM accidents ANTI JOIN sent USING (num_acc))"""


def _documents_sql(relation: str) -> str:
    return f"""(
    SELECT num_acc, struct_pack(an, dep, gps, com, adr, hrmn, lat, lon) AS content
    FROM {relation} WHERE {VALID_POINT})"""


UPSERT_CURATED_TABLE = f"SELECT * FROM {_upsert_sql('infinity')}"

CURATED_TABLE_AS_OF = " UNION ALL ".join(
    f"""
SELECT {version} AS version_no, dep, count(*) AS n_rows, count(*) FILTER (origin <> 'kept') AS n_from_messages,
       count(*) FILTER ({VALID_POINT}) AS n_valid_point, avg(lat) FILTER ({VALID_POINT}) AS centre_lat
FROM {_upsert_sql(cutoff)} GROUP BY dep"""
    for version, cutoff in enumerate(
        [
            "-infinity",
            "2021-03-01 12:00:00",
            "2021-03-02 00:00:00",
            "2021-03-02 12:00:00",
            "infinity",
        ]
    )
)

REPLACE_REISSUED_YEARS = f"""
SELECT an, nullif(dep, '') AS dep, count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents,
       min(num_acc) AS first_num_acc, count(*) FILTER (NOT isnan(lat)) AS n_with_lat
FROM (SELECT {FIELD_LIST} FROM accidents WHERE an IS NULL OR an NOT IN (2019, 2020)
      UNION ALL
      FROM {with_types(f"({CONSOLIDATE_YEARLY_FILES})")} WHERE an IN (2019, 2020))
GROUP BY 1, 2"""

REINDEX_CHANGED_DOCUMENTS = f"""
SELECT num_acc,
       CASE WHEN stale.num_acc IS NULL THEN 'create' WHEN fresh.num_acc IS NULL THEN 'delete' ELSE 'update' END
           AS index_action,
       unnest(fresh.content)
FROM {_documents_sql("accidents")} AS stale FULL JOIN {_documents_sql(_upsert_sql("infinity"))} AS fresh USING (num_acc)
WHERE stale.content IS DISTINCT FROM fresh.content AND num_acc IN (SELECT num_acc FROM {TYPED_MESSAGES})"""
