"""Expressions and subqueries shared by the DuckDB reference queries.

They implement the rules as directly as possible, are not optimized for scale, and are independent of the library code.
"""

FIELDS = (
    "num_acc an mois jour hrmn lum agg inter atm col com adr gps lat lon dep".split()
)
SOURCE_NAMES = (
    "Num_Acc an mois jour hrmn lum agg int atm col com adr gps lat long dep".split()
)
CATEGORIES = "lum agg inter atm col".split()
FIELD_LIST = ", ".join(FIELDS)

VALID_POINT = "(abs(lat) <= 90 AND abs(lon) <= 180)"
LOCATED = f"({VALID_POINT} AND NOT (lat = 0 AND lon = 0))"
HOUR = "CAST(hour(try_strptime(lpad(regexp_replace(hrmn, '[^0-9]', '', 'g'), 4, '0'), '%H%M')) AS INTEGER)"
ACCIDENT_DATE = "CASE WHEN an BETWEEN 1900 AND 2100 THEN TRY_CAST(an || '-' || mois || '-' || jour AS DATE) END"


def render_for_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``{}`` in the template and join the results."""
    return separator.join(template.replace("{}", name) for name in names)


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite(CAST({column} AS DOUBLE)) THEN {column} END"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def parse_number(column: str) -> str:
    """Return SQL that parses a string with an optional decimal point or comma as a double, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+([.,][0-9]+)? *') "
        f"THEN CAST(replace(trim({column}), ',', '.') AS DOUBLE) END"
    )


def typed(field: str) -> str:
    """Return SQL that casts an accident field to its schema type."""
    if field in ("lat", "lon"):
        return parse_number(field)
    if field in ("an", "mois", "jour"):
        return f"TRY_CAST(trunc({parse_number(field)}) AS INTEGER)"
    value = (
        field
        if field == "adr"
        else rf"regexp_replace({field}, '^(-?[0-9]+)\.0$', '\1')"
    )
    return f"CASE WHEN {field} NOT IN ('', 'nan', 'None') THEN {value} END"


def with_types(relation: str) -> str:
    """Return a subquery that casts the accident fields from strings to their schema types."""
    return f"(SELECT * REPLACE ({', '.join(f'{typed(field)} AS {field}' for field in FIELDS)}) FROM {relation})"


def with_normalized_fields(relation: str) -> str:
    """Return a subquery that normalizes the year, time and commune string columns."""
    return rf"""(
    SELECT * EXCLUDE (clock, commune) REPLACE (
        CAST(year AS VARCHAR) AS an,
        repeat('0', 4 - length(clock)) || clock AS hrmn,
        repeat('0', 4 - length(commune)) || commune AS com)
    FROM (SELECT *, coalesce({typed("an")}, 0) AS year,
                 regexp_replace(regexp_replace(coalesce(hrmn, ''), '\.0$', ''), '[^0-9]', '', 'g') AS clock,
                 regexp_replace(coalesce(com, ''), '\.0$', '') AS commune
          FROM {relation}))"""


def mode(column: str, relation: str) -> str:
    """Return a scalar subquery for a column's mode, counting null as a value."""
    return f"(SELECT {column} FROM {relation} GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 1)"


def with_fill_values(relation: str) -> str:
    """Return a subquery that adds per-department fill values and their global fallbacks to typed rows."""
    return f"""(
    WITH source AS (FROM {relation}),
    modes AS (
        SELECT dep, gps AS dep_gps FROM source GROUP BY dep, gps
        QUALIFY row_number() OVER (PARTITION BY dep ORDER BY count(*) DESC, gps NULLS LAST) = 1),
    offered AS (
        SELECT *, avg(lat) OVER (PARTITION BY dep) AS dep_lat, avg(lon) OVER (PARTITION BY dep) AS dep_lon
        FROM source LEFT JOIN modes USING (dep))
    SELECT *, avg(coalesce(lat, dep_lat)) OVER () AS all_lat, avg(coalesce(lon, dep_lon)) OVER () AS all_lon,
           {mode("coalesce(gps, dep_gps)", "offered")} AS all_gps, {mode("dep", "offered")} AS all_dep
    FROM offered)"""


def with_imputed_values(relation: str) -> str:
    """Return a subquery that imputes typed rows and adds ``hour`` and an ``is_observed`` flag for the coordinates."""
    return f"""(
    SELECT * REPLACE (
        coalesce(lat, dep_lat, all_lat) AS lat, coalesce(lon, dep_lon, all_lon) AS lon,
        coalesce(gps, dep_gps, all_gps, 'Unknown') AS gps, coalesce(adr, 'adresse_inconnue') AS adr,
        coalesce(com, '00000') AS com, coalesce(dep, all_dep, 'Unknown') AS dep),
        {HOUR} AS hour, lat IS NOT NULL AND lon IS NOT NULL AS is_observed
    FROM {with_fill_values(relation)})"""


def vocabulary(relation: str) -> str:
    """Return a single-row subquery listing each categorical column's values in index order as ``<column>_values``."""
    values_template = (
        "(SELECT coalesce(list({} ORDER BY n DESC, {}), []) "
        "FROM (SELECT {}, count(*) AS n FROM fitted WHERE {} IS NOT NULL GROUP BY 1)) AS {}_values"
    )
    return f"(WITH fitted AS (FROM {relation}) SELECT {render_for_each(values_template, CATEGORIES)})"


def words(column: str) -> str:
    """Return SQL that tokenizes a string into lowercase words."""
    return (
        rf"[lower(word) FOR word IN regexp_extract_all({column}, '[\p{{L}}\p{{Nd}}]+')]"
    )


def geohash(length: int) -> str:
    """Return SQL that computes the geohash of ``lat`` and ``lon`` one bit at a time."""

    def bit_sql(position: int) -> str:
        axis, bound = (("lon", 180), ("lat", 90))[position % 2]
        n_bins = 2 << position // 2
        return f"least(CAST(floor(({axis} + {bound}) / {2 * bound} * {n_bins}) AS BIGINT), {n_bins - 1}) % 2"

    codes = [
        " + ".join(f"{16 >> bit} * ({bit_sql(5 * i + bit)})" for bit in range(5))
        for i in range(length)
    ]
    return render_for_each(
        "substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + {}, 1)", codes, " || "
    )


def _extract_json_field(key: str) -> str:
    return (
        f"CASE WHEN json_type(payload, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        rf"""THEN regexp_extract(payload, '"{key}"\s*:\s*([-+.eE0-9]+)', 1) ELSE payload ->> '$.{key}' END"""
    )


def latest(messages: str) -> str:
    """Return a subquery that keeps the latest typed message per accident and adds ``n_messages``."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY num_acc) AS n_messages FROM {messages} WHERE num_acc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_acc ORDER BY sent_at DESC, topic_partition DESC, msg_offset DESC) = 1)"""


ONE_HOT = render_for_each(
    "[CAST(known IS NOT DISTINCT FROM {} AS DOUBLE) FOR known IN {}_values] AS {}_ohe",
    CATEGORIES,
)

TYPED_RAW_ZONE = with_types("raw_zone")
IMPUTED_RAW_ZONE = with_imputed_values(TYPED_RAW_ZONE)
PROCESSED_ZONE = f"""(
    SELECT {FIELD_LIST}, an AS year, hour, {ONE_HOT} FROM {IMPUTED_RAW_ZONE}, {vocabulary(TYPED_RAW_ZONE)})"""

MESSAGES = """(
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
           CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_readable
    FROM topic_messages)"""
DECODED_MESSAGES = f"""(
    SELECT topic_partition, msg_offset, sent_at, payload,
           {", ".join(f"{_extract_json_field(key)} AS {field}" for field, key in zip(FIELDS, SOURCE_NAMES))}
    FROM (SELECT * REPLACE (CASE WHEN is_readable THEN payload END AS payload) FROM {MESSAGES})
    WHERE is_readable)"""
TYPED_MESSAGES = with_types(DECODED_MESSAGES)
LANDED_MESSAGES = with_normalized_fields(DECODED_MESSAGES)

# Accidents as stored in the raw zone after ingestion, except that coordinates remain numeric.
INGESTED_ACCIDENTS = with_normalized_fields(f"""(
    SELECT * EXCLUDE (grav) REPLACE (
        {render_for_each("CAST({} AS VARCHAR) AS {}", ["an", "mois", "jour"])},
        {finite_or_null("lat")} AS lat, {finite_or_null("lon")} AS lon)
    FROM accidents)""")
