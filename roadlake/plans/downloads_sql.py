"""DuckDB reference SQL for the ``downloads`` queries."""

from roadlake.plans.common_sql import FIELD_LIST, FIELDS, SOURCE_NAMES, render_for_each


def _to_latin1(column: str) -> str:
    return rf"regexp_replace({column}, '[^\x00-\xFF]', '?', 'g')"


def _fields(line: str) -> str:
    """Return SQL that parses a CSV line into unquoted fields, or null if its quoting is malformed."""

    def split_sql(sep: str) -> str:
        field_pattern = f'("(?:[^"]|"")*"|[^"{sep}][^{sep}]*|){sep}'
        return f"""CASE WHEN regexp_full_match({line} || '{sep}', '(?:{field_pattern})+') THEN [
            CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END
            FOR piece IN regexp_extract_all({line} || '{sep}', '{field_pattern}', 1)] END"""

    return f"CASE WHEN mark = ';' THEN {split_sql(';')} ELSE {split_sql(',')} END"


def _field_by_name(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


_NAMED_FIELDS = ", ".join(
    f"{_field_by_name(name)} AS {field}" for field, name in zip(FIELDS, SOURCE_NAMES)
)

_PARSED_CTES = f"""
WITH chosen AS (FROM yearly_lines WHERE file_name LIKE 'caracteristique-%.csv'),
headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header, if(contains(header, ';'), ';', ',') AS mark
    FROM chosen GROUP BY file_name),
layouts AS (SELECT *, {_fields("header")} AS names FROM headers),
data_lines AS (
    SELECT *, {_fields("line_text")} AS fields, coalesce(len(fields) = len(names), false) AS is_well_formed
    FROM chosen JOIN layouts USING (file_name)
    WHERE line_text <> header AND trim(line_text, ' ') <> '')"""

CONSOLIDATE_YEARLY_FILES = f"""{_PARSED_CTES}
SELECT {render_for_each(_to_latin1("{}") + " AS {}", FIELDS)}
FROM (SELECT {_NAMED_FIELDS} FROM data_lines WHERE is_well_formed) WHERE num_acc IS NOT NULL"""

COMBINE_YEARLY_FILES = f"""{_PARSED_CTES},
cells AS (
    SELECT name, nullif(fields[list_position(names, name)], '') AS cell
    FROM data_lines, unnest(list_distinct(names)) AS header_names(name) WHERE is_well_formed)
SELECT name AS column_name, count(*) AS n_files,
       (SELECT count(*) FROM data_lines WHERE is_well_formed) AS n_rows,
       (SELECT count(cell) FROM cells WHERE cells.name = header_names.name) AS n_filled
FROM layouts, unnest(list_distinct(names)) AS header_names(name) GROUP BY name"""

DETECT_FILE_LAYOUTS = f"""{_PARSED_CTES}
SELECT file_name, mark AS delimiter, CAST(len(names) AS INTEGER) AS n_columns,
       coalesce(array_to_string([name FOR name IN {SOURCE_NAMES} IF NOT list_contains(names, name)], ','), '')
           AS missing_columns,
       CAST(len(names) - len(list_intersect(names, {SOURCE_NAMES})) AS INTEGER) AS n_extra,
       names = {SOURCE_NAMES} AS is_standard,
       (SELECT count(*) FROM data_lines WHERE file_name = layouts.file_name) AS n_data_lines,
       (SELECT count(*) FROM data_lines WHERE file_name = layouts.file_name AND NOT is_well_formed)
           AS n_malformed
FROM layouts"""

QUARANTINE_CSV_LINES = f"""{_PARSED_CTES}
SELECT file_name, line_no, if(is_well_formed, 'missing_id', 'malformed') AS reason, line_text
FROM data_lines WHERE NOT is_well_formed OR {_field_by_name("Num_Acc")} IS NULL"""

REPAIR_SPLIT_ADDRESSES = f"""{_PARSED_CTES},
split AS (
    SELECT *, CAST(len(fields) - len(names) AS INTEGER) AS n_surplus, list_position(names, 'adr') AS place
    FROM data_lines WHERE n_surplus > 0 AND place IS NOT NULL),
mended AS (
    SELECT * REPLACE (
        fields[:place - 1] || [list_reduce(fields[place:place + n_surplus], lambda a, b: a || mark || b)]
        || fields[place + n_surplus + 1:] AS fields)
    FROM split)
FROM (SELECT file_name, line_no, n_surplus, {_NAMED_FIELDS} FROM mended) WHERE num_acc IS NOT NULL"""

_CONFORMED_FIELDS = ", ".join(
    f"if(by_position, nullif(fields[{position}], ''), {_field_by_name(name)}) AS {field}"
    for position, (field, name) in enumerate(zip(FIELDS, SOURCE_NAMES), start=1)
)

CONFORM_COLUMNS_BY_POSITION = f"""{_PARSED_CTES}
SELECT file_name, line_no, len(names) > 16 AS by_position, {_CONFORMED_FIELDS}
FROM data_lines WHERE is_well_formed"""

_TEXT_FIELDS = [
    field for field in FIELDS if field not in ("an", "mois", "jour", "lat", "lon")
]

EXPORT_CLEANED_CSV = f"""
SELECT {FIELD_LIST}, grav FROM (
    SELECT * REPLACE (
        {render_for_each("nullif(" + _to_latin1("{}") + ", '') AS {}", _TEXT_FIELDS)},
        {render_for_each("CASE WHEN isfinite({}) THEN {} END AS {}", ["lat", "lon"])})
    FROM accidents)"""
