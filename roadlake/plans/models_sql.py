"""DuckDB reference SQL for the ``models`` queries that do not train a model."""

from roadlake.plans.common_sql import HOUR, render_for_each, finite_or_null

_TRAIN_TEST_SPLIT = f"""
WITH labelled AS (
    SELECT * REPLACE ({finite_or_null("lat")} AS lat, {finite_or_null("lon")} AS lon), TRY_CAST(lum AS INTEGER) AS label,
           num_acc LIKE '%0' OR num_acc LIKE '%5' AS is_held_out, coalesce({HOUR}, -1) AS hour
    FROM accidents WHERE lum IN ('1', '2', '3', '4', '5')),
training AS (FROM labelled WHERE NOT is_held_out)"""

_INDEXED_COLUMNS = ["dep", "gps", "com", "atm", "col"]
_INDEX_COLUMN_TEMPLATE = "CAST(coalesce({}_place, (SELECT count(DISTINCT {}) FROM training)) AS INTEGER) AS {}_index"
_INDEX_JOIN_TEMPLATE = """LEFT JOIN (
    SELECT {}, row_number() OVER (ORDER BY count(*) DESC, {}) - 1 AS {}_place
    FROM training WHERE {} IS NOT NULL GROUP BY {}) USING ({})"""

ASSEMBLE_LIGHTING_FEATURES = f"""{_TRAIN_TEST_SPLIT}
SELECT num_acc, is_held_out, label,
       {render_for_each("coalesce({}, (SELECT avg({}) FROM training), 0) AS {}", ["lat", "lon"])}, hour,
       {render_for_each(_INDEX_COLUMN_TEMPLATE, _INDEXED_COLUMNS)}
FROM labelled {render_for_each(_INDEX_JOIN_TEMPLATE, _INDEXED_COLUMNS, " ")}"""

_BASELINE = f"""{_TRAIN_TEST_SPLIT},
by_hour AS (
    SELECT hour, label AS usual FROM training GROUP BY hour, label
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, label) = 1),
predicted AS (
    SELECT num_acc, label,
           coalesce(usual, (SELECT label FROM training GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 1)
               AS prediction
    FROM labelled LEFT JOIN by_hour USING (hour) WHERE is_held_out)"""

LIGHTING_CONFUSION_MATRIX = f"""{_BASELINE}
SELECT label, prediction, count(num_acc) AS n_rows,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY label), 0) AS label_share
FROM (SELECT CAST(range // 5 + 1 AS INTEGER) AS label, CAST(range % 5 + 1 AS INTEGER) AS prediction
      FROM range(25))
LEFT JOIN predicted USING (label, prediction) GROUP BY label, prediction"""

LIGHTING_F1_REPORT = f"""{_BASELINE},
classes AS (
    SELECT CAST(range AS VARCHAR) AS class_name, count(*) FILTER (label = range) AS n_true,
           count(*) FILTER (prediction = range) AS n_predicted,
           count(*) FILTER (label = range AND prediction = range) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
           coalesce(n_correct / nullif(n_true, 0), 0) AS recall_score,
           coalesce(2 * n_correct / nullif(n_true + n_predicted, 0), 0) AS f1_score
    FROM range(1, 6) LEFT JOIN predicted ON range IN (label, prediction) GROUP BY range)
FROM classes
UNION ALL
SELECT 'weighted', {render_for_each("CAST(sum({}) AS BIGINT)", ["n_true", "n_predicted", "n_correct"])},
       {render_for_each("coalesce(sum({}_score * n_true) / nullif(sum(n_true), 0), 0)", ["precision", "recall", "f1"])}
FROM classes"""
