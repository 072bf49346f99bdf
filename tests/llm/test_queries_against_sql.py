"""Check that corpus queries with a SQL equivalent return the same schema and rows as that SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadlake.llm import queries, queries_sql
from tests.helpers import assert_same_rows, shared_data_dir
from tests.llm.corpus import documents, edge_case_documents, prose

parametrize_statements = pytest.mark.parametrize(
    "name", ["benchmark_contamination", "line_frequency_quality"]
)


def check(spark, query_name, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        expected = connection.sql(
            getattr(queries_sql, query_name.upper())
        ).to_arrow_table()
    actual = getattr(queries, query_name)(spark, str(data_dir)).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@parametrize_statements
def test_matches_sql_on_realistic_tables(spark, name):
    check(spark, name, shared_data_dir("sf0.01"))


@parametrize_statements
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, name, tmp_path, as_if_huge
):
    footer_rows = [
        (i, f"{prose(3 * i, i)}\nPage {i}: {prose(20, 'footer')}", "site")
        for i in range(8)
    ]
    items = {
        "item_id": [10, 9, 9, None, 3, 4],
        "text": [prose(15, "twice"), *["Page 3"] * 2, prose(4, 7), "", None],
    }
    pq.write_table(
        documents(spark, edge_case_documents() + footer_rows).toArrow(),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    check(spark, name, tmp_path)


def test_line_frequency_thresholds_match_sql_on_large_sources(spark, tmp_path):
    def make_text(i):
        return "\n".join(
            [
                prose(12, i),
                *[
                    prose(4, f"in {n} texts")
                    for n in (3, 4, 10, 11, 15, 16, 21)
                    if i < n
                ],
            ]
        )

    rows = [
        (size + i, make_text(i), f"site of {size}")
        for size in (2000, 4000)
        for i in range(size)
    ]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [""]}), tmp_path / "benchmark.parquet"
    )
    check(spark, "line_frequency_quality", tmp_path)
