"""Every query with a reference SQL statement returns the same rows as that statement."""

from importlib import import_module

import pyarrow as pa
import pytest

from roadlake.plans.listing import named_queries
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, run_sql, shared_data_dir

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
parametrize_statements = pytest.mark.parametrize("name", STATEMENTS)


def plain_type(kind):
    """Normalize an Arrow type by dropping engine-specific details such as time zones and list item names."""
    if pa.types.is_list(kind):
        return [plain_type(kind.value_type)]
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def check(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert list(map(plain_type, actual.schema.types)) == list(
        map(plain_type, expected.schema.types)
    )
    assert_same_rows(actual, expected)
    return actual


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@parametrize_statements
def test_matches_sql_on_realistic_tables(spark, name):
    check(spark, name, shared_data_dir("sf0.001"))


@parametrize_statements
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, name, awkward_dir, as_if_huge
):
    assert check(spark, name, awkward_dir).num_rows > 0


@parametrize_statements
def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    check(spark, name, empty_dir)
