"""Helpers for building small test inputs and comparing results."""

import math
import os
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.schema import CLEANED_TYPES, MESSAGE_TYPES, ddl
from roadlake.sources.tables import TABLE_TYPES, table_path
from roadlake.sources.topics import FolderTopic

START = datetime(2021, 3, 1, tzinfo=UTC)


def shared_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def with_settings(spark, settings: dict[str, str]):
    """Temporarily apply the given Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def arrow_table(types: dict[str, str], rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(ddl(types)))
    )


def make_df(spark, types: dict[str, str], rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(types, rows))


def make_accidents_df(spark, rows) -> DataFrame:
    """Build a cleaned accidents DataFrame from dicts, defaulting ``num_acc`` to the row index."""
    return make_df(
        spark,
        CLEANED_TYPES,
        [{"num_acc": f"{i:06}", **row} for i, row in enumerate(rows)],
    )


def make_messages_df(spark, payloads, first_offset: int = 0) -> DataFrame:
    """Build messages for one topic partition from payloads or (seconds since ``START``, payload) pairs."""
    timed_payloads = [
        item if isinstance(item, tuple) else (i, item)
        for i, item in enumerate(payloads, first_offset)
    ]
    rows = [
        (0, i, START + timedelta(seconds=s), text)
        for i, (s, text) in enumerate(timed_payloads, first_offset)
    ]
    return make_df(spark, MESSAGE_TYPES, rows)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = Path(table_path(data_dir, name))
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder) -> dict[str, int]:
    """Map the relative path of each data file under ``folder`` to its modification time."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }


def run_incrementally(
    data_dir: str, table_name: str, folder: Path, run_stream
) -> DataFrame:
    """Stream a table's rows in random order as three files, calling ``run_stream(topic, output)`` twice.

    The checkpoint's last commit is deleted between the calls to simulate a crash right after that batch
    was written, so the second call replays it.
    """
    table = pq.read_table(table_path(data_dir, table_name))
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    topic = FolderTopic(f"{folder}/arrived", files_per_batch=1)
    output = folder / "output"
    Path(topic.path).mkdir()
    for part in (0, 1):
        pq.write_table(
            table.take(shuffled_indices[part::3]), f"{topic.path}/part-{part}.parquet"
        )
    run_stream(topic, str(output))
    [last_commit] = output.rglob("commits/1")
    last_commit.unlink()
    last_commit.with_name(".1.crc").unlink(missing_ok=True)
    pq.write_table(table.take(shuffled_indices[2::3]), f"{topic.path}/part-2.parquet")
    return run_stream(topic, str(output))
