"""Idempotent registration of stored zones as tables and views in the session catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadlake.schema import ddl
from roadlake.sources import files
from roadlake.sources.editions import current_edition_path, get_output_root


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist. Its location defaults to the session's warehouse directory."""
    location_clause = (
        f" LOCATION {_quote_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)}{location_clause}")


def _get_external_location(spark: SparkSession, table: str) -> str | None:
    metadata = {
        row["col_name"]: row["data_type"]
        for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    return (
        files.qualify_path(spark, metadata["Location"])
        if metadata["Type"] == "EXTERNAL"
        else None
    )


def register_table(
    spark: SparkSession,
    name: str,
    column_types: Mapping[str, str],
    output_path: str,
    partition_by: Sequence[str],
) -> None:
    """Register an external Parquet table over the output's current edition and sync its partitions."""
    table = _quote_identifier(name)
    location = files.qualify_path(spark, current_edition_path(spark, output_path))
    if (
        spark.catalog.tableExists(table)
        and (existing_location := _get_external_location(spark, table)) != location
    ):
        if not existing_location or get_output_root(
            existing_location
        ) != get_output_root(location):
            raise ValueError(
                f"{name} already names other data than that under {output_path}"
            )
        # Recreate the table because each partition has its own location. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl(column_types)}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))}) LOCATION {_quote_literal(location)}"
    )
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def register_view(
    spark: SparkSession, name: str, table: str, columns: Sequence[str]
) -> None:
    """Create a view over the given table columns if it does not exist."""
    select_list = ", ".join(map(_quote_identifier, columns))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {_quote_identifier(name)} AS SELECT {select_list} FROM {_quote_identifier(table)}"
    )


def query_table(spark: SparkSession, sql: str, table: str, **parameters) -> DataFrame:
    """Run parameterized SQL, binding ``IDENTIFIER(:table)`` to the table and each ``:name`` to its parameter."""
    return spark.sql(sql, args={"table": _quote_identifier(table), **parameters})
