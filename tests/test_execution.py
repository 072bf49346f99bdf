"""Tests for query execution: scratch storage, partitioning, predicate pushdown and column pruning."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from roadlake import workspace
from roadlake.operators.fill_values import zone_sums_and_categories
from roadlake.operators.frames import count_scan_partitions, repartition_if_small
from roadlake.operators.messages import get_latest_reports, decode_typed_messages
from roadlake.operators.yearly_files import YearlyFiles
from roadlake.plans import charts, downloads, ingestion, places, preprocessing, searches
from roadlake.plans.common import message_topic, read_typed_records
from roadlake.schema import SOURCE_NAMES
from roadlake.session import with_session_defaults
from roadlake.sources import files
from roadlake.sources.tables import read_table
from roadlake.sources.zones import write_partitioned
from roadlake.streaming import monitors
from tests.helpers import data_files, physical_plan, with_settings


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert workspace.shared_folder(session_without_shared_folder("local[2]"))
    cluster_session = session_without_shared_folder("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.scratch_path(cluster_session, "table").startswith(
        "hdfs:///shared/roadlake-"
    )


def test_clear_scratch_removes_materialized_tables_but_keeps_shared_folder(spark):
    [scratch_file] = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    workspace.clear_scratch(spark)
    assert not files.exists(spark, scratch_file) and files.exists(
        spark, workspace.shared_folder(spark)
    )


def test_session_defaults_do_not_override_settings_or_mutate_session(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    df = with_session_defaults(spark.range(2), {configured_key: "3", unset_key: "99"})
    assert (
        df.sparkSession.conf.get(configured_key),
        df.sparkSession.conf.get(unset_key),
    ) == ("8", "99")
    assert (
        spark.conf.get(configured_key),
        spark.conf.get(unset_key, None),
        df.count(),
    ) == ("8", None, 2)


def test_saved_searches_scan_accidents_once(spark, awkward_dir):
    assert (
        physical_plan(searches.run_saved_searches(spark, awkward_dir)).count(
            "FileScan parquet [num_acc"
        )
        == 1
    )


def test_line_validation_and_imputation_statistics_each_use_one_pass(
    spark, awkward_dir
):
    yearly_files = YearlyFiles.from_numbered_lines(
        read_table(spark, awkward_dir, "yearly_lines")
    )
    for first_df, second_df in (
        yearly_files.clean(),
        zone_sums_and_categories(
            read_typed_records(spark, awkward_dir), ["lum", "atm"]
        ),
    ):
        assert set(first_df.inputFiles()) == set(second_df.inputFiles())
        assert not any(awkward_dir in path for path in first_df.inputFiles())


def test_dashboard_stream_decodes_only_required_fields(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(monitors, "keep_aggregate", lambda counts, *_, **__: counts)
    plan = (
        monitors.dashboard_counts(spark, message_topic(awkward_dir), "")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    decoded_fields = set(re.findall(r"StructField\((\w+),", plan)) & set(
        SOURCE_NAMES.values()
    )
    assert decoded_fields == {"dep", "hrmn", "lat", "long"}


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    df = spark.range(0, 900_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS dep", "sha2(string(id), 256) AS adr"
    )
    assert write_partitioned(df, f"{tmp_path}/zone", ["dep"]) == 900_000
    files_per_partition = Counter(
        name.partition("/")[0] for name in data_files(tmp_path / "zone")
    )
    assert files_per_partition.pop("dep=hot") > 1 and set(
        files_per_partition.values()
    ) == {1}


def test_search_predicates_are_pushed_down(spark, awkward_dir):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(searches.search_accidents(spark, awkward_dir))
    [pushed_filters] = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert all(
        predicate in pushed_filters
        for predicate in ("In(dep", "EqualTo(gps,M)", "(an,2008)", "(lat,48.8)")
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (places.heatmap_zoom_levels, "lat:double,lon:double"),
        (
            charts.department_hour_centres,
            "hrmn:string,lat:string,lon:string,dep:string",
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, awkward_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in physical_plan(query(spark, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        preprocessing.impute_coordinates,
        preprocessing.encode_with_saved_vocabulary,
        ingestion.decode_messages,
        downloads.conform_columns_by_position,
    ],
)
def test_row_level_transforms_avoid_keyed_shuffles_and_python_udfs(
    spark, awkward_dir, query
):
    assert not re.search(
        "Exchange (hash|range|Single)|Python|Pandas",
        physical_plan(query(spark, awkward_dir)),
    )


def test_scan_is_repartitioned_only_when_parallelism_is_low(spark):
    n_cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(0, 99, numPartitions=n_cores)
    assert repartition_if_small(parallel_df) is parallel_df
    assert count_scan_partitions(repartition_if_small(parallel_df.coalesce(1))) == (
        n_cores if n_cores >= 4 else 1
    )


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir):
    typed_df = decode_typed_messages(read_table(spark, awkward_dir, "topic_messages"))
    filtered_df = typed_df.where("lat > 0 AND num_acc IS NOT NULL")
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        typed_df
    ).count("from_json")


def test_decoding_codegen_stays_within_jit_method_size_limit(
    spark, awkward_dir, capsys
):
    reports_df = get_latest_reports(
        decode_typed_messages(read_table(spark, awkward_dir, "topic_messages"))
    )
    reports_df.collect()
    reports_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
