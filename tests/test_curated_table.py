"""Curated table loads are atomic and idempotent, and do not rewrite unaffected files."""

import re

import pytest

from roadlake.jobs.curate import CuratedTable
from roadlake.operators.merge import curated_reports
from roadlake.sources import files
from tests.helpers import (
    make_accidents_df,
    assert_same_rows,
    data_files,
    make_messages_df,
    physical_plan,
)

INITIAL_ROWS = [
    ("000000", 2018, "01", 4, "kept"),
    ("000001", 2019, "2A", 1, "kept"),
    ("000002", None, None, None, "kept"),
]
PARTITION_CHANGE_PAYLOAD = '{"Num_Acc":"000001","an":2020,"dep":75}'
UPDATED_ROWS = [INITIAL_ROWS[0], ("000001", 2020, "75", 1, "updated"), INITIAL_ROWS[2]]


def content(table, version=None):
    return table.read(version).select("num_acc", "an", "dep", "grav", "origin")


@pytest.fixture
def table(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    rows = [
        dict(an=2018, dep="01", grav=4),
        dict(an=2019, dep="2A", grav=1),
        dict(dep=""),
    ]
    assert table.load_accidents(make_accidents_df(spark, rows)) == 0
    return table


def test_partition_key_update_writes_only_new_partition(spark, table, tmp_path):
    files_before = data_files(tmp_path)
    assert (
        table.merge_messages(make_messages_df(spark, [PARTITION_CHANGE_PAYLOAD])) == 1
    )
    [added_file] = data_files(tmp_path).items() - files_before.items()
    assert "/an=2020/dep=75/" in added_file[0]
    reopened = CuratedTable(spark, str(tmp_path))
    assert_same_rows(content(reopened), UPDATED_ROWS)
    assert_same_rows(content(reopened, version=0), INITIAL_ROWS)


def test_merge_ignores_duplicate_and_stale_messages(spark, table, tmp_path):
    table.merge_messages(make_messages_df(spark, [(60, PARTITION_CHANGE_PAYLOAD)]))
    files_before = data_files(tmp_path)
    for messages in ([(60, PARTITION_CHANGE_PAYLOAD)], [(59, '{"Num_Acc":"000001"}')]):
        table.merge_messages(make_messages_df(spark, messages))
    assert_same_rows(content(table), UPDATED_ROWS)
    assert data_files(tmp_path) == files_before


def test_uncommitted_merge_is_not_visible_and_can_be_retried(spark, table, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "publish", fail_publish)
        table.merge_messages(make_messages_df(spark, [PARTITION_CHANGE_PAYLOAD]))
    assert table.versions() == [0]
    assert_same_rows(content(table), INITIAL_ROWS)
    assert (
        table.merge_messages(make_messages_df(spark, [PARTITION_CHANGE_PAYLOAD])) == 1
    )
    assert_same_rows(content(table), UPDATED_ROWS)


def test_replace_years_overwrites_all_departments_of_target_years_only(
    spark, table, tmp_path
):
    files_before = data_files(tmp_path)
    reissued_df = make_accidents_df(
        spark, [dict(num_acc="new", an=2019, dep="75"), dict(num_acc="late", an=2018)]
    )
    for _ in range(2):
        table.replace_years(reissued_df, [2019, 2020])
        assert_same_rows(
            content(table),
            [INITIAL_ROWS[0], INITIAL_ROWS[2], ("new", 2019, "75", None, "reissued")],
        )
    assert files_before.items() <= data_files(tmp_path).items()
    assert all(
        "/an=2019/" in name
        for name in data_files(tmp_path).keys() - files_before.keys()
    )


def test_replace_years_does_not_restore_moved_row_to_old_partition(spark, table):
    table.merge_messages(make_messages_df(spark, [PARTITION_CHANGE_PAYLOAD]))
    table.replace_years(make_accidents_df(spark, []), [2020])
    assert_same_rows(content(table), [INITIAL_ROWS[0], INITIAL_ROWS[2]])


def test_multiple_merges_keep_history_and_add_no_join_or_shuffle_to_reads(
    spark, table, as_if_huge
):
    table.merge_messages(make_messages_df(spark, [PARTITION_CHANGE_PAYLOAD]))
    table.merge_messages(make_messages_df(spark, ['{"Num_Acc":7}'], first_offset=1))
    assert not re.search("Join|Exchange", physical_plan(table.read()))
    assert_same_rows(
        content(table), [*UPDATED_ROWS, ("7", None, None, None, "inserted")]
    )
    assert_same_rows(content(table, version=1), UPDATED_ROWS)
    assert_same_rows(content(table, version=0), INITIAL_ROWS)


def test_messages_are_repartitioned_before_decoding(spark):
    plan = physical_plan(
        curated_reports(make_messages_df(spark, [PARTITION_CHANGE_PAYLOAD]).coalesce(1))
    )
    assert (
        "Exchange hashpartitioning(topic_partition" in plan[plan.rindex("from_json") :]
    )


def test_upsert_replaces_only_matching_rows_across_large_file(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    table.load_accidents(
        spark.range(40_000).selectExpr(
            "string(id) AS num_acc", "2020 AS an", "'75' AS dep"
        )
    )
    updates_df = table.read().where("int(num_acc) % 3 = 0")
    table.upsert(updates_df.withColumn("grav", updates_df["an"]))
    expected = [(str(i), None if i % 3 else 2020) for i in range(40_000)]
    assert_same_rows(table.read().select("num_acc", "grav"), expected)
