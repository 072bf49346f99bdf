"""Tests that streaming results are independent of batching, message order, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadlake.jobs.ingest import land_and_audit
from roadlake.jobs.preprocess import save_fill_values
from roadlake.plans import ingestion_sql, streams_sql
from roadlake.sources.tables import table_path
from roadlake.sources.topics import FolderTopic
from roadlake.sources.zones import read_raw_zone
from roadlake.streaming import alerts, documents, enrich, landing, monitors, sinks
from tests.helpers import (
    assert_same_rows,
    make_df,
    run_incrementally,
    make_messages_df,
    collect_rows,
    run_sql,
)


@pytest.fixture(autouse=True)
def early_snapshots(monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)


def land(spark, topic, folder):
    loader = landing.RawZoneLoader(spark, topic, f"{folder}/raw")
    loader.land()
    return loader.landed()


def dead_letters(spark, topic, folder):
    valid_df, quarantined_df = landing.quarantine_messages(spark, topic, folder)
    assert_same_rows(valid_df.union(quarantined_df.drop("reason")), topic.read(spark))
    return quarantined_df


STREAMS = {
    land: ingestion_sql.LAND_MESSAGES,
    dead_letters: streams_sql.QUARANTINE_MESSAGES,
    monitors.throughput: streams_sql.STREAM_THROUGHPUT,
    monitors.load_sessions: streams_sql.STREAM_LOAD_SESSIONS,
    monitors.dashboard_counts: streams_sql.STREAM_DASHBOARD_COUNTS,
    documents.index_documents: streams_sql.STREAM_INDEX_DOCUMENTS,
    alerts.hotspot_alerts: streams_sql.STREAM_HOTSPOT_ALERTS,
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_incremental_result_matches_batch_query(spark, awkward_dir, tmp_path, stream):
    result_df = run_incrementally(
        awkward_dir,
        "topic_messages",
        tmp_path,
        lambda topic, out: stream(spark, topic, out),
    )
    assert_same_rows(result_df, run_sql(awkward_dir, STREAMS[stream]))


def test_deduplicates_messages_across_restarts(spark, awkward_dir, tmp_path):
    deduped_df = run_incrementally(
        awkward_dir,
        "topic_messages",
        tmp_path,
        lambda *args: landing.drop_repeats(spark, *args),
    )
    sent_times = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(awkward_dir, streams_sql.DISTINCT_PAYLOADS))
    }
    assert_same_rows(deduped_df.drop("sent_at"), list(sent_times))
    assert all(row[2] in sent_times[row[:2]] for row in collect_rows(deduped_df))


def test_imputes_messages_from_history_across_restarts(spark, awkward_dir, tmp_path):
    values_path = f"{tmp_path}/values"
    save_fill_values(spark, table_path(awkward_dir, "raw_zone"), values_path)
    imputed_df = run_incrementally(
        awkward_dir,
        "topic_messages",
        tmp_path,
        lambda topic, out: enrich.impute_messages(spark, topic, values_path, out),
    )
    expected = run_sql(awkward_dir, streams_sql.STREAM_FILL_FROM_HISTORY)
    assert_same_rows(imputed_df.select(*expected.column_names), expected)


def test_imputation_statistics_update_incrementally_from_raw_files(
    spark, awkward_dir, tmp_path
):
    stats_df = run_incrementally(
        awkward_dir,
        "raw_zone",
        tmp_path,
        lambda source, out: monitors.update_imputation_statistics(
            spark, source.path, out, 1
        ),
    )
    expected = run_sql(awkward_dir, streams_sql.STREAM_FILL_STATISTICS)
    assert_same_rows(stats_df.select(*expected.column_names), expected)


def send(spark, topic, payloads, first_offset=0):
    make_messages_df(spark, payloads, first_offset).coalesce(1).write.mode(
        "append"
    ).parquet(topic.path)


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(f"{tmp_path}/topic")


def test_late_message_merges_sessions_across_midnight(spark, topic, tmp_path):
    def get_session_sizes():
        sessions_df = monitors.load_sessions(spark, topic, f"{tmp_path}/sessions")
        return [
            row["n_messages"] for row in sessions_df.orderBy("first_sent").collect()
        ]

    send(spark, topic, [(-5, ""), (5, ""), (10.000001, "")])
    assert get_session_sizes() == [1, 1, 1]
    send(spark, topic, [(0, "")], first_offset=3)
    assert get_session_sizes() == [3, 1]


def test_late_message_does_not_restore_deleted_document(spark, topic, tmp_path):
    geo_payload = '{"Num_Acc":1,"lat":48,"long":2}'
    for offset, (message, n_documents) in enumerate(
        [((1, geo_payload), 1), ((3, '{"Num_Acc":1}'), 0), ((2, geo_payload), 0)]
    ):
        send(spark, topic, [message], offset)
        assert (
            documents.index_documents(spark, topic, f"{tmp_path}/documents").count()
            == n_documents
        )


def test_landing_reports_each_batch_and_partitions_rows_by_year(spark, topic, tmp_path):
    loader = landing.RawZoneLoader(spark, topic, f"{tmp_path}/raw")
    assert loader.land() == [] and loader.landed().isEmpty()
    send(spark, topic, ['{"an":2019.0}', "cut {", '{"an":"2020"}', "{}"])
    [report] = loader.land()
    assert report[:3] == (0, 3, 1) and report.seconds > 0 and loader.land() == []
    assert_same_rows(
        loader.unreadable().select("payload", "reason"), [("cut {", "malformed")]
    )
    landed_df = read_raw_zone(spark, f"{tmp_path}/raw").select("an", "folder_year")
    assert_same_rows(landed_df, [("2019", 2019), ("2020", 2020), ("0", 0)])


def test_reload_replaces_old_rows_and_landing_resumes(spark, topic, tmp_path):
    raw_path = f"{tmp_path}/raw"
    loader = landing.RawZoneLoader(spark, topic, raw_path)

    def run_and_get_years(action):
        action()
        stats_df = monitors.update_imputation_statistics(
            spark, raw_path, f"{tmp_path}/statistics"
        )
        years = sorted(
            row["folder_year"] for row in read_raw_zone(spark, raw_path).collect()
        )
        assert sum(row["n_rows"] for row in stats_df.collect()) == len(years)
        return years

    make_df(spark, {"an": "string"}, [("1999",)]).write.parquet(f"{raw_path}/year=1999")
    assert (
        run_and_get_years(loader.land) == [1999]
        and run_and_get_years(loader.reload) == []
    )
    send(spark, topic, ['{"an":2019}'])
    assert (
        run_and_get_years(loader.reload) == run_and_get_years(loader.reload) == [2019]
    )
    send(spark, topic, ['{"an":2020}'], first_offset=1)
    assert run_and_get_years(loader.land) == [2019, 2020]


def test_reload_removes_stale_partitions_written_in_same_run(spark, topic, tmp_path):
    send(spark, topic, ['{"an":2019}'])
    land(spark, topic, tmp_path)
    other_topic = FolderTopic(f"{tmp_path}/other")
    send(spark, other_topic, ["{}"])
    landing.RawZoneLoader(
        spark, other_topic, f"{tmp_path}/raw", defaults={"an": "2020", "hrmn": "1200"}
    ).reload()
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/raw").select("year", "hrmn", "com")
    ) == [(2020, "1200", "0000")]
    assert not (tmp_path / "raw" / "year=2019").exists()


def test_audit_log_records_each_batch_once(spark, topic, tmp_path):
    raw_path = f"{tmp_path}/raw"
    assert land_and_audit(spark, topic, raw_path).isEmpty()
    for offset, payloads in [(0, ["{}", "{}", "{}", None]), (7, ["cut {"])]:
        send(spark, topic, payloads, offset)
        land_and_audit(spark, topic, raw_path, rows_per_file=2)
    [(*counts, durations)] = collect_rows(land_and_audit(spark, topic, raw_path))
    assert (
        counts == [0, 3, 2, 7, [3, 7], [3, 0]]
        and len(durations) == 2
        and min(durations) > 0
    )
    assert len(list(Path(raw_path).glob("year=0/*/part-*"))) == 2


@pytest.mark.parametrize("landed_first", ["year = 2019", "false", "true"])
def test_interrupted_batch_completes_on_restart(
    spark, topic, tmp_path, monkeypatch, landed_first
):
    def write_then_fail(df, *args, write=landing.write_partitioned, **kwargs):
        write(df.where(landed_first), *args, **kwargs)
        raise OSError("stopped")

    send(spark, topic, ['{"an":2019}', '{"an":2020}'])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landing, "write_partitioned", write_then_fail)
        land(spark, topic, tmp_path)
    assert_same_rows(land(spark, topic, tmp_path).select("year"), [(2019,), (2020,)])
    assert collect_rows(
        land_and_audit(spark, topic, f"{tmp_path}/raw").select("batch_rows")
    ) == [([2],)]


def test_landing_appends_alongside_files_from_previous_loader(spark, topic, tmp_path):
    make_df(spark, {"an": "string"}, [("2019",)]).write.parquet(
        f"{tmp_path}/raw/year=2019"
    )
    send(spark, topic, ['{"an":2019}'])
    assert_same_rows(
        land(spark, topic, tmp_path).select("year", "msg_offset"),
        [(2019, None), (2019, 0)],
    )


def test_source_error_fails_streaming_query(spark, topic, tmp_path):
    # Simulate a corrupt source file.
    (Path(topic.path) / "part-0.parquet").write_text("no Parquet")
    with pytest.raises(StreamingQueryException):
        landing.quarantine_messages(spark, topic, f"{tmp_path}/sorted")


def test_keyed_store_reads_from_latest_snapshot_and_skips_uncommitted_batch(
    spark, tmp_path
):
    schema = {"key": "int", "value": "int"}
    store = sinks.KeyedStore(spark, str(tmp_path), schema, ["key"])
    for batch_id, keys in enumerate([(1, None), (2,), (1,), (None, 3)]):
        store.upsert(
            make_df(spark, schema, [(key, batch_id) for key in keys]), batch_id
        )
    with pytest.raises(Exception, match="stopped"):
        store.upsert(
            spark.range(2).selectExpr(
                "1 AS key", "if(id = 0, 4, raise_error('stopped')) AS value"
            ),
            4,
        )
    assert_same_rows(store.read(), [(1, 2), (2, 1), (3, 3), (None, 3)])
    assert {Path(path).parent.name for path in store.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
    assert_same_rows(store.read(before=2), [(1, 0), (2, 1), (None, 0)])


def test_partial_batch_is_not_visible_until_replay_appends_missing_rows(
    spark, tmp_path
):
    schema = {"key": "int", "value": "int"}
    store = sinks.KeyedStore(spark, str(tmp_path), schema, ["key"])
    make_df(spark, schema, [(1, 10), (None, 20)]).write.parquet(f"{tmp_path}/batch=0")
    first_attempt_files = set(tmp_path.glob("batch=0/part-*"))
    assert store.read().isEmpty()
    for _ in range(2):
        store.upsert(make_df(spark, schema, [(1, 10), (None, 20), (3, 30)]), 0)
        assert sorted(row.value for row in store.read().collect()) == [10, 20, 30]
    assert first_attempt_files < set(tmp_path.glob("batch=0/part-*"))
    assert [path.name for path in tmp_path.iterdir()] == ["batch=0"]
