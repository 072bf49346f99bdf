"""Tests for publishing, ingestion and the end-to-end workflow, including failure recovery."""

import json
import math

import pytest
from pyspark import TaskContext

from roadlake.jobs import ingest, workflow
from roadlake.jobs.checks import CountMismatch
from roadlake.jobs.preprocess import build_processed_zone
from roadlake.plans.ingestion import publish_messages
from roadlake.schema import FIELDS, SOURCE_NAMES
from roadlake.sources.editions import OutputKind, new_edition
from roadlake.sources.tables import read_table
from roadlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from roadlake.sources.zones import read_partitioned, read_raw_zone, replace_table
from tests.helpers import (
    START,
    make_accidents_df,
    assert_same_rows,
    data_files,
    make_df,
    make_messages_df,
    collect_rows,
)


@pytest.fixture
def accidents(spark):
    rows = [
        dict(an=2019, dep="01", lat=45.0, lon=4e-5),
        dict(an=2019, dep="01", hrmn="2460"),
        dict(lat=99.0),
    ]
    return make_accidents_df(spark, rows)


EXPECTED_RECONCILIATION = [
    (2019, 2, 2, 2, 2, 2, 1, 1, 45.0, 4e-5),
    (0, 1, 1, 1, 1, 0, 1, 1, 99.0, 4e-5),
]


def test_messages_serialize_accidents_with_source_field_names(spark, awkward_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    source_rows = collect_rows(
        read_table(spark, awkward_dir, "accidents").select(*FIELDS)
    )
    published_rows = collect_rows(publish_messages(spark, awkward_dir))
    assert {row[:16] for row in published_rows} == {
        tuple(map(nullify_non_finite, row)) for row in source_rows
    }
    assert len(published_rows) == len(source_rows)
    for *fields, n_null_keys, payload in published_rows:
        assert list(json.loads(payload).items()) == list(
            zip(SOURCE_NAMES.values(), fields)
        )
        assert n_null_keys == fields.count(None) and "\n" not in payload


def test_resumed_ingestion_publishes_only_remaining_records(spark, accidents, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    assert ingest.publish_accidents(spark, accidents.limit(2), topic) == 2
    for _ in range(2):
        assert ingest.ingest(spark, accidents, topic, f"{tmp_path}/raw") == (3, 3, 3)
    assert (
        topic.read(spark).select("topic_partition", "msg_offset").distinct().count()
        == 3
    )


def test_task_retries_do_not_duplicate_messages_or_counts(spark, accidents, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    topic = FolderTopic(f"{tmp_path}/topic")
    assert (
        ingest.publish_accidents(
            spark, accidents.mapInArrow(fail_first_attempt, accidents.schema), topic
        )
        == 3
    )
    assert topic.read(spark).count() == 3


def test_count_mismatch_fails_ingestion(spark, accidents, tmp_path):
    make_messages_df(spark, ["a stranger's message"]).write.parquet(f"{tmp_path}/topic")
    with pytest.raises(CountMismatch, match="n_published = 4"):
        ingest.ingest(
            spark, accidents, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/raw"
        )


def test_kafka_uri_parsing_and_record_conversion(spark):
    assert open_topic("kafka://a.invalid:1,b.invalid:2/accidents") == KafkaTopic(
        "a.invalid:1,b.invalid:2", "accidents"
    )
    client_options = open_topic(
        "kafka://a.invalid:1/accidents?group.id=loaders&acks=1"
    )._client(acks="all")
    assert client_options == {
        "kafka.bootstrap.servers": "a.invalid:1",
        "kafka.group.id": "loaders",
        "kafka.acks": "1",
    }
    assert open_topic("file:///topic") == FolderTopic("file:///topic")
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    assert_same_rows(
        from_kafka_records(make_df(spark, schema, [(0, 0, START, "é".encode())])),
        make_messages_df(spark, ["é"]),
    )


def inject_stage_failures(monkeypatch, stage, n_failures):
    """Patch a stage to run and then raise on its first `n_failures` calls; return the list recording each result."""
    call_results = []
    original_stage = getattr(workflow, stage)

    def run_flaky_stage(*args):
        call_results.append(original_stage(*args))
        if len(call_results) <= n_failures:
            raise OSError("connection lost")
        return call_results[-1]

    monkeypatch.setattr(workflow, stage, run_flaky_stage)
    return call_results


def test_workflow_recovers_from_one_failure_per_stage(
    spark, accidents, tmp_path, monkeypatch
):
    for stage in (
        "publish_accidents",
        "land_and_check",
        "build_processed_zone",
        "publish_tables",
        "export_documents",
    ):
        inject_stage_failures(monkeypatch, stage, 1)
    assert_same_rows(
        workflow.run_workflow(
            spark, accidents, str(tmp_path), "flaky", retry_pause_s=0
        ),
        EXPECTED_RECONCILIATION,
    )


def test_workflow_aborts_on_second_failure_and_resumes_on_restart(
    spark, accidents, tmp_path, monkeypatch
):
    published_counts = inject_stage_failures(monkeypatch, "publish_accidents", 0)
    inject_stage_failures(monkeypatch, "build_processed_zone", 2)
    with pytest.raises(OSError):
        workflow.run_workflow(
            spark, accidents, str(tmp_path), "stopped", retry_pause_s=0
        )
    assert (
        not spark.catalog.databaseExists("stopped")
        and not (tmp_path / "export").exists()
    )
    assert_same_rows(
        workflow.run_workflow(spark, accidents, str(tmp_path), "stopped"),
        EXPECTED_RECONCILIATION,
    )
    assert published_counts == [3]


def test_in_place_raw_zone_repair_preserves_original_files(spark, tmp_path):
    schema = {"num_acc": "string", "an": "string", "adr": "string"}
    raw_path = f"{tmp_path}/raw"
    make_df(
        spark, schema, [("1", "2006", "nan"), ("1.0", "2006", "rue")]
    ).write.parquet(f"{raw_path}/year=2005")
    files_before = data_files(raw_path)
    ingest.repair_raw_zone(spark, raw_path, raw_path)
    assert collect_rows(
        read_raw_zone(spark, raw_path).select("num_acc", "folder_year")
    ) == [("1.0", 2006)]
    assert files_before.items() < data_files(raw_path).items()


def test_landing_resumes_after_repair_without_reprocessing(spark, accidents, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    raw_path = f"{tmp_path}/raw"
    assert ingest.ingest(spark, accidents.where("an = 2019"), topic, raw_path) == (
        2,
        2,
        2,
    )
    ingest.repair_raw_zone(spark, raw_path, raw_path)
    assert ingest.ingest(spark, accidents, topic, raw_path) == (3, 3, 3)


def test_wrong_output_path_preserves_existing_files(spark, tmp_path):
    make_df(spark, {"an": "string"}, [("2019",)]).write.parquet(
        f"{tmp_path}/raw/year=2019"
    )
    files_before = data_files(tmp_path)
    assert build_processed_zone(spark, f"{tmp_path}/raw", str(tmp_path)) == (1, 1)
    assert files_before.items() < data_files(tmp_path).items()


def test_rerun_overwrites_own_output_in_place(spark, tmp_path):
    for n_rows in (5, 2):
        replace_table(spark.range(n_rows), str(tmp_path))
        assert (
            spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
            == n_rows
        )


def test_preexisting_files_are_preserved_and_failed_write_is_ignored(spark, tmp_path):
    spark.range(1).write.mode("append").parquet(str(tmp_path))
    files_before = data_files(tmp_path)
    with pytest.raises(OSError), new_edition(
        spark, str(tmp_path), OutputKind.TABLE
    ) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise OSError("stopped")
    assert read_partitioned(spark, str(tmp_path), {"id": "bigint"}).count() == 1
    assert replace_table(spark.range(3), str(tmp_path)).count() == 3
    assert files_before.items() < data_files(tmp_path).items()


def test_output_with_externally_added_files_is_not_deleted(spark, tmp_path):
    make_df(spark, {"an": "string"}, [("2019",)]).write.parquet(
        f"{tmp_path}/raw/year=2019"
    )
    build_processed_zone(spark, f"{tmp_path}/raw", f"{tmp_path}/processed")
    external_file = tmp_path / "processed" / "an=2019" / "dep=Unknown" / "_note.txt"
    external_file.write_text("keep me")
    build_processed_zone(spark, f"{tmp_path}/raw", f"{tmp_path}/processed")
    assert external_file.exists()


def test_output_is_not_deleted_when_used_as_input_or_output_kind_differs(
    spark, tmp_path
):
    stored_df = replace_table(spark.range(3), f"{tmp_path}/one")
    assert replace_table(stored_df.where("id > 0"), f"{tmp_path}/one").count() == 2
    other_df = replace_table(spark.range(3), f"{tmp_path}/other")
    with new_edition(spark, f"{tmp_path}/other", OutputKind.REPORT):
        assert other_df.count() == 3


def test_external_file_added_during_write_is_preserved(spark, tmp_path):
    with new_edition(spark, str(tmp_path), OutputKind.TABLE):
        (tmp_path / "note.txt").write_text("keep me")
    assert (
        replace_table(spark.range(3), str(tmp_path)).count() == 3
        and (tmp_path / "note.txt").exists()
    )
