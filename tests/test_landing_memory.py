"""Ingestion streams rows to the raw zone, so task memory does not grow with year partition size."""

from collections import Counter

from roadlake.jobs.ingest import ingest
from roadlake.sources.topics import FolderTopic
from tests.helpers import make_accidents_df, data_files


def peak_memory_of_latest_write(spark):
    """Return the peak execution memory (sorting and hashing), in bytes, of the last stage that wrote rows."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("latest", "marks the latest stage")
    spark.range(1).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context.listenerBus().waitUntilEmpty()
    latest_stage_id = max(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup("latest"))).stageIds
    )
    stages = (
        context.statusStore().lastStageAttempt(i)
        for i in range(latest_stage_id, -1, -1)
        if tracker.getStageInfo(i)
    )
    return next(
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    )


def test_ingest_does_not_buffer_rows_for_sorting(spark, tmp_path):
    accidents_df = make_accidents_df(
        spark, [dict(an=2005 + i % 16) for i in range(160)]
    )
    assert ingest(
        spark, accidents_df, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/raw"
    ) == (160, 160, 160)
    assert peak_memory_of_latest_write(spark) == 0


def test_ingest_writes_all_years_when_concurrent_writer_limit_is_exceeded(
    spark, tmp_path
):
    accidents_df = make_accidents_df(
        spark, [dict(an=i % 100) for i in range(200)]
    ).coalesce(1)
    assert ingest(
        spark, accidents_df, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/raw"
    ) == (200, 200, 200)
    files_per_partition = Counter(
        name.partition("/")[0]
        for name in data_files(tmp_path / "raw")
        if name.startswith("year=")
    )
    assert files_per_partition == {f"year={year}": 1 for year in range(100)}
