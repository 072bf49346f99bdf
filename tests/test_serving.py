"""Tests for SQL table registration and search exports from the processed zone."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, struct

from roadlake.jobs import serve
from roadlake.jobs.preprocess import build_processed_zone
from roadlake.operators.documents import DOCUMENT_TYPES, document_changes
from roadlake.plans.serving import MONTHLY_NIGHT_SHARE
from roadlake.schema import NARROW_COLUMNS, RAW_TYPES
from roadlake.sources import bulk
from roadlake.sources.catalog import query_table
from roadlake.sources.search_service import split_entries
from tests.helpers import (
    make_accidents_df,
    assert_same_rows,
    data_files,
    make_df,
    collect_rows,
)

RAW_ROWS = [
    *[
        dict(
            num_acc=str(i),
            an="2015",
            dep="01",
            lat="45",
            lon="-1,5",
            hrmn="2300",
            lum="1",
        )
        for i in range(5)
    ],
    dict(
        num_acc="nan",
        an="2015",
        dep="1",
        lat="0",
        lon="0",
        adr='line\n{"index":{"_index"',
    ),
    dict(num_acc="far", dep="2A", lat="442", lon="1"),
]


def build(spark, base_dir, rows):
    make_df(spark, RAW_TYPES, rows).write.mode("overwrite").parquet(
        f"{base_dir}/raw/year=2015"
    )
    assert build_processed_zone(
        spark, f"{base_dir}/raw", f"{base_dir}/it's processed"
    ) == (len(rows), len(rows))
    return f"{base_dir}/it's processed"


@pytest.fixture
def processed(spark, tmp_path):
    return build(spark, tmp_path, RAW_ROWS)


def test_publish_tables_is_idempotent(spark, processed):
    files_before = data_files(processed)
    for _ in range(2):
        names = serve.publish_tables(spark, processed, "twice")
        counts_df = spark.table(names.narrow_view).groupBy("an", "dep").count()
        assert_same_rows(counts_df, [(2015, "01", 5), (2015, "1", 1), (None, "2A", 1)])
    assert data_files(processed) == files_before and spark.table(
        names.narrow_view
    ).columns == list(NARROW_COLUMNS)


def test_rebuilt_zone_has_no_stale_partitions(spark, processed, tmp_path):
    assert (
        spark.table(serve.publish_tables(spark, processed, "rebuilt").table).count()
        == 7
    )
    names = serve.publish_tables(
        spark, build(spark, tmp_path, [dict(an="2020", dep="75")]), "rebuilt"
    )
    for name in names:
        assert collect_rows(spark.table(name).select("an", "dep")) == [(2020, "75")]
    assert collect_rows(spark.read.parquet(processed).select("an", "dep")) == [
        (2020, 75)
    ]
    assert [path.name for path in Path(processed).glob("an=*")] == ["an=2020"]


def test_publish_tables_rejects_name_registered_to_another_location(
    spark, processed, tmp_path
):
    serve.publish_tables(spark, processed, "taken")
    with pytest.raises(ValueError, match="already names"):
        serve.publish_tables(spark, f"{tmp_path}/raw", "taken")


def test_sql_query_prunes_partitions(spark, processed, tmp_path):
    table = serve.publish_tables(spark, processed, "pruned").table
    for path in tmp_path.rglob("dep=1/part-*"):
        # Deliberately corrupt the file so that any query reading it fails.
        path.write_text("no Parquet")
    assert collect_rows(query_table(spark, MONTHLY_NIGHT_SHARE, table)) == [
        (2015, "01", None, 5, 5, 1.0, 0)
    ]


def test_export_respects_batch_size_and_is_idempotent(spark, processed, tmp_path):
    export_dir = tmp_path / "export"
    for _ in range(2):
        assert serve.export_documents(
            spark, processed, str(export_dir), batch_size=2
        ) == (7, 1, 6)
    paths = export_dir.glob("batches/part-*")
    batches = [
        [json.loads(line) for line in path.read_text().splitlines()] for path in paths
    ]
    assert max(map(len, batches)) == 4
    entries = [entry for batch in batches for entry in zip(batch[::2], batch[1::2])]
    assert sorted(action["index"].get("_id", "") for action, _ in entries) == [
        "",
        *"01234",
    ]
    for action, document in entries:
        assert action["index"]["_index"] == "accidents" and list(document) == list(
            DOCUMENT_TYPES
        )
        assert (
            document["location"] == {"lat": document["lat"], "lon": document["lon"]}
            and document["an"] == 2015
        )
    assert (
        bulk.read_entries(
            spark, serve.batches_folder(export_dir), {"adr": "string"}
        ).count()
        == 6
    )


def test_export_from_many_partitions_writes_one_batch_per_file(spark, tmp_path):
    entry = bulk.index_entry("accidents", col("id").cast("string"), struct("id"))
    bulk.write_batches(
        spark.range(0, 210, numPartitions=70), entry, f"{tmp_path}/bulk", batch_size=2
    )
    batch_sizes = [
        len(split_entries(path.read_text())) for path in tmp_path.rglob("part-*")
    ]
    assert sorted(batch_sizes) == [1] * 70 + [2] * 70
    entries_df = bulk.read_entries(spark, f"{tmp_path}/bulk", {"id": "int"}).select(
        "doc_id", "document.id"
    )
    assert_same_rows(entries_df, [(str(i), i) for i in range(210)])


def test_audit_counts_rows_per_file_before_and_after_filtering(
    spark, processed, tmp_path
):
    files_before = data_files(processed)
    audit_df = serve.audit_processed_files(spark, processed, f"{tmp_path}/audit")
    assert_same_rows(
        audit_df,
        [
            (2015, "01", 1, 5, 5, 0, 0),
            (2015, "1", 1, 1, 1, 0, 0),
            (None, "2A", 1, 1, 0, 0, 1),
        ],
    )
    assert (
        data_files(processed) == files_before
        and spark.read.parquet(f"{tmp_path}/audit").count() == 3
    )
    no_location_zone = build(spark, tmp_path, [dict(an="0", dep="75", lat="1")])
    assert collect_rows(
        serve.audit_processed_files(spark, no_location_zone, f"{tmp_path}/audit")
    ) == [(0, "75", 1, 1, 0, 1, 0)]


def test_index_mapping_is_written_once(spark, processed, tmp_path):
    path = tmp_path / "export" / "mapping.json"
    serve.export_documents(spark, processed, str(path.parent))
    written_at = path.stat().st_mtime_ns
    fields = json.loads(path.read_text())["mappings"]["properties"]
    field_types = [
        fields[name]["type"] for name in ("dep", "adr", "hour", "lat", "location")
    ]
    assert (
        field_types == ["keyword", "text", "integer", "float", "geo_point"]
        and fields["lum_ohe"]["index"] is False
    )
    serve.export_documents(spark, processed, str(path.parent))
    assert path.stat().st_mtime_ns == written_at


def test_export_changes_writes_index_update_and_delete_entries(spark, tmp_path):
    coords = {"lat": 1.0, "lon": 2.0}
    old_df = make_accidents_df(spark, [coords, coords, {}, coords])
    new_df = make_accidents_df(
        spark, [{}, coords | {"adr": "rue"}, coords, coords | {"lum": "5"}]
    )
    serve.export_changes(document_changes(old_df, new_df), str(tmp_path))
    schema = {"num_acc": "string", "doc": "struct<adr: string>"}
    entries_df = bulk.read_entries(spark, serve.batches_folder(tmp_path), schema)
    expected = [("delete", "000000", None, None), ("update", "000001", None, "rue")]
    expected.append(("index", "000002", "000002", None))
    assert_same_rows(
        entries_df.select("verb", "doc_id", "document.num_acc", "document.doc.adr"),
        expected,
    )
    [counts_path] = tmp_path.rglob("_counts.json")
    assert json.loads(counts_path.read_text()) == {
        "create": 1,
        "update": 1,
        "delete": 1,
    }
