"""Test jobs against CSV files on disk. The files and their malformed lines are synthetic."""

import json
import random

import pytest

from roadlake.jobs.consolidate import combine_files, consolidate_files
from roadlake.jobs.quality import explore, validate
from roadlake.schema import SOURCE_NAMES
from roadlake.sources import delimited
from roadlake.sources.tables import TABLE_TYPES
from tests.helpers import (
    make_accidents_df,
    assert_same_rows,
    make_df,
    collect_rows,
    with_settings,
)


@pytest.fixture
def downloads(tmp_path):
    file_contents = {
        "caracteristique-2005.csv": 'Num_Acc,adr,hrmn\n1,"é ""b""; c",930\n2,a,b,c\n\nNum_Acc,adr,hrmn\n,x,5\n',
        "caracteristique-2019.csv": '"dep";"long";"Num_Acc";"note"\r\n01;-2,5;3;n\r\n"2A;1;4;\r\n',
        "caracteristique-2019.csv.bak": "Num_Acc\n9\n",
    }
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    for name, text in file_contents.items():
        (downloads_dir / name).write_bytes(text.encode("latin-1"))
    return str(downloads_dir)


@pytest.fixture
def cleaned(spark, downloads, tmp_path):
    assert consolidate_files(
        spark, downloads, f"{tmp_path}/cleaned.csv", f"{tmp_path}/rejected"
    ) == (2, 3)
    return f"{tmp_path}/cleaned.csv"


def test_consolidates_mixed_layouts_into_one_latin1_file(
    spark, downloads, cleaned, tmp_path
):
    consolidate_files(spark, downloads, cleaned, f"{tmp_path}/rejected")
    typed_df = delimited.read_cleaned(spark, cleaned).select(
        "num_acc", "adr", "dep", "lon"
    )
    assert_same_rows(typed_df, [("1", 'é "b"; c', None, None), ("3", None, "01", -2.5)])
    output_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("cleaned.csv/part-*")
    )
    assert output_bytes.startswith(
        ";".join(f'"{name}"' for name in SOURCE_NAMES.values()).encode()
    )
    assert b'"\xe9 ""b""; c"' in output_bytes


def test_rejected_lines_include_source_file_and_raw_text(spark, cleaned, tmp_path):
    expected = [
        ("caracteristique-2005.csv", "malformed", "2,a,b,c"),
        ("caracteristique-2005.csv", "missing_id", ",x,5"),
        ("caracteristique-2019.csv", "malformed", '"2A;1;4;'),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected/lines"), expected)
    counts_df = spark.read.json(f"{tmp_path}/rejected/counts").select(
        "file_name", "reason", "n_rows"
    )
    assert_same_rows(counts_df, [(name, reason, 1) for name, reason, _ in expected])


def test_split_addresses_can_be_repaired_instead_of_rejected(
    spark, downloads, tmp_path
):
    cleaned_path = f"{tmp_path}/cleaned.csv"
    assert consolidate_files(
        spark, downloads, cleaned_path, f"{tmp_path}/rejected", mend_addresses=True
    ) == (3, 2)
    expected = [("1", 'é "b"; c', "930"), ("2", "a,b", "c"), ("3", None, None)]
    assert_same_rows(
        delimited.read_cleaned(spark, cleaned_path).select("num_acc", "adr", "hrmn"),
        expected,
    )


def test_combined_file_preserves_all_columns(spark, downloads, tmp_path):
    report_df = combine_files(spark, downloads, f"{tmp_path}/combined")
    non_null_counts = {
        "Num_Acc": 2,
        "adr": 2,
        "hrmn": 2,
        "dep": 1,
        "long": 1,
        "note": 1,
    }
    assert_same_rows(
        report_df,
        [
            (name, 2 if name == "Num_Acc" else 1, 3, n)
            for name, n in non_null_counts.items()
        ],
    )
    assert sorted(
        delimited.read_delimited(spark, f"{tmp_path}/combined").columns
    ) == sorted(non_null_counts)


def test_header_applies_across_part_files_and_input_splits(spark, tmp_path):
    lines = [
        ("caracteristique-1.csv", i, f"x;{i}" if i else "adr;Num_Acc")
        for i in range(5000)
    ]
    random.Random(10).shuffle(lines)
    split_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "999",
    }
    with with_settings(spark, split_conf):
        delimited.write_line_files(
            make_df(spark, TABLE_TYPES["yearly_lines"], lines), f"{tmp_path}/files"
        )
        valid_df, rejected_df = delimited.read_mixed_delimited(
            spark, f"{tmp_path}/files"
        ).clean()
        assert len(list(tmp_path.rglob("part-*"))) > 1 and rejected_df.isEmpty()
        assert_same_rows(
            valid_df.select("num_acc"), [(str(i),) for i in range(1, 5000)]
        )


def test_special_characters_round_trip_and_non_latin1_is_replaced(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        tuple("".join(rng.choices(' a;,"\\\t\n#ÿ', k=rng.randint(1, 6))) for _ in "ab")
        for _ in range(2000)
    ]
    delimited.write_delimited(
        make_df(spark, {"a": "string", "b": "string"}, [*rows, ("œ😀", None)]),
        f"{tmp_path}/t",
    )
    assert_same_rows(
        delimited.read_delimited(spark, f"{tmp_path}/t"), [*rows, ("??", None)]
    )


def test_csv_report_lists_missing_key_columns(spark, cleaned, tmp_path):
    statistics = {
        row["column_name"]: row
        for row in explore(spark, cleaned, f"{tmp_path}/report").collect()
    }
    summary = json.loads((tmp_path / "report" / "report.json").read_text())
    assert (
        summary["n_rows"],
        summary["absent_key_columns"],
        summary["accidents_per_hour"],
    ) == (2, ["grav"], {"9": 1})
    assert [row["num_acc"] for row in summary["sample_rows"]] == ["1", "3"]
    assert list(SOURCE_NAMES) == summary["columns"] and set(summary["columns"]) == set(
        statistics
    )
    assert (
        statistics["lon"].q50,
        statistics["lon"].std_value,
        statistics["atm"].n_distinct,
    ) == (-2.5, None, 0)


@pytest.mark.parametrize("column", ["dep", "lat"])
def test_report_handles_string_only_and_numeric_only_schemas(spark, tmp_path, column):
    stats_df = explore(
        spark,
        make_accidents_df(spark, [{"dep": "75", "lat": 1.0}, {}]).select(column),
        f"{tmp_path}/r",
    )
    assert collect_rows(stats_df.select("column_name", "n_rows", "n_missing")) == [
        (column, 2, 1)
    ]


def test_validation_writes_each_row_to_exactly_one_output(spark, tmp_path):
    valid_row = {"an": 2016, "mois": 2, "jour": 29, "hrmn": "5", "dep": "01"}
    accidents_df = make_accidents_df(
        spark, [valid_row, valid_row | {"an": 2015, "lat": 91.0}]
    ).drop("grav")
    invalid_df = validate(accidents_df, f"{tmp_path}/passed", f"{tmp_path}/failed")
    assert collect_rows(invalid_df.select("num_acc", "broken_rules")) == [
        ("000001", ["date", "coordinates"])
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/passed"), accidents_df.where("an = 2016")
    )
