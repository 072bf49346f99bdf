"""Exports with many small files are tracked without per-file metadata lookups."""

from pathlib import Path

from roadlake.sources import files
from roadlake.sources.editions import OutputKind, new_edition


def test_output_overwrite_avoids_per_file_lookups(spark, tmp_path, monkeypatch):
    located_paths, original_locate = [], files.locate
    monkeypatch.setattr(
        files,
        "locate",
        lambda spark, path: located_paths.append(path) or original_locate(spark, path),
    )
    with new_edition(spark, str(tmp_path), OutputKind.BULK_BATCHES) as output_dir:
        for i in range(100):
            Path(output_dir, f"part-{i}.txt").write_text("{}")
    assert not any("/part-" in path for path in located_paths)
    with new_edition(spark, str(tmp_path), OutputKind.BULK_BATCHES) as output_dir:
        assert output_dir == str(tmp_path) and not files.list_entries(spark, output_dir)


def test_listing_returns_names_and_fingerprints_of_files_and_directories(
    spark, tmp_path
):
    names = {"a, b", "c %20", "line\nbreak", "an=5"}
    (tmp_path / "an=5").mkdir()
    for name in [*names - {"an=5"}, "an=5/inner"]:
        (tmp_path / name).write_text(name)
    assert files.list_entries(spark, str(tmp_path)) == names
    expected = {name: files.fingerprint(spark, f"{tmp_path}/{name}") for name in names}
    assert files.fingerprints(spark, str(tmp_path), names | {"absent"}) == expected
