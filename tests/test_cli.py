"""End-to-end CLI tests, from ingesting synthetic yearly files to querying the resulting table."""

import re
from pathlib import Path

import pytest

from roadlake import cli
from roadlake.plans.listing import named_queries
from tests.helpers import shared_data_dir


def test_commands_run_end_to_end(spark, tmp_path, capsys, monkeypatch):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "caracteristique-2019.csv").write_text(
        "Num_Acc;an;dep;lat;long;hrmn\n1;2019;01;45,5;4;930\n2;2019;01;;;\n"
    )

    class StubSearchService:
        """Search service stub that returns a fixed success response."""

        def request(self, method, path, body=None):
            return 200, '{"items": [{"index": {"status": 201}}]}'

    monkeypatch.setattr(cli, "HttpSearchService", lambda url: StubSearchService())

    def run_cli(command, *extra_args):
        cli.main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out

    assert "n_kept=2" in run_cli("consolidate @downloads @cleaned.csv @rejected")
    assert "n_landed=2" in run_cli("ingest @cleaned.csv @topic @raw")
    assert "n_readable=2" in run_cli("land @topic @raw --reload")
    assert "year=2019/" in run_cli("audit-raw @raw")
    assert "n_written=2" in run_cli("preprocess @raw @processed")
    assert "91.0" in run_cli(
        "register @processed from_cli --sql",
        "SELECT sum(lat) FROM from_cli.accidents_narrow",
    )
    assert "heatmap" in run_cli("dashboard @processed @panels")
    assert "n_exported=2" in run_cli("export @processed @export --batch-size 1")
    assert "n_accepted=2" in run_cli("load @export https://search.invalid")
    assert "n_valid_point" in run_cli("audit-processed @processed @audit")
    assert "batch_seconds" in run_cli("audit-landing @topic @raw")
    assert "n_written=2" in run_cli(
        "refresh @raw @processed from_cli.accidents_processed"
    )
    assert "n_messages" in run_cli("stream throughput @topic @throughput")
    load_commands = [
        "curate @cleaned.csv @curated",
        "merge @topic @curated",
        "reissue @downloads @curated 2019,2020",
    ]
    assert [run_cli(command) for command in load_commands] == ["0\n", "1\n", "2\n"]


def test_query_command_writes_output_and_rejects_unknown_names(spark, tmp_path):
    cli.main(
        [
            "query",
            "preview_accidents",
            shared_data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/preview",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 5
    with pytest.raises(SystemExit, match="none of: consolidate_yearly_files"):
        cli.main(["query", "unknown", str(tmp_path)])


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(named_queries())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: roadlake {command}" in capsys.readouterr().out
