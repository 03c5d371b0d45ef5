"""Tests for the command-line interface. All input lines are synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import assentry
from assentry.cli import main, parse_args
from assentry.sources.dataset import read_parquet
from tests.builders import HOUR, write_landed_files, make_json_line, make_zip
from tests.compare import assert_same_rows

FILE_NAMES = ("a.json", "_b.json", ".c.json", "eu%2Fd.json")
FILES = {
    f"datehour={HOUR}/{name}": [make_json_line(), "{cut off"] for name in FILE_NAMES
}


@pytest.fixture
def run(spark):
    def run_app(app: str, **kwargs) -> None:
        argv = [f"{key}={value}" for key, value in {"app": app, **kwargs}.items()]
        assert main(argv, lambda command: spark) == 0

    return run_app


def test_mode_defaults_to_cluster_and_values_may_contain_equals_signs():
    command = parse_args(["app=events", "input=s3a://bucket/kind=web", "output=out"])
    expected = {"input": "s3a://bucket/kind=web", "output": "out", "mode": "cluster"}
    assert command.arguments == expected


def test_cli_arguments_override_config_file(tmp_path):
    config = tmp_path / "job.toml"
    config.write_text(
        '[events]\ninput = "a"\noutput = "b"\n[spark]\nsql.shuffle.partitions = 4\n'
    )
    command = parse_args(["app=events", f"config={config}", "output=c", "mode=local"])
    assert command.arguments == {"input": "a", "output": "c", "mode": "local"}
    assert command.spark_settings == {"spark.sql.shuffle.partitions": "4"}


def test_loads_config_file_from_working_directory(tmp_path, monkeypatch):
    (tmp_path / "assentry.toml").write_text('[events]\ninput = "a"\noutput = "b"\n')
    monkeypatch.chdir(tmp_path)
    command = parse_args(["app=events", "mode=local"])
    assert command.arguments == {"input": "a", "output": "b", "mode": "local"}


def test_config_file_from_env_var_overrides_defaults_if_it_exists(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("CONFIG_FILE", str(tmp_path / "site.toml"))
    assert parse_args(["app=events"]).arguments["input"] == "landing"
    (tmp_path / "site.toml").write_text(
        '[events]\ninput = "a"\n[raw_table]\ntable = "web.raw"\n'
    )
    assert parse_args(["app=events", "mode=local"]).arguments["input"] == "a"
    assert parse_args(["app=load"]).arguments == {
        "input": "landing",
        "table": "web.raw",
    }


@pytest.mark.parametrize(
    "words, message",
    [
        ("app=nothing", "Unknown app 'nothing'"),
        ("mode=local", "Unknown app None"),
        ("events", "Expected key=value"),
        ("app=events mode=fast input=a output=b", "Unknown mode 'fast'"),
        ("app=metrics input=a", "'output'"),
        ("app=events input=a output=b colour=red", "'colour'"),
        ("app=report name=nothing input=a output=b", "Unknown name 'nothing'"),
        (
            "app=events input=s3a://b/web/in output=s3a://b/web/",
            "would overwrite input=",
        ),
        ("app=merge_late input=a raw=b output=b", "would overwrite raw="),
        ("app=events config=absent.toml", "Cannot read the configuration"),
    ],
)
def test_invalid_arguments_are_reported_without_starting_spark(caplog, words, message):
    assert main(words.split(), lambda command: pytest.fail("Spark was started")) == 2
    assert message in caplog.text


def test_help_lists_apps_streams_and_reports(capsys):
    assert main(["--help"], lambda command: pytest.fail("Spark was started")) == 0
    help_text = capsys.readouterr().out
    for expected in (
        "app=events input= output= [mode=]",
        "user_sessions: Visits",
        "token_health: ",
    ):
        assert expected in help_text


def test_separate_processes_run_with_defaults_and_share_raw_table(tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/a.zip").write_bytes(
        make_zip({path: "\n".join(FILES[path]) for path in FILES})
    )
    env = os.environ | {"PYTHONPATH": str(Path(assentry.__file__).parents[1])}
    for args in (["app=events"], ["app=table_metrics", "output=again"]):
        command = [sys.executable, "-m", "assentry", "mode=local", *args]
        subprocess.run(command, cwd=tmp_path, env=env, check=True)
    for output in ("metrics", "again"):
        assert pq.read_table(tmp_path / output)["pageviews"].to_pylist() == [4]


def test_apps_process_landed_files_end_to_end(spark, run, tmp_path):
    landing_dir = write_landed_files(tmp_path / "in", FILES)
    run("events", input=landing_dir, output=tmp_path / "direct")
    run(
        "load",
        input=landing_dir,
        table="loaded_by_app",
        table_location=tmp_path / "load",
    )
    run(
        "compact",
        input=landing_dir,
        output=tmp_path / "compact",
        manifest=tmp_path / "manifest",
    )
    run(
        "quarantine",
        input=landing_dir,
        output=tmp_path / "quarantine",
        rejected=tmp_path / "rejected",
    )
    stream_paths = {"output": tmp_path / "stream", "checkpoint": tmp_path / "progress"}
    run("stream", name="raw_table", input=landing_dir, **stream_paths)
    run("flush", name="raw_table", **stream_paths)
    run("changed_hours", input=landing_dir, output=tmp_path / "incremental")
    run("widen", fields="`user.languages` array<string>", table="loaded_by_app")
    run("table_metrics", output=tmp_path / "by_name", table="loaded_by_app")
    for raw_dir in ("load", "compact", "quarantine", "stream"):
        run("metrics", input=tmp_path / raw_dir, output=tmp_path / f"from_{raw_dir}")
    for output in ("direct", "incremental", "by_name", *tmp_path.glob("from_*")):
        assert_same_rows(
            read_parquet(spark, str(tmp_path / output)).select("pageviews"), [(4,)]
        )
    assert read_parquet(spark, f"{tmp_path}/manifest").first().files == 4
