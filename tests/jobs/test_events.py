"""Tests for the main job. All input lines and archives, including corrupt ones, are synthetic."""

import uuid
import zipfile
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assentry.jobs.events import load_raw_table, run_events
from assentry.schemas import METRICS_SCHEMA, SchemaMismatch
from assentry.sources.landing import read_lines
from tests.builders import (
    CONSENT_TOKEN,
    list_data_files,
    write_landed_files,
    make_json_line,
    make_zip,
)
from tests.compare import assert_same_rows

TEN, ELEVEN = "2024-03-01-10", "2024-03-01-11"
FILES = {
    f"datehour={TEN}/a.json": [
        make_json_line(id="1", token=CONSENT_TOKEN),
        "{cut off",
        make_json_line(id="2"),
    ],
    f"datehour={TEN}/b.json": [
        make_json_line(id="2"),
        make_json_line(id="3", user_id="other"),
    ],
    f"datehour={ELEVEN}/a.json": [make_json_line(id="1")],
}
EXPECTED_METRICS = [
    (TEN, "a.example", "FR", 3, 0, 0, 1, 0, 0, 1.5),
    (ELEVEN, "a.example", "FR", 1, 0, 0, 0, 0, 0, 1.0),
]


@pytest.fixture
def name() -> str:
    return f"raw_{uuid.uuid4().hex}"


def test_cluster_mode_overwrites_all_previous_output(spark, tmp_path):
    output = tmp_path / "metrics"
    run_events(
        spark,
        write_landed_files(
            tmp_path / "old", {"datehour=2020/a.json": [make_json_line()]}
        ),
        str(output),
    )
    for _ in range(2):
        metrics_df = run_events(
            spark,
            f"file://{write_landed_files(tmp_path / 'new', FILES)}",
            f"file://{output}",
        )
        assert metrics_df.schema.simpleString() == METRICS_SCHEMA.simpleString()
        assert_same_rows(metrics_df, EXPECTED_METRICS)
    entries = {entry.name for entry in output.glob("[!.]*")}
    assert entries == {"_SUCCESS", f"datehour={TEN}", f"datehour={ELEVEN}"}


def test_job_runs_on_hadoop_only_filesystem(spark, tmp_path):
    write_landed_files(tmp_path / "in", FILES)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.lake.link./web", tmp_path.as_uri())
    metrics_df = run_events(spark, "viewfs://lake/web/in", "viewfs://lake/web/metrics")
    assert_same_rows(metrics_df, EXPECTED_METRICS)


def test_local_mode_loads_all_archives_and_reports_corrupt_ones(
    spark, tmp_path, name, caplog
):
    for i, (path, lines) in enumerate(FILES.items()):
        (tmp_path / f"{i}.zip").write_bytes(make_zip({path: "\n".join(lines)}))
    (tmp_path / "broken.zip").write_bytes(b"PK")
    output = str(tmp_path / "metrics")
    unreadable_path = str(tmp_path / "skipped")
    for _ in range(2):
        metrics_df = run_events(
            spark, str(tmp_path), output, "local", name, unreadable=unreadable_path
        )
        assert_same_rows(metrics_df, EXPECTED_METRICS)
        assert spark.table(name).count() == 6
    assert "broken.zip" in caplog.text
    assert (
        spark.read.parquet(unreadable_path).first().archive_name.endswith("/broken.zip")
    )


def test_all_unreadable_archives_are_recorded_by_default(spark, tmp_path, name):
    input_dir = write_landed_files(
        tmp_path / "in", {f"{i}.zip": ["no archive"] for i in range(101)}
    )
    assert run_events(spark, input_dir, f"{tmp_path}/metrics", "local", name).isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/metrics/_unreadable/archives")
        .distinct()
        .count()
        == 101
    )


def test_load_overwrites_only_partitions_in_its_input(spark, tmp_path, name):
    location = tmp_path / "table"
    initial_files = {**FILES, "datehour=kept/a.json": [make_json_line(id="kept")]}
    load_raw_table(
        read_lines(spark, write_landed_files(tmp_path / "first", initial_files)),
        name,
        str(location),
    )
    unaffected_files = list_data_files(location, "kept")
    reload_files = {
        f"datehour={TEN}/c.json": [make_json_line(id="new")],
        f"datehour={ELEVEN}/a.json": [""],
    }
    loaded_df = load_raw_table(
        read_lines(spark, write_landed_files(tmp_path / "again", reload_files)), name
    )
    assert_same_rows(
        loaded_df.select("id", "datehour"), [("new", TEN), ("kept", "kept")]
    )
    assert list_data_files(location, "kept") == unaffected_files


def test_hour_filter_prunes_other_partitions(spark, tmp_path, name):
    load_raw_table(
        read_lines(spark, write_landed_files(tmp_path / "in", FILES)),
        name,
        str(tmp_path / "table"),
    )
    for file in list_data_files(tmp_path / "table", TEN):
        file.write_bytes(b"unreadable")
    assert_same_rows(
        spark.sql(f"SELECT id FROM {name} WHERE datehour = '{ELEVEN}'"), [("1",)]
    )


def test_recreated_table_recovers_existing_partitions(spark, tmp_path, name):
    load_raw_table(
        read_lines(spark, write_landed_files(tmp_path / "first", FILES)), name
    )
    spark.sql(f"DROP TABLE {name}")
    new_input_dir = write_landed_files(
        tmp_path / "later", {"datehour=later/a.json": [make_json_line()]}
    )
    assert (
        load_raw_table(read_lines(spark, new_input_dir), f"default.{name}").count() == 7
    )


def test_load_creates_missing_database(spark, tmp_path, name):
    load_raw_table(
        read_lines(spark, write_landed_files(tmp_path, FILES)), f"{name}.events"
    )
    assert spark.table(f"{name}.events").count() == 6


def test_load_rejects_table_with_mismatched_schema(spark, tmp_path, name):
    spark.sql(f"CREATE TABLE {name} (id int) USING parquet")
    with pytest.raises(SchemaMismatch):
        load_raw_table(read_lines(spark, write_landed_files(tmp_path, FILES)), name)
