import shutil

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from assentry.schemas import SchemaMismatch
from assentry.sources.partitioned import PartitionedTable
from assentry.workspace import session_settings
from tests.awkward import INVALID_HOURS
from tests.builders import list_data_files, table
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at

SCHEMA = "datehour string, value int"
ROWS = [("10", 1), ("10", 2), ("11", 3), ("12", 4)]


@pytest.fixture
def stored(spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA)
    )
    partitioned_table.overwrite(table(spark, ROWS, SCHEMA))
    return partitioned_table


def test_overwrite_replaces_entire_table_even_in_dynamic_mode(spark, stored):
    stored.record_applied(1)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        stored.overwrite(table(spark, [("13", 5)], SCHEMA))
    assert_same_rows(stored.read(), [("13", 5)])
    assert stored.is_complete() and stored.applied_batches() == set()


def test_failed_write_leaves_no_success_marker(spark, stored):
    failing_df = spark.range(1).selectExpr(
        "'10' AS datehour", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        stored.overwrite(failing_df)
    assert not stored.is_complete() or len(stored.read().collect()) == len(ROWS)


def test_replace_overwrites_or_clears_only_target_partitions(spark, stored):
    files_before = list_data_files(stored.path, "12")
    assert stored.replace(table(spark, [("10", 9)], SCHEMA), ["11"]) == {"10", "11"}
    assert_same_rows(stored.read(), [("10", 9), ("12", 4)])
    assert list_data_files(stored.path, "12") == files_before


def test_supports_arbitrary_strings_as_partition_values(spark, stored):
    rows = [(hour, 1) for hour in INVALID_HOURS]
    stored.overwrite(table(spark, rows, SCHEMA))
    assert stored.partitions() == sorted(INVALID_HOURS)
    assert_same_rows(stored.read([*INVALID_HOURS, "absent"]), rows)
    stored.replace(table(spark, [], SCHEMA), INVALID_HOURS)
    assert stored.read().isEmpty()


def test_rewrite_recovers_from_crash_after_old_files_are_deleted(stored, tmp_path):
    doubled_df = stored.read(["10"]).withColumn("value", 2 * col("value"))
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, "_replace"):
        stored.rewrite(doubled_df, ["10"])
    shutil.rmtree(tmp_path / "table" / "datehour=10")
    for _ in range(2):
        stored.recover()
        assert_same_rows(stored.read(), [("10", 2), ("10", 4), ("11", 3), ("12", 4)])


def test_append_batch_is_idempotent(spark, tmp_path):
    batch_log = PartitionedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    for batch_id, value in [(0, 1), (1, 2), (1, 2)]:
        batch_log.append_batch(table(spark, [("10", value)], SCHEMA), batch_id)
    assert_same_rows(batch_log.read(), [("10", 1), ("10", 2)])


def test_writes_one_file_per_small_partition_regardless_of_input_partitioning(
    spark, stored
):
    stored.overwrite(
        spark.range(5000).selectExpr("string(id % 20) datehour", "hash(id) value")
    )
    assert len(list_data_files(stored.path)) == len(stored.partitions()) == 20


def test_large_partition_is_written_by_multiple_tasks(spark, stored):
    df = spark.range(200_000).selectExpr("'large' datehour", "hash(id) value")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        stored.overwrite(df)
    assert len(list_data_files(stored.path, "large")) > 2


def test_overwrite_rejects_schema_mismatch_without_data_loss(spark, stored):
    with pytest.raises(SchemaMismatch):
        stored.overwrite(table(spark, [("10", "x")], "datehour string, value string"))
    assert_same_rows(stored.read(), ROWS)


def test_rejects_changes_to_streaming_file_sink_table(spark, stored, tmp_path):
    (tmp_path / "table" / "_spark_metadata").mkdir()
    files_before = list_data_files(stored.path)
    df = table(spark, [("10", 9)], SCHEMA)
    for write_method in (stored.replace, stored.rewrite):
        with pytest.raises(ValueError, match="written by a stream"):
            write_method(df, ["10"])
    assert list_data_files(stored.path) == files_before
