"""Tests for opening the raw table and evolving its schema.

All input lines, including the edge cases, are synthetic.
"""

import uuid

import pytest

from assentry.jobs.events import load_raw_table
from assentry.operators.metrics import hourly_metrics
from assentry.schemas import SchemaMismatch
from assentry.sources.catalog import (
    add_fields,
    select_declared_fields,
    open_raw_table,
    store_raw_table,
)
from assentry.sources.landing import parse_raw_events, read_lines
from tests.builders import (
    list_data_files,
    event,
    write_landed_files,
    make_json_line,
    raw_table,
)
from tests.compare import assert_same_rows

EXTRA_FIELD_TYPES = {
    "tag": "string",
    "page": "struct<depth:bigint,framed:boolean>",
    "user.tags": "array<string>",
}
SCHEMA_EVOLUTION_CASES = {
    '"tag":3.10,"page":{"depth":7,"framed":true},"user":{"tags":["a",null,1.50,{"b": 2},"a"]}': (
        "3.10",
        (7, True),
        ["a", None, "1.50", '{"b":2}', "a"],
    ),
    '"tag":"x","page":{"depth":"7","framed":true},"user":{"tags":"[]"}': (
        "x",
        (None, True),
        None,
    ),
    '"page":{"depth":7.0,"framed":"true"},"user":{"tags":[]}': (None, (None, None), []),
    '"page":{"depth":9223372036854775808,"framed":1}': (None, (None, None), None),
    '"page":{"depth":-1,"framed":true,"framed":""}': (None, (-1, None), None),
    '"tag":[true],"page":[{"depth":1}]': ("[true]", None, None),
}


@pytest.fixture
def name() -> str:
    return f"raw_{uuid.uuid4().hex}"


@pytest.mark.parametrize("forgotten", [True, False])
def test_open_discovers_new_partitions_without_modifying_files(
    spark, tmp_path, name, forgotten
):
    rows = [event(user=None, datehour="007"), event(None, None, None, datehour="")]
    store_raw_table(raw_table(spark, rows), name, str(tmp_path))
    if forgotten:
        spark.sql(f"DROP TABLE {name}")
    rows.append(event(datehour="a:b"))
    raw_table(spark, rows[2:]).write.mode("append").partitionBy("datehour").parquet(
        str(tmp_path)
    )
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        assert_same_rows(open_raw_table(spark, name, str(tmp_path)), rows)
    assert list_data_files(tmp_path) == files_before


def test_open_raises_for_missing_table(spark, name):
    with pytest.raises(FileNotFoundError):
        open_raw_table(spark, name)


def test_added_fields_are_not_backfilled_and_survive_table_drop(spark, tmp_path, name):
    lines = [
        f'{{"id":"{i}",{json_fields}}}'
        for i, json_fields in enumerate(SCHEMA_EVOLUTION_CASES)
    ]
    files = {
        "datehour=1/a.json": [make_json_line(id="old", tag="x")],
        "datehour=2/a.json": lines,
    }
    root = write_landed_files(tmp_path / "in", files)
    load_raw_table(read_lines(spark, root, ["1"]), name, f"{tmp_path}/raw table")
    files_before = list_data_files(tmp_path / "raw table")
    for _ in range(2):
        add_fields(spark, name, EXTRA_FIELD_TYPES)
        load_raw_table(read_lines(spark, root, ["2"]), name)
    spark.sql(f"DROP TABLE {name}")

    raw_df = open_raw_table(spark, name, f"{tmp_path}/raw table")
    expected = [
        (str(i), *values) for i, values in enumerate(SCHEMA_EVOLUTION_CASES.values())
    ]
    assert_same_rows(
        raw_df.select("id", *EXTRA_FIELD_TYPES), [("old", None, None, None), *expected]
    )
    assert list_data_files(tmp_path / "raw table", "1") == files_before
    expected_metrics_df = hourly_metrics(parse_raw_events(read_lines(spark, root)))
    assert_same_rows(
        hourly_metrics(select_declared_fields(raw_df)), expected_metrics_df
    )
    with pytest.raises(SchemaMismatch):
        add_fields(spark, name, {"user.id": "bigint"})
