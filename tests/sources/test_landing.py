"""Tests for reading landed files and archives. All inputs, including corrupt ones, are synthetic."""

import zipfile

import pytest

from assentry.sources.archives import read_archives, unpack
from assentry.sources.landing import parse_raw_events, read_lines, read_numbered_lines
from assentry.sources.replay import split_into_chunks, restore_files, unchunked_path
from assentry.workspace import session_settings
from tests.builders import HOUR, write_landed_files, table, make_zip
from tests.compare import assert_same_rows

FILE = f"datehour={HOUR}/a.json"
LINE_SCHEMA = "path string, line_no bigint, line string"
NULL_ROW = (None, None, None, None, None)

PARSE_CASES = {
    '{"type":"t","id":"1","other":[1]}': ("1", None, "t", None, None),
    '{"ID":"1","domain":" d "}': (None, None, None, " d ", None),
    '{"id":5,"type":true,"domain":{"a": [1, 2]}}': (
        "5",
        None,
        "true",
        '{"a":[1,2]}',
        None,
    ),
    '{"id":"2","user":"text"}': ("2", None, None, None, None),
    '{"id":"3","user":{}}': ("3", None, None, None, (None, None, None)),
    '{"id":"4","user":{"token":{"a": 1}}}': (
        "4",
        None,
        None,
        None,
        (None, None, '{"a":1}'),
    ),
    '{"id":"first","id":"5","user":{"id":"u"},"user":7}': ("5", None, None, None, None),
    '{"id":"6"} trailing text': ("6", None, None, None, None),
    '{"id":"7","datehour":"its own"}': ("7", None, None, None, None),
    '{"id":1709287200.123,"type":1e400,"domain":-0}': (
        "1709287200.123",
        None,
        "1e400",
        "-0",
        None,
    ),
    '{"id":0.12345678901234567891}': ("0.12345678901234567891", *NULL_ROW[1:]),
    '{"id":"s: 1.0"}': ("s: 1.0", *NULL_ROW[1:]),
    '{"user":{"id":2.50,"token":{"s": ["s\\"", 1.0E2]}}}': (
        *NULL_ROW[:4],
        ("2.50", None, '{"s":["s\\"",1.0E2]}'),
    ),
    '{"id":1.}': NULL_ROW,
    '{"id":"cut off","user":{"id"': NULL_ROW,
    '[{"id":"a"},{"id":"b"}]': NULL_ROW,
    "504": NULL_ROW,
}


def test_parses_one_row_per_non_blank_line(spark, tmp_path):
    root = write_landed_files(tmp_path, {FILE: [*PARSE_CASES, "", " \t\r"]})
    expected = [(*fields, HOUR) for fields in PARSE_CASES.values()]
    assert_same_rows(parse_raw_events(read_lines(spark, root)), expected)


def test_reads_only_json_files_directly_under_hour_partitions(spark, tmp_path):
    included = [FILE, f"datehour={HOUR}/b.json", "datehour=007/a.json"]
    ignored = [
        f"{FILE}.tmp",
        "a.json",
        "day=1/a.json",
        f"old/{FILE}",
        "datehour=1/deep/a.json",
    ]
    root = write_landed_files(
        tmp_path / "a b", {path: [f'{{"id":"{path}"}}'] for path in included + ignored}
    )
    events_df = parse_raw_events(read_lines(spark, f"file://{root}/")).select(
        "id", "datehour"
    )
    assert_same_rows(events_df, zip(included, [HOUR, HOUR, "007"]))


def test_reads_hidden_files_and_names_with_special_characters(spark, tmp_path):
    names = [
        "a.json",
        "_b.json",
        ".c.json",
        "eu%2Fd.json",
        "e f+.json",
        "10:30.json",
        "[g].json",
    ]
    paths = [f"datehour={HOUR}/{name}" for name in names]
    root = write_landed_files(tmp_path / "in {1}", {path: [path] for path in paths})
    for hours in (None, [HOUR]):
        assert_same_rows(read_lines(spark, root, hours), zip(paths, paths))


@pytest.mark.parametrize("name", ["a.json", "_a.json"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("assentry.sources.hidden_files._RANGE_BYTES", 2000)
    large_file_lines = [f"line {line_no}" for line_no in range(1, 3001)]
    files = {
        f"datehour={HOUR}/{name}": large_file_lines,
        "datehour=1/b.json": ["", "x"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = read_numbered_lines(spark, write_landed_files(tmp_path, files))
    expected = [(path, *entry) for path in files for entry in enumerate(files[path], 1)]
    assert_same_rows(numbered_df, expected)


def test_restored_files_round_trip(spark, tmp_path):
    paths = [FILE, "datehour=a b%41:c+/_x.json", "datehour=é/.hidden"]
    texts = ["", "é\r", " {} ", "last"] * 30
    lines = [
        (path, line_no, text) for path in paths for line_no, text in enumerate(texts, 1)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        restore_files(table(spark, lines[::-1], LINE_SCHEMA), str(tmp_path))
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), lines)


def test_large_file_is_restored_in_chunks_without_name_collisions(spark, tmp_path):
    paths = [FILE, f"datehour={HOUR}/1-a.json"]
    lines = [
        (path, line_no, f"line {line_no}") for path in paths for line_no in range(1, 26)
    ]
    restore_files(
        split_into_chunks(table(spark, lines, LINE_SCHEMA), 10), str(tmp_path)
    )
    line_counts = [len(file.read_text().splitlines()) for file in tmp_path.glob("*/*")]
    assert sorted(line_counts) == [5, 5, 10, 10, 10, 10]
    restored_df = read_lines(spark, str(tmp_path)).select(unchunked_path(), "line")
    assert_same_rows(restored_df, [(path, text) for path, _, text in lines])


def test_hour_filter_prunes_other_partitions(spark, tmp_path):
    root = write_landed_files(
        tmp_path, {FILE: ['{"id":"1"}'], "datehour=other/a.json": ["{}"]}
    )
    events_df = parse_raw_events(read_lines(spark, root, hours=[HOUR, "absent"]))
    (tmp_path / "datehour=other/a.json").unlink()
    assert_same_rows(events_df.select("id"), [("1",)])


def test_unpack_extracts_lines_from_event_files_only(spark, tmp_path):
    large_file_lines = [f"{i} {'é' * 200}" for i in range(12_000)]
    members = {
        FILE: "\n".join(large_file_lines),
        "datehour=2/b.json": "x\n\ny\n",
        "README.txt": "no",
    }
    (tmp_path / "upload.zip").write_bytes(make_zip(members))
    (tmp_path / "notes.txt").write_text("no archive")
    unpacked = unpack(read_archives(spark, str(tmp_path)))
    small_file_rows = [("datehour=2/b.json", text) for text in ("x", "", "y")]
    assert_same_rows(
        unpacked.lines, [(FILE, text) for text in large_file_lines] + small_file_rows
    )
    assert unpacked.unreadable.isEmpty()


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-30],
        lambda data: data.replace(b"second", b"secoNd"),
        lambda _: b"",
    ],
    ids=["cut off", "wrong checksum in a later member", "empty"],
)
def test_corrupt_archive_is_reported_and_skipped_entirely(spark, damage):
    valid_zip = make_zip(
        {FILE: "first", "datehour=2/b.json": "second"}, zipfile.ZIP_STORED
    )
    archives = [("bad.zip", damage(valid_zip)), ("good.zip", make_zip({FILE: "kept"}))]
    unpacked = unpack(table(spark, archives, "archive_name string, content binary"))
    assert_same_rows(unpacked.lines, [(FILE, "kept")])
    assert [row.archive_name for row in unpacked.unreadable.collect()] == ["bad.zip"]
