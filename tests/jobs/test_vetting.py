import pytest

from assentry.jobs.reloads import store_raw_events
from assentry.jobs.vetting import validate_and_apply_reloads
from assentry.plans import tables
from assentry.sources.dataset import read_parquet
from assentry.sources.partitioned import PartitionedTable
from tests.builders import list_data_files, event, raw_table
from tests.compare import assert_same_rows, connect_duckdb
from tests.stops import SimulatedCrash, stop_at


def hour(datehour: str, event_ids: str, **overrides) -> list[dict]:
    return [
        event(id=event_id, datehour=datehour, **overrides) for event_id in event_ids
    ]


def run_reload_validation(spark, base_dir, reload_events: list[dict]):
    paths = (f"{base_dir}/{name}" for name in ("raw", "held", "decisions"))
    return validate_and_apply_reloads(
        raw_table(spark, reload_events, "load_no"), *paths
    )


def read_event_ids(spark, path) -> str:
    return "".join(sorted(row.id for row in read_parquet(spark, str(path)).collect()))


def test_accepts_up_to_20_percent_loss_and_preserves_decisions_after_crash(
    spark, tmp_path
):
    store_raw_events(
        raw_table(spark, hour("10", "abcde") + hour("11", "fghi")), f"{tmp_path}/raw"
    )
    unaffected_files = list_data_files(tmp_path / "raw", "11")
    reload_events = hour("10", "aabcd", load_no=1) + hour("11", "fgh", load_no=1)
    reload_events += hour("11", "i", load_no=1, domain=None) + hour(
        "10", "abc", load_no=2
    )
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, "record_applied"):
        run_reload_validation(spark, tmp_path, reload_events)
    expected = [(1, "10", 5, 4, 5, 1, "accepted"), (1, "11", 4, 3, 4, 1, "held")]
    for _ in range(2):
        assert_same_rows(
            run_reload_validation(spark, tmp_path, reload_events),
            [*expected, (2, "10", 3, 3, 4, 1, "held")],
        )
    assert read_event_ids(spark, tmp_path / "raw") == "aabcdfghi"
    assert read_event_ids(spark, tmp_path / "held") == "abcfghi"
    assert list_data_files(tmp_path / "raw", "11") == unaffected_files


def test_older_load_does_not_overwrite_newer_load(spark, tmp_path):
    run_reload_validation(spark, tmp_path, hour("10", "a", load_no=3))
    decisions_df = run_reload_validation(
        spark, tmp_path, hour("10", "ab", load_no=2)
    ).select("load_no", "decision")
    assert_same_rows(decisions_df, [(3, "accepted"), (2, "held")])
    assert read_event_ids(spark, tmp_path / "raw") == "a"


def test_decisions_match_set_based_reference(spark, data_dir):
    is_complete = 'list_count([id, datetime, type, domain]) = 4 AND "user" IS NOT NULL'
    ids_expr = f"coalesce(list(id) FILTER ({is_complete}), [])"
    sql = connect_duckdb(data_dir).sql
    ids_by_hour = dict(
        sql(f"SELECT datehour, {ids_expr} FROM raw_events GROUP BY 1").fetchall()
    )
    reloads = sql(
        f"SELECT load_no, datehour, count(*), {ids_expr} FROM hour_reloads GROUP BY 1, 2"
    )
    expected = []
    for load_no, datehour, row_count, reload_ids in sorted(reloads.fetchall()):
        old_ids = set(ids_by_hour.get(datehour, ()))
        new_ids = set(reload_ids)
        decision = "held" if 5 * len(old_ids - new_ids) > len(old_ids) else "accepted"
        ids_by_hour[datehour] = old_ids if decision == "held" else new_ids
        expected.append(
            (
                load_no,
                datehour,
                row_count,
                len(new_ids),
                len(old_ids),
                len(old_ids - new_ids),
                decision,
            )
        )
    assert_same_rows(tables.vet_hour_reloads(spark, data_dir), expected)
