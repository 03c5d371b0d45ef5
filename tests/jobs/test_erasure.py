from functools import partial

import pytest

from assentry.jobs.erasure import erase_users
from assentry.jobs.reloads import store_raw_events
from assentry.sources.partitioned import PartitionedTable
from tests.builders import list_data_files, event, raw_table, table
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at

ERASED_EVENTS = [
    event("forget-me", datehour="mixed"),
    event("forget-me", datehour="mixed", domain=None),
    event("forget-me", datehour="only"),
]
RETAINED_EVENTS = [
    event("FORGET-ME", datehour="mixed"),
    event(None, datehour="mixed"),
    event(user=None, datehour="mixed"),
    event("other", datehour="quiet"),
]
ERASURE_REQUESTS = [(1, "forget-me"), (2, "forget-me"), (3, None), (4, " other")]
EXPECTED_RECEIPTS = [(1, 3), (2, 3), (3, 0), (4, 0)]


@pytest.fixture
def erase(spark, tmp_path):
    store_raw_events(
        raw_table(spark, ERASED_EVENTS + RETAINED_EVENTS), f"{tmp_path}/raw"
    )
    requests_df = table(spark, ERASURE_REQUESTS, "request_id bigint, user_id string")
    return partial(erase_users, requests_df, f"{tmp_path}/raw", f"{tmp_path}/receipts")


def read_receipts(spark, tmp_path):
    return spark.read.parquet(f"{tmp_path}/receipts").select(
        "request_id", "matching_rows"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["joined", "broadcast"])
def test_purges_user_from_all_files_and_skips_unaffected_partitions(
    spark, tmp_path, erase, broadcast_bytes
):
    unaffected_files = list_data_files(tmp_path / "raw", "quiet")
    assert_same_rows(erase(broadcast_bytes=broadcast_bytes), RETAINED_EVENTS)
    assert_same_rows(read_receipts(spark, tmp_path), EXPECTED_RECEIPTS)
    assert list_data_files(tmp_path / "raw", "quiet") == unaffected_files
    all_files = [file for file in tmp_path.rglob("*") if file.is_file()]
    assert not [file for file in all_files if b"forget-me" in file.read_bytes()]


@pytest.mark.parametrize("step, call", [("rewrite", 1), ("_replace", 2)])
def test_rerun_after_crash_preserves_receipt_counts(spark, tmp_path, erase, step, call):
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, step, call):
        erase()
    for _ in range(2):
        assert_same_rows(erase(), RETAINED_EVENTS)
    assert_same_rows(read_receipts(spark, tmp_path), EXPECTED_RECEIPTS)
