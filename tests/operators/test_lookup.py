import pytest

from assentry.operators.lookup import UserIdLookup, lookup_join
from tests.builders import event, raw_table, table
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [("a", 1, 10), ("a", 2, 10), (None, 3, 20)]),
        ("left", [("a", 1, 10), ("a", 2, 10), (None, 3, 20), ("", 4, None)]),
        ("anti", [("", 4)]),
    ],
)
def test_null_join_key_matches_null_but_not_empty_string(spark, how, expected):
    df = table(spark, [("a", 1), ("a", 2), (None, 3), ("", 4)], "key string, value int")
    totals_df = table(
        spark, [("a", 10), (None, 20), ("unused", 30)], "key string, total int"
    )
    assert_same_rows(lookup_join(df, totals_df, ["key"], how), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["long list", "short list"]
)
def test_user_lookup_counts_and_removes_only_non_null_matches(spark, broadcast_bytes):
    user_ids = ["ann", "ann", "Ann", "", None]
    raw_df = raw_table(
        spark, [*(event(user_id=user_id) for user_id in user_ids), event(user=None)]
    )
    lookup = UserIdLookup(
        table(spark, [("ann",), ("ann",), (None,)], "user_id string"), broadcast_bytes
    )
    assert_same_rows(lookup.count_rows(raw_df), [("ann", 2)])
    assert_same_rows(
        lookup.remove_from(raw_df).select("user.id"),
        [("Ann",), ("",), (None,), (None,)],
    )
