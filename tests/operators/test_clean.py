import pytest

from assentry.operators.clean import clean_events, deduplicate, flatten, with_consent
from assentry.schemas import (
    CONSENT_ASKED,
    EVENT_SCHEMA,
    CONSENT_GIVEN,
    PAGEVIEW,
    RAW_EVENT_SCHEMA,
)
from assentry.sources.dataset import raw_events
from tests.builders import HOUR, NO_CONSENT_TOKEN, CONSENT_TOKEN, event, raw_table
from tests.compare import assert_same_rows

NULL_USER = {"id": None, "country": None, "token": None}

# Each case is a (kept, dropped) pair of duplicates of the same event.
DEDUP_PRIORITY_CASES = {
    "complete before earlier": (
        {"datetime": "2025"},
        {"datetime": "2020", "type": None},
    ),
    "datetime as text": ({"datetime": "10"}, {"datetime": "9"}),
    "type before domain": ({"type": "a", "domain": "z"}, {"type": "b", "domain": "a"}),
    "capitals first": ({"domain": "Z"}, {"domain": "a"}),
    "by UTF-8 bytes": ({"domain": "ｚ"}, {"domain": "\U0001d41a"}),
    "null user id last": ({"user_id": "z"}, {"user_id": None}),
    "token decides last": ({"token": CONSENT_TOKEN}, {"token": NO_CONSENT_TOKEN}),
    "some user before none": (
        {"type": None, "user": NULL_USER},
        {"type": None, "user": None},
    ),
}


def test_deduplicate_keeps_highest_priority_row(spark):
    expected = [
        event(id=name, **fields) for name, (fields, _) in DEDUP_PRIORITY_CASES.items()
    ]
    duplicates = [
        event(id=name, **fields) for name, (_, fields) in DEDUP_PRIORITY_CASES.items()
    ]
    assert_same_rows(
        deduplicate(raw_table(spark, duplicates + expected + duplicates)), expected
    )


def test_deduplicates_within_hour_and_groups_null_ids(spark):
    expected = [
        event(id="x"),
        event(id="x", datehour="2024-03-01-11"),
        event(id=""),
        event(id=None),
    ]
    assert_same_rows(
        deduplicate(raw_table(spark, [*expected, event(id=None, type="z")])), expected
    )


def test_deduplicate_is_idempotent_and_order_independent(spark, awkward_dir):
    raw_df = raw_events(spark, awkward_dir)
    deduplicated_df = deduplicate(raw_df)
    assert deduplicated_df.schema == raw_df.schema
    assert_same_rows(
        deduplicate(raw_df.union(deduplicated_df).union(raw_df).repartition(7)),
        deduplicated_df,
    )


def test_only_duplicated_events_are_shuffled(spark):
    unique_events = [event(id=str(n)) for n in range(500)]
    duplicates = [event(id="again")] * 2
    deduplicated_df = deduplicate(
        raw_table(spark, unique_events + duplicates).coalesce(1)
    )
    ids = [row.id for row in deduplicated_df.collect()]
    assert ids == [row["id"] for row in unique_events] + ["again"]


@pytest.mark.parametrize("words", [1, 16])
def test_saturated_duplicate_key_filter_does_not_affect_result(
    spark, monkeypatch, words
):
    monkeypatch.setattr("assentry.operators.lookup._FILTER_WORDS", words)
    expected = [event(id=str(n)) for n in range(600)]
    duplicates = [event(id=str(n), type=None) for n in range(300)]
    assert_same_rows(deduplicate(raw_table(spark, duplicates + expected)), expected)


def test_flatten_drops_only_rows_with_null_top_level_column(spark):
    invalid_events = [event(**{name: None}) for name in RAW_EVENT_SCHEMA.names]
    valid_events = [
        event(id="", type="", user=NULL_USER),
        event(id="b", token=CONSENT_TOKEN),
        event(id="b", token=CONSENT_TOKEN),
    ]
    duplicate_row = ("b", PAGEVIEW, "a.example", HOUR, "u", "FR", 1)
    expected = [
        ("", "", "a.example", HOUR, None, None, 0),
        duplicate_row,
        duplicate_row,
    ]
    assert_same_rows(flatten(raw_table(spark, invalid_events + valid_events)), expected)


def test_with_consent_adds_flag_and_preserves_rows(spark):
    rows = [event(token=CONSENT_TOKEN, domain=None), event(user=None)]
    expected = [{**row, "user_consent": flag} for row, flag in zip(rows, (1, 0))]
    assert_same_rows(with_consent(raw_table(spark, rows)), expected)


def test_clean_events_matches_deduplicate_then_flatten(spark, awkward_dir):
    raw_df = raw_events(spark, awkward_dir)
    assert_same_rows(
        clean_events(raw_df).select(*EVENT_SCHEMA.names), flatten(deduplicate(raw_df))
    )


@pytest.mark.parametrize("types", [[PAGEVIEW], [CONSENT_ASKED, CONSENT_GIVEN]])
def test_filtering_types_and_skipping_consent_match_full_cleaning(
    spark, awkward_dir, types
):
    raw_df = raw_events(spark, awkward_dir)
    events_df = clean_events(raw_df)
    expected_df = events_df.filter(events_df.event_type.isin(types))
    assert_same_rows(clean_events(raw_df, types), expected_df)
    assert_same_rows(
        clean_events(raw_df, types, consent=False),
        expected_df.drop("token", "user_consent"),
    )
