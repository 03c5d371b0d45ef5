"""Tests for the duplicate, data quality and privacy reports. Malformed tokens are synthetic."""

from datetime import datetime
from functools import partial

from assentry.reports import copies, privacy, quality
from tests.builders import HOUR, CONSENT_TOKEN, at, event, raw_table, table, token
from tests.reports.worked import DAY, SITE, make_timestamp


def test_reconciliation_accounts_for_every_raw_row_by_retained_duplicate(gives):
    events = [event(id="same"), event(id="same"), event(id="same", domain=None)]
    events += [event(id="differs"), event(id="differs", type="heartbeat")]
    gives(copies.row_reconciliation, events, [(HOUR, 5, 1, 2, 1, 1, 1)])


def test_cross_hour_duplicates_include_only_ids_in_multiple_hours(gives):
    events = [event(id="a", datehour=hour) for hour in "112"] + [
        event(id="b"),
        event(id="b"),
    ]
    events.append(event(id="a", datehour="2", country=None))
    gives(copies.cross_hour_duplicates, events, [("a", 2, "1", "2", 4, 2)])


def test_duplicates_conflict_on_null_vs_value_but_not_on_accepting_tokens(gives):
    events = [
        event(id="a", token=CONSENT_TOKEN),
        event(id="a", token=token(["other"]), country=None),
    ]
    events += [event(id="b", token=CONSENT_TOKEN), event(id="b"), event(id="single")]
    conflict_counts = {"datetime": 0, "event_type": 0, "domain": 0, "user_id": 0}
    conflict_counts |= {"user_country": 1, "user_consent": 1}
    gives(
        copies.copy_disagreements,
        events,
        [(DAY, field, 2, n) for field, n in conflict_counts.items()],
    )


def test_arrival_lateness_truncates_event_time_to_hour(gives):
    timestamps = [
        make_timestamp(3600),
        make_timestamp(3599),
        make_timestamp(0),
        make_timestamp(-1),
        make_timestamp(hours=-2),
        make_timestamp(hours=-9),
        "?",
    ]
    events = [at(timestamp, datehour=HOUR) for timestamp in timestamps]
    gives(quality.arrival_lateness, events, [(SITE, 1, 1, 2, 3, 2, 9, 9)])


def test_token_health_classifies_each_status(gives):
    tokens = {
        "missing": None,
        "unreadable": CONSENT_TOKEN[:-1],
        "no_purposes": "{}",
        "ok": CONSENT_TOKEN,
    }
    tokens["contradictory"] = token(vendors=["v"], refused_vendors=["v"])
    events = [event(token=raw_token) for raw_token in tokens.values()]
    gives(quality.token_health, events, [(SITE, status, 1, 0.2) for status in tokens])


def test_misspelled_event_type_is_matched_to_known_type(gives):
    events = [
        event(type=event_type) for event_type in (" PageView", "scroll", "pageview")
    ]
    expected = [(" PageView", "pageview"), ("scroll", None)]
    gives(quality.unlisted_event_types, events, expected, "event_type resembles")


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(gives):
    events = [
        event(domain=domain)
        for domain in ("a.x", "a.x", "A.x.", "A.x.", " www.a.x", "b.x")
    ]
    spelling_stats = [("a.x", 2, 0.4), ("A.x.", 2, 0.4), (" www.a.x", 1, 0.2)]
    expected = [
        ("a.x", domain, "A.x.", count, share) for domain, count, share in spelling_stats
    ]
    gives(quality.domain_spellings, events, expected)


def test_six_hour_gap_is_reported_with_feed_wide_gap_hours(gives):
    events = [at(make_timestamp(hours=hours)) for hours in (0, 6, 13)] + [
        at(make_timestamp(hours=9), domain="b")
    ]
    gives(
        quality.silent_periods, events, [(SITE, "2024-03-01-17", "2024-03-01-22", 6, 5)]
    )


def test_reports_only_changed_metrics_from_latest_reload(spark, gives):
    reload_events = [
        event(load_no=1),
        event(load_no=1),
        event(load_no=2, token=CONSENT_TOKEN),
    ]
    report = partial(
        quality.reload_metric_changes,
        reloads=raw_table(spark, reload_events, "load_no"),
    )
    expected = [(HOUR, SITE, "FR", "pageviews_with_consent", 0, 1, 1)]
    gives(report, [event(), event(datehour="other")], expected)


def test_rows_count_as_new_from_hour_after_first_request(spark, gives):
    requests = [
        ("u", datetime(2024, 3, 1, 10, 59)),
        ("u", datetime(2025, 1, 1)),
        ("unknown", None),
    ]
    requests = table(spark, requests, "user_id string, requested_at timestamp_ntz")
    events = [
        at(make_timestamp()),
        at(make_timestamp(hours=1), type=None),
        at(make_timestamp(), user_id="other"),
    ]
    report = partial(privacy.data_held_on_requesters, requests=requests)
    gives(report, events, [("u", SITE, 2, HOUR, "2024-03-01-11", 1)])


def test_groups_below_five_distinct_users_are_pooled(gives):
    """The same four users in two countries count as four distinct users."""
    groups = [(SITE, "FR", "abcde"), (SITE, "DE", "abcd"), (SITE, "IT", "e")]
    groups += [("b", "FR", "abcd"), ("b", "DE", "abcd")]
    events = [
        event(user, country, domain=domain)
        for domain, country, users in groups
        for user in users
    ]
    expected = [(SITE, "FR", None, 5, 5), (SITE, None, "country", 5, 5)]
    expected.append((None, None, "domain", 4, 8))
    columns = "domain country pooled_over users pageviews"
    gives(privacy.pooled_daily_metrics, events, expected, columns)
