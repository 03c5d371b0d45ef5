from assentry.operators import metrics
from assentry.operators.clean import clean_events
from assentry.schemas import CONSENT_ASKED, CONSENT_GIVEN, METRICS_SCHEMA, PAGEVIEW
from assentry.sources.dataset import raw_events
from tests.builders import HOUR, CONSENT_TOKEN, event, raw_table, table
from tests.compare import assert_same_rows

FRANCE_KEY = (HOUR, "a.example", "FR")


def compute_partial_metrics(events_df):
    return [
        metrics.counts_by_type(events_df),
        metrics.counts_by_type(events_df, with_consent=True),
        metrics.avg_views_per_user(events_df),
    ]


def test_hourly_metrics_for_single_group(spark):
    rows = [
        event("ann"),
        event("ann", type=CONSENT_ASKED),
        event("ann", type=CONSENT_GIVEN, token=CONSENT_TOKEN),
        event("ann", token=CONSENT_TOKEN, id="sent twice"),
        event("ann", token=CONSENT_TOKEN, id="sent twice"),
        event("bob", type=CONSENT_ASKED),
        event("bob", type="Pageview", token=CONSENT_TOKEN),
        event("eve", token="unreadable"),
        event("eve", datetime=None),
    ]
    actual_df = metrics.hourly_metrics(raw_table(spark, rows))
    assert_same_rows(actual_df, [(*FRANCE_KEY, 3, 2, 1, 1, 0, 1, 1.5)])


def test_unlisted_types_yield_zero_counts_and_null_keys_form_one_group(spark):
    rows = [
        event(type="heartbeat"),
        event(None, None, CONSENT_TOKEN),
        event(None, None),
    ]
    expected = [
        (*FRANCE_KEY, 0, 0, 0, 0, 0, 0, 0.0),
        (HOUR, "a.example", None, 2, 0, 0, 1, 0, 0, 2.0),
    ]
    assert_same_rows(metrics.hourly_metrics(raw_table(spark, rows)), expected)


def test_avg_views_counts_only_viewers_and_rounds_half_up(spark):
    rows = [event(f"u{i % 40}") for i in range(41)] + [
        event("other", type=CONSENT_ASKED)
    ]
    events_df = clean_events(raw_table(spark, rows))
    assert_same_rows(metrics.avg_views_per_user(events_df), [(*FRANCE_KEY, 1.03)])


def test_empty_input_returns_no_rows(spark):
    actual_df = metrics.hourly_metrics(raw_table(spark, []))
    assert (actual_df.schema, actual_df.collect()) == (METRICS_SCHEMA, [])


def test_counts_by_type_uses_requested_types_and_order(spark):
    rows = [
        event(token=CONSENT_TOKEN),
        event(type=CONSENT_GIVEN),
        event(type=CONSENT_ASKED, country="DE"),
    ]
    events_df = clean_events(raw_table(spark, rows))
    counts_df = metrics.counts_by_type(
        events_df, [CONSENT_GIVEN, PAGEVIEW], with_consent=True
    )
    assert counts_df.columns[3:] == [
        "consents_given_with_consent",
        "pageviews_with_consent",
    ]
    assert_same_rows(counts_df, [(*FRANCE_KEY, 0, 1)])


def test_outer_join_does_not_match_null_countries(spark):
    events_df = clean_events(
        raw_table(spark, [event(country=None, token=CONSENT_TOKEN)])
    )
    key = (HOUR, "a.example", None)
    expected = [
        (1, 0, 0, 0, 0, 0, 0.0),
        (0, 0, 0, 1, 0, 0, 0.0),
        (0, 0, 0, 0, 0, 0, 1.0),
    ]
    assert_same_rows(
        metrics.outer_join_tables(compute_partial_metrics(events_df)),
        [key + row for row in expected],
    )


def test_single_pass_matches_joined_tables_for_non_null_countries(spark, sample_dir):
    raw_df = raw_events(spark, sample_dir)
    joined_df = metrics.outer_join_tables(compute_partial_metrics(clean_events(raw_df)))
    assert_same_rows(metrics.hourly_metrics(raw_df).dropna(), joined_df.dropna())


def test_fill_numeric_nulls_ignores_string_columns(spark):
    df = table(spark, [(None, None, None)], "name string, count bigint, mean double")
    assert_same_rows(metrics.fill_numeric_nulls(df), [(None, 0, 0.0)])
