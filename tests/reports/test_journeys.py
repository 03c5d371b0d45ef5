from assentry.reports import journeys
from tests.builders import (
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    asked,
    at,
    make_consent_given,
)
from tests.reports.worked import SITE, make_timestamp


def test_session_ends_when_inactivity_exceeds_1800_seconds(gives):
    events = [
        at(make_timestamp(0), id="b", token=CONSENT_TOKEN),
        at(make_timestamp(0), id="a"),
        make_consent_given(make_timestamp(1800), CONSENT_TOKEN),
    ]
    expected = [
        (make_timestamp(0), make_timestamp(1800), 3, 0, 1),
        (make_timestamp(3601), make_timestamp(3601), 1, 0, 0),
    ]
    columns = "session_start session_end events consent_at_start consent_at_end"
    gives(
        journeys.user_sessions, [*events, at(make_timestamp(3601))], expected, columns
    )


def test_visit_outcome_uses_final_state_and_single_view_is_bounce(gives):
    events = [
        make_consent_given(make_timestamp(0), NO_CONSENT_TOKEN),
        make_consent_given(make_timestamp(9), CONSENT_TOKEN),
    ] + [at(make_timestamp(s), token=CONSENT_TOKEN) for s in (9, 30)]
    events += [
        make_consent_given(make_timestamp(0), CONSENT_TOKEN, user_id="b"),
        make_consent_given(make_timestamp(4), NO_CONSENT_TOKEN, user_id="b"),
    ]
    events += [
        asked(make_timestamp(0), user_id="c"),
        at(make_timestamp(0), user_id="d"),
    ]
    events += [at(make_timestamp(seconds), user_id="e") for seconds in (0, 10)]
    expected = [
        (SITE, "accepted", 1, 0.0, 2.0, 30.0),
        (SITE, "refused", 1, 1.0, 0.0, 4.0),
        (SITE, "unanswered", 1, 1.0, 0.0, 0.0),
        (SITE, "not_asked", 2, 0.5, 1.5, 5.0),
    ]
    gives(journeys.visit_outcomes, events, expected)


def test_consecutive_funnel_steps_can_share_timestamp(gives):
    def make_funnel_events(
        user_id: str, answer: str, answer_offset: int, view_offset: int
    ) -> list[dict]:
        steps = [
            asked(make_timestamp(5), user_id=user_id),
            make_consent_given(make_timestamp(answer_offset), answer, user_id=user_id),
        ]
        return [
            *steps,
            at(make_timestamp(view_offset), token=CONSENT_TOKEN, user_id=user_id),
        ]

    events = make_funnel_events("at once", CONSENT_TOKEN, 5, 5) + make_funnel_events(
        "early answer", CONSENT_TOKEN, 4, 9
    )
    events += make_funnel_events(
        "early view", CONSENT_TOKEN, 7, 6
    ) + make_funnel_events("refuses", NO_CONSENT_TOKEN, 7, 9)
    gives(journeys.consent_funnel, events, [(SITE, 4, 4, 3, 2, 1)])


def test_time_to_consent_uses_latest_prompt_within_1800_seconds(gives):
    events = [
        asked(make_timestamp(0)),
        asked(make_timestamp(100)),
        make_consent_given(make_timestamp(1901), NO_CONSENT_TOKEN),
    ]
    events += [
        make_consent_given(make_timestamp(100 + delay), CONSENT_TOKEN)
        for delay in (0, 30, 1800)
    ]
    gives(journeys.time_to_consent, events, [(SITE, 1, 3, 610.0, 30, 1800)])


def test_counts_prompt_with_same_timestamp_as_first_answer(gives):
    events = [asked(make_timestamp(seconds)) for seconds in (-4000, 10, 11)]
    events += [
        make_consent_given(make_timestamp(10), NO_CONSENT_TOKEN, id="a"),
        make_consent_given(make_timestamp(10), CONSENT_TOKEN, id="b"),
    ]
    events += [asked(make_timestamp(seconds), user_id="silent") for seconds in (0, 1)]
    gives(journeys.asks_before_answer, events, [(SITE, 2, 0, 1, 1)])
