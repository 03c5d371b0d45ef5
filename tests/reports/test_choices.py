from assentry.reports import choices
from tests.builders import NO_CONSENT_TOKEN, at, make_consent_given, token
from tests.reports.worked import DAY, SITE, make_timestamp


def test_purpose_both_enabled_and_refused_counts_once_as_enabled(gives):
    answers = [
        token(["p", "p"], refused_purposes=["p", "q"]),
        token(refused_purposes=["p"]),
    ]
    expected = [(DAY, SITE, "p", 1, 1, 0.5), (DAY, SITE, "q", 0, 1, 0.0)]
    gives(
        choices.purpose_opt_in,
        [make_consent_given(make_timestamp(), answer) for answer in answers],
        expected,
    )


def test_vendor_opt_in_uses_latest_answer_per_domain(gives):
    opt_in_token = token(vendors=["v"])
    opt_out_token = token(refused_vendors=["v"])
    events = [
        make_consent_given(make_timestamp(), opt_out_token, id="b"),
        make_consent_given(make_timestamp(), opt_in_token, id="a"),
    ]
    events.append(
        make_consent_given(make_timestamp(-9), opt_in_token, domain="b.example")
    )
    gives(choices.vendor_opt_in, events, [("v", "FR", 1, 1, 2, 0.5)])


def test_consenting_visitor_is_unasked_when_answer_omits_vendor(gives):
    events = [
        make_consent_given(make_timestamp(), token(["p"], ["old"]), user_id="early"),
        make_consent_given(
            make_timestamp(days=1),
            token(["p"], ["old"], refused_vendors=["new"]),
            user_id="later",
        ),
        make_consent_given(
            make_timestamp(days=2), token(["p"], ["old", "new"]), user_id="last"
        ),
        make_consent_given(make_timestamp(), NO_CONSENT_TOKEN, user_id="refuses"),
    ]
    gives(
        choices.unasked_vendors,
        events,
        [(SITE, "new", "2024-03-02", "2024-03-03", 2, 1)],
    )


def test_reach_pairs_vendor_and_purpose_from_same_pageview(gives):
    events = [at(make_timestamp(), token=token(["p"], ["v"])) for _ in range(2)]
    events.append(at(make_timestamp(), token=token(["q"], ["w"])))
    events.append(
        at(
            make_timestamp(),
            token=token(["p"], ["v"]),
            user_id=None,
            domain="b.example",
        )
    )
    gives(
        choices.vendor_purpose_reach, events, [("v", "p", 3, 1, 2), ("w", "q", 1, 1, 1)]
    )


def test_vendor_pairs_require_one_percent_support_among_answers_enabling_vendors(gives):
    vendor_lists = [["a", "b"]] * 2 + [["a", "c"]] + [["c"]] * 197 + [[]] * 50
    events = [
        make_consent_given(make_timestamp(), token(vendors=vendors))
        for vendors in vendor_lists
    ]
    gives(choices.vendor_pairs, events, [("a", "b", 2, 3, 2, 2 * 200 / 6)])


def test_frequent_purpose_sets_require_five_percent_support(gives):
    purpose_lists = [["a", "b"]] * 2 + [["a", "c"]] + [["a"]] * 37
    expected = [("a", 1, 40, 37, 1.0), ("b", 1, 2, 0, 0.05), ("a,b", 2, 2, 2, 0.05)]
    gives(
        choices.frequent_purpose_sets,
        [
            make_consent_given(make_timestamp(), token(purposes))
            for purposes in purpose_lists
        ],
        expected,
    )


def test_choice_changes_compare_consecutive_answers(gives):
    events = [
        make_consent_given(make_timestamp(), token(["q"], ["v"]), id="b"),
        make_consent_given(make_timestamp(), token(["p", "q"]), id="a"),
    ]
    expected = [("b", "purpose", "p", "withdrawn"), ("b", "vendor", "v", "granted")]
    gives(choices.choice_changes, events, expected, "event_id kind element change")
