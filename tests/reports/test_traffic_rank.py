import pytest

from assentry.plans import visitors
from tests.compare import run_reference_sql
from tests.solutions import solve_page_rank


def test_transition_counts_and_page_rank_scores_match_reference(spark, data_dir):
    actual = visitors.domain_traffic_rank(spark, data_dir).collect()
    reference_rows = run_reference_sql("domain_moves", data_dir)
    domains = sorted({domain for _, domain, _ in reference_rows})
    transitions = {
        (source, domain): count
        for source, domain, count in reference_rows
        if source is not None
    }
    assert sorted(row.domain for row in actual) == domains
    expected_scores = solve_page_rank(domains, transitions) if domains else {}
    for domain, moves_in, moves_out, score in actual:
        assert moves_in == sum(
            count for (_, target), count in transitions.items() if target == domain
        )
        assert moves_out == sum(
            count for (source, _), count in transitions.items() if source == domain
        )
        assert score == pytest.approx(expected_scores[domain], abs=1e-9)
