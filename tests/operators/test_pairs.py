"""Compare pair counts with brute-force enumeration of all pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, expr, lit

from assentry.operators.cooccurrence import compute_pair_weights
from assentry.operators.overlap import AudienceIndex
from tests.builders import table
from tests.compare import assert_same_rows

MEMBERSHIP_SCHEMA = "user_id string, domain string, user_consent int"


@pytest.mark.parametrize("max_cells", [50, 4_000_000])
def test_pair_weights_are_independent_of_block_size(spark, max_cells):
    rng = random.Random(3)
    items = ["", "é", "Z", *(f"v{i}" for i in range(20))]
    baskets = [
        (rng.sample(items, rng.choice([0, 1, 2, 5, 23])), rng.randint(1, 10**9))
        for _ in range(120)
    ]
    expected = Counter()
    for basket, weight in baskets:
        expected.update(dict.fromkeys(combinations(sorted(basket), 2), weight))
    actual_df = compute_pair_weights(
        table(spark, baskets, "items array<string>, weight bigint"), max_cells
    )
    assert_same_rows(actual_df, [(*pair, weight) for pair, weight in expected.items()])


@pytest.fixture(scope="module")
def consents() -> dict[str, dict[str, int]]:
    """Return consent by user and domain, with a few high-degree users and more multi-domain users than the hub limit."""
    rng = random.Random(4)
    domains = [f"d{i}" for i in range(40)]
    small_domains = [f"tiny{i}" for i in range(30)]
    domains_per_user = [
        rng.sample(domains + small_domains, num_domains)
        for num_domains in (70, 45, 45, 20)
    ]
    domains_per_user += [
        rng.sample(domains, rng.choice([1, 1, 2, 3, 6])) for _ in range(200)
    ]
    domains_per_user += [[rng.choice(small_domains)] for _ in range(40)]
    return {
        f"u{i}": {domain: rng.randrange(2) for domain in user_domains}
        for i, user_domains in enumerate(domains_per_user)
    }


@pytest.fixture(
    scope="module", params=[2, 10, 256], ids=["hubs to spare", "four hubs", "no hubs"]
)
def audiences(spark, consents, request) -> AudienceIndex:
    memberships = [
        (user, *entry) for user, flags in consents.items() for entry in flags.items()
    ]
    memberships += [(None, "d0", 1), (None, "d1", 1), (None, "unvisited", 0)]
    return AudienceIndex(
        table(spark, memberships, MEMBERSHIP_SCHEMA), domains_per_tile=request.param
    )


@pytest.fixture(scope="module")
def every_overlap(consents) -> list[tuple]:
    user_counts = Counter(domain for flags in consents.values() for domain in flags)
    consent_sums_by_pair = defaultdict(list)
    for flags in consents.values():
        for a, b in combinations(sorted(flags), 2):
            consent_sums_by_pair[a, b].append(flags[a] + flags[b])
    return [
        (
            a,
            b,
            len(consent_sums),
            user_counts[a],
            user_counts[b],
            consent_sums.count(2),
            consent_sums.count(1),
        )
        for (a, b), consent_sums in consent_sums_by_pair.items()
        if len(consent_sums) > 1
    ]


def find_connected_components(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


@pytest.mark.parametrize("min_share", [0.0, 0.25])
def test_overlaps_are_independent_of_hub_selection(audiences, every_overlap, min_share):
    expected = [pair for pair in every_overlap if pair[2] >= min_share * max(pair[3:5])]
    assert_same_rows(audiences.overlaps(min_share), expected)


@pytest.mark.parametrize("min_percent", [15, 70])
def test_links_match_brute_force_components_and_degrees(
    audiences, every_overlap, min_percent
):
    expected = [
        (a, b)
        for a, b, shared_users, users_a, users_b, *_ in every_overlap
        if 100 * shared_users >= min_percent * (users_a + users_b - shared_users)
    ]
    edges = audiences.links(min_percent).collect()
    assert find_connected_components(
        [edge[:2] for edge in edges]
    ) == find_connected_components(expected)
    degrees = Counter()
    for source, _, count in edges:
        degrees[source] += count
    assert degrees == Counter(node for pair in expected for node in pair)


def make_users_on_every_site(spark, *user_id_exprs: str):
    """Build memberships on 100,000 domains; the five billion pairs per user are too many to enumerate."""
    domains_df = spark.range(100_000).select(concat(lit("d"), "id").alias("domain"))
    user_id = explode(array(*map(expr, user_id_exprs))).alias("user_id")
    return domains_df.select(user_id, "domain", lit(0).alias("user_consent"))


def test_crawler_on_every_domain_does_not_cause_pair_explosion(spark):
    human_df = table(
        spark, [("person", "d1", 1), ("person", "d2", 0)], MEMBERSHIP_SCHEMA
    )
    overlaps_df = AudienceIndex(
        human_df.union(make_users_on_every_site(spark, "'crawler'"))
    ).overlaps()
    assert_same_rows(overlaps_df, [("d1", "d2", 2, 2, 2, 0, 1)])


def test_two_crawlers_link_all_small_domains_without_enumerating_pairs(spark):
    index = AudienceIndex(
        make_users_on_every_site(
            spark, "'crawler'", "''", "concat('owner of ', domain)"
        )
    )
    assert index.overlaps(min_share=0.7).isEmpty()
    degrees_df = (
        index.links(min_percent=50).groupBy("source").agg(F.sum("links").alias("links"))
    )
    assert_same_rows(degrees_df.groupBy("links").count(), [(99_999, 100_000)])


@pytest.mark.parametrize("crawlers, coverage", [(200, 1.0), (20, 0.5), (70, 0.3)])
def test_link_counts_stay_exact_and_edges_sparse_with_many_crawlers(
    spark, monkeypatch, crawlers, coverage
):
    monkeypatch.setattr("assentry.operators.overlap._MASKS_PER_BLOCK", 400)
    visits = np.random.default_rng(5).random((1200, crawlers)) < coverage
    memberships = [(f"c{user}", f"d{site}", 0) for site, user in np.argwhere(visits)]
    memberships += [
        (f"{site}/{n}", f"d{site}", 0) for site in range(1200) for n in range(site % 7)
    ]
    shared_users = visits @ visits.T.astype(int)
    user_counts = visits.sum(axis=1) + np.arange(1200) % 7
    adjacency = (shared_users >= 2) & (
        20 * shared_users >= user_counts + user_counts[:, None] - shared_users
    )
    np.fill_diagonal(adjacency, False)

    edges = (
        AudienceIndex(table(spark, memberships, MEMBERSHIP_SCHEMA)).links(5).collect()
    )
    degrees = Counter()
    for source, _, count in edges:
        degrees[source] += count
    assert degrees == {
        f"d{site}": count for site, count in enumerate(adjacency.sum(axis=1))
    }
    assert [
        len(component)
        for component in find_connected_components([edge[:2] for edge in edges])
    ] == [1200]
    assert len(edges) < 10 * 1200 < adjacency.sum() / 50


def test_likely_similar_prunes_candidates_and_keeps_similar_pairs(spark):
    rng = random.Random(6)
    visits = {(rng.randrange(20_000), site) for site in range(120) for _ in range(600)}
    visits |= {
        (user, site + 120) for user, site in visits if site < 20 and user % 4 == 0
    }
    index = AudienceIndex(
        table(spark, [(f"u{u}", f"d{d:03}", 0) for u, d in visits], MEMBERSHIP_SCHEMA)
    )
    candidates = set(map(tuple, index.likely_similar(0.1).collect()))
    assert {(f"d{site:03}", f"d{site + 120}") for site in range(20)} <= candidates
    assert len(candidates) < 0.8 * index.overlaps().count()
