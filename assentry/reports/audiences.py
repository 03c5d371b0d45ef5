"""Reports on relationships between domains, based on their shared visitors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from assentry.functions.columns import evaluate_once, sum_columns
from assentry.functions.times import SECONDS_PER_HALF_HOUR
from assentry.operators.clean import (
    VISITOR_KEYS,
    clean_events,
    filter_timed_visitor_events,
)
from assentry.operators.graph import connected_components, page_rank
from assentry.operators.lookup import lookup_join
from assentry.operators.overlap import (
    MIN_SHARED,
    AudienceIndex,
    normalised_user_hash,
    join_pair_attributes,
)
from assentry.operators.sequence import order_by_event_time
from assentry.schemas import PAGEVIEW
from assentry.workspace import materialize

_SKETCH_SIZE = 1000


def audience_overlap(raw: DataFrame) -> DataFrame:
    """Find domain pairs with at least two shared visitors; count those consenting on both or one.

    ``similarity`` is the Jaccard similarity of the two audiences.
    """
    members = materialize(
        clean_events(raw)
        .filter(col("user_id").isNotNull())
        .groupBy(*VISITOR_KEYS)
        .agg(F.max("user_consent").alias("user_consent"))
    )
    pairs = AudienceIndex(members).overlaps()
    return pairs.select(
        "domain_a",
        "domain_b",
        "shared_users",
        "users_a",
        "users_b",
        _jaccard_similarity(col("shared_users")),
        "consent_both",
        "consent_one",
    )


def approx_similar_audiences(
    raw: DataFrame, min_users: int = 10, min_similarity: float = 0.1
) -> DataFrame:
    """Find domain pairs with similar audiences, using a fixed-size sketch of each audience.

    Candidate pairs are generated from a few dozen users per domain, then compared using bottom-k
    sketches of the 1,000 smallest user id hashes. The fraction of the larger domain's sketch found
    in the other sketch estimates the fraction of its audience that is shared; audiences that fit
    in the sketch are compared exactly. The threshold is relaxed to two thirds of
    ``min_similarity`` to avoid false negatives from estimation error. Pairs with only one shared
    visitor are excluded.
    """
    members = _get_audience_members(raw).dropna()
    audience_sizes = members.groupBy("domain").agg(count("*").alias("users"))
    audience_sizes = audience_sizes.filter(col("users") >= min_users)
    members = materialize(lookup_join(members, audience_sizes, ["domain"]))
    candidates = AudienceIndex(members.drop("users")).likely_similar(min_similarity)
    users_per_sample = greatest("users_a", "users_b", lit(_SKETCH_SIZE)) / _SKETCH_SIZE
    approx_overlap = least(col("shared") * users_per_sample, "users_a", "users_b")
    return (
        join_pair_attributes(candidates, materialize(_build_sketches(members)))
        .withColumn(
            "shared", evaluate_once(size(array_intersect("sketch_a", "sketch_b")))
        )
        .filter(col("shared") >= MIN_SHARED)
        .select(
            "domain_a",
            "domain_b",
            "users_a",
            "users_b",
            _jaccard_similarity(approx_overlap),
        )
        .filter(col("similarity") >= min_similarity * 2 / 3)
    )


def domain_networks(raw: DataFrame, min_percent: int = 5) -> DataFrame:
    """Group domains into networks by shared audience, as candidates for cross-domain consent.

    Two domains are linked if they share at least two visitors and at least ``min_percent`` of
    their combined audience. Each network is a connected component, named after its
    lexicographically smallest domain.
    """
    audience_index = AudienceIndex(_get_audience_members(raw))
    edges = materialize(audience_index.links(min_percent))
    link_counts = edges.groupBy(col("source").alias("domain")).agg(
        *sum_columns("links")
    )
    components = connected_components(edges).toDF("domain", "component")
    domains = materialize(
        audience_index.domains.join(components, "domain", "left")
        .join(link_counts, "domain", "left")
        .select(
            "domain",
            coalesce("component", "domain").alias("component"),
            coalesce("links", lit(0)).alias("links"),
        )
    )
    networks = domains.groupBy("component").agg(
        F.min("domain").alias("network"), count("*").alias("network_size")
    )
    domains_with_network = lookup_join(domains, networks, ["component"])
    return domains_with_network.select("domain", "network", "network_size", "links")


def domain_traffic_rank(
    raw: DataFrame, max_gap_seconds: int = SECONDS_PER_HALF_HOUR
) -> DataFrame:
    """Rank domains by PageRank over visitors' cross-domain transitions.

    A transition is two consecutive page views by one user on different domains, at most
    ``max_gap_seconds`` apart.
    """
    views = filter_timed_visitor_events(clean_events(raw, [PAGEVIEW], consent=False))
    is_transition = (col("previous.domain") != col("domain")) & (
        col("second") - col("previous.second") <= max_gap_seconds
    )
    # Keep non-transition views with a null source so that every domain appears in the result.
    inbound_counts = materialize(
        order_by_event_time(views, ["user_id"], "domain")
        .with_previous("domain", "second")
        .rows.groupBy(
            when(is_transition, col("previous.domain")).alias("source"), "domain"
        )
        .agg(count_if(is_transition).alias("weight"))
    )
    edges = inbound_counts.dropna().withColumnRenamed("domain", "target")
    in_weights = inbound_counts.select("domain", col("weight").alias("moves_in"))
    out_weights = edges.select(
        col("source").alias("domain"), col("weight").alias("moves_out")
    )
    domains = (
        in_weights.unionByName(out_weights, allowMissingColumns=True)
        .fillna(0)
        .groupBy("domain")
        .agg(*sum_columns("moves_in", "moves_out"))
    )
    scores = page_rank(
        inbound_counts.select(col("domain").alias("node")).distinct(), edges
    )
    return domains.join(scores.toDF("domain", "score"), "domain")


def _get_audience_members(raw: DataFrame) -> DataFrame:
    """Return distinct (user_id, domain) pairs, including null ids and ignoring consent."""
    visitors = clean_events(raw, consent=False).select(*VISITOR_KEYS).distinct()
    return materialize(visitors).withColumn("user_consent", lit(0))


def _build_sketches(members: DataFrame) -> DataFrame:
    """Build a bottom-k sketch of user id hashes per domain, as (domain, users, sketch).

    Hashes are uniformly distributed, so the smallest fall in a predictable range. Only twice that
    range is collected, which is about 2,000 values regardless of audience size.
    """
    hashes = sort_array(collect_list(xxhash64("user_id")))
    return (
        members.filter(normalised_user_hash() * col("users") <= 2 * _SKETCH_SIZE)
        .groupBy("domain", "users")
        .agg(F.slice(hashes, 1, _SKETCH_SIZE).alias("sketch"))
    )


def _jaccard_similarity(shared_users: Column) -> Column:
    union_size = col("users_a") + col("users_b") - shared_users
    return (shared_users / union_size).alias("similarity")
