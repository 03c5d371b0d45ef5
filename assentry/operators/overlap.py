"""The users that domains share, exactly, even with crawlers and placeholder ids on every site.

Pairing up the domains of each user would make a crawler on a million sites yield half a trillion
rows. So the wide users, the hubs, become one bit each in a mask per domain, and the hubs that two
domains share are counted from their masks. Most pairs that matter are found through an ordinary
user. Those that hubs make by themselves are found by comparing masks in tiles, which costs a few
machine words a pair and no row.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    nvl,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from assentry.functions.columns import sum_columns
from assentry.operators.graph import label_local_components
from assentry.operators.lookup import lookup_join
from assentry.operators.tiles import compare_in_tiles
from assentry.workspace import get_max_parallelism, materialize

MIN_SHARED = 2
_DOMAINS_PER_TILE = 256
_MASKS_PER_BLOCK = 2048
_WORD_BITS = 64
# A bit in every mask is worth its while if its user is on an eighth as many domains as there are
# hubs. So m memberships make at most √(8m) hubs.
_HUBS_PER_DOMAIN = 8

# Whether pairs count, from their shared users and the sizes of their two audiences.
Test = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class AudienceIndex:
    """The audiences of all domains, prepared for comparing them.

    Args:
        members: One row per (user_id, domain), with ``user_consent``. A null id is no member but
            makes its domain known. The rows are read several times, so they should be stored.
        domains_per_tile: The most domains that one task pairs up for a user. Users on more domains
            are hubs or, should those be very many, are each worked on by several tasks.

    Attributes:
        domains: One row per domain, with its number of ``users`` and its masks.
    """

    def __init__(self, members: DataFrame, domains_per_tile: int = _DOMAINS_PER_TILE):
        self._domains_per_tile = domains_per_tile
        hubs, self._hub_count = _index_hub_users(members, domains_per_tile)
        members = members.join(broadcast(hubs), "user_id", "left")
        self._ordinary = members.filter("user_id IS NOT NULL AND hub IS NULL").drop(
            "hub"
        )
        self.domains = materialize(
            _with_bitmasks(members, self._hub_count // _WORD_BITS + 1)
        )

    def overlaps(self, min_share: float = 0.0) -> DataFrame:
        """The pairs that share two or more users, and ``min_share`` of each one's audience.

        Columns are domain_a, domain_b (in this order), shared_users, users_a, users_b, and the
        shared users who consent on both domains and on one: consent_both, consent_one.
        """

        def is_enough(shared, users_a, users_b):
            return (shared >= min_share * users_a) & (shared >= min_share * users_b)

        pairs = self._pairs_by_user(self._ordinary).unionByName(
            self._pairs_by_hubs(min_share, is_enough), allowMissingColumns=True
        )
        shared = col("shared_users")
        wanted = (shared >= MIN_SHARED) & is_enough(
            shared, col("users_a"), col("users_b")
        )
        return self._measure(pairs).filter(wanted).drop("shared_hubs")

    def likely_similar(self, min_similarity: float, samples: int = 48) -> DataFrame:
        """(domain_a, domain_b): nearly all pairs that reach ``min_similarity``, and few others.

        Each domain is looked for only through its ``samples`` or so users of least hash, and only
        among domains of comparable size. A pair at a similarity of 0.1 shares about five of those.
        """

        def hubs_matter(shared, users_a, users_b):
            is_sampled = np.maximum(users_a, users_b) > samples
            needed = np.where(is_sampled, min_similarity / 3, min_similarity)
            return shared / (users_a + users_b - shared) >= needed

        sized = self._ordinary.join(self.domains, "domain").select(
            "user_id", "domain", "users"
        )
        sampled = sized.filter(normalised_user_hash() * col("users") <= samples)
        comparable = least("users_a", "users_b") / greatest("users_a", "users_b")
        return (
            self._pairs_by_user(materialize(sampled))
            .filter(comparable >= min_similarity)
            .select("domain_a", "domain_b")
            .union(self._pairs_by_hubs(min_similarity / 3, hubs_matter))
            .distinct()
        )

    def links(self, min_percent: int) -> DataFrame:
        """Edges for the pairs that share two or more users and ``min_percent`` of their union.

        Two hubs link each tiny site to all the others, so the links are not listed one by one.
        The (source, target, links) rows connect the same domains as they do, and ``links`` adds up
        to the number of them that each source has.
        """

        def is_link(shared, users_a=col("users_a"), users_b=col("users_b")):
            return _meets_overlap_threshold(min_percent, shared, users_a, users_b)

        direct = self._measure(self._pairs_by_user(self._ordinary)).filter(
            is_link(col("shared_users")) & ~is_link(col("shared_hubs"))
        )
        edges = _symmetrise_pairs(direct).withColumn("links", lit(1).cast("bigint"))
        if self._hub_count >= MIN_SHARED:
            edges = edges.union(self._links_by_hubs_alone(min_percent))
        return edges.toDF("source", "target", "links")

    def _links_by_hubs_alone(self, min_percent: int) -> DataFrame:
        """Domains of one size with the same hubs are alike here, so one stands for its kind."""
        kind = ["users", "hubs"]
        hubs = _count_set_bits(col("hubs"))
        users = col("users")
        small = self.domains.filter(
            (hubs >= MIN_SHARED) & (100 * hubs >= min_percent * users)
        )
        kinds = materialize(
            small.groupBy(*kind).agg(
                F.min("domain").alias("domain"), F.count("*").alias("alike")
            )
        )
        span = partial(
            _build_tile_forest, partial(_meets_overlap_threshold, min_percent)
        )
        forests = _compare_domains_in_tiles(
            kinds, span, "domain string, leader string, links bigint"
        )
        forest = materialize(
            forests.groupBy("domain", "leader").agg(*sum_columns("links"))
        )

        own_kind = (col("alike") - 1) * _meets_overlap_threshold(
            min_percent, hubs, users, users
        ).cast("int")
        partners = (
            kinds.join(
                forest.groupBy("domain").agg(*sum_columns("links")), "domain", "left"
            )
            .select(*kind, "domain", own_kind + coalesce("links", lit(0)))
            .toDF(*kind, "stand_in", "links")
        )
        to_stand_ins = lookup_join(small, partners, kind).select(
            "domain", "stand_in", "links"
        )
        return to_stand_ins.union(forest.select("domain", "leader", lit(0)))

    def _pairs_by_hubs(self, min_share: float, test: Test) -> DataFrame:
        """The pairs whose shared hubs pass ``test``, among domains with ``min_share`` of hubs."""
        needed = greatest(lit(MIN_SHARED), min_share * col("users"))
        domains = self.domains.filter(_count_set_bits(col("hubs")) >= needed).drop(
            "consenting"
        )
        pairs = _compare_domains_in_tiles(
            domains, partial(_find_tile_pairs, test), "one string, other string"
        )
        return pairs.select(least("one", "other"), greatest("one", "other")).toDF(
            "domain_a", "domain_b"
        )

    def _pairs_by_user(self, members: DataFrame) -> DataFrame:
        """Join each user's rows with one another, a wide user in a grid of tiles."""
        breadth = members.groupBy("user_id").count().filter(col("count") > 1)
        stripes = ceil(col("count") / self._domains_per_tile)
        details = members.drop("user_id").columns
        striped = materialize(lookup_join(members, breadth, ["user_id"])).select(
            "user_id",
            pmod(xxhash64("domain"), stripes).alias("own"),
            explode(sequence(lit(0), stripes - 1)).alias("other"),
            *details,
        )
        tile = ["user_id", "row", "column"]
        tasks = get_max_parallelism(members.sparkSession)
        left = striped.toDF(
            "user_id", "row", "column", *(f"{name}_a" for name in details)
        )
        right = striped.toDF(
            "user_id", "column", "row", *(f"{name}_b" for name in details)
        )
        return (
            left.repartition(tasks, *tile)
            .join(right.repartition(tasks, *tile).hint("merge"), tile)
            .filter(col("domain_a") < col("domain_b"))
            .drop(*tile)
        )

    def _measure(self, pairs: DataFrame) -> DataFrame:
        """Each pair once, with its hubs and its rows that stand for an ordinary user counted."""
        consents = col("user_consent_a") + col("user_consent_b")
        pairs = pairs.groupBy("domain_a", "domain_b").agg(
            F.count(consents).alias("shared_users"),
            count_if(consents == 2).alias("consent_both"),
            count_if(consents == 1).alias("consent_one"),
        )
        shared = _intersect_masks("hubs_a", "hubs_b")
        differing = zip_with(
            "consenting_a", "consenting_b", lambda a, b: a.bitwiseXOR(b)
        )
        both = _count_set_bits(_intersect_masks("consenting_a", "consenting_b"))
        return join_pair_attributes(pairs, self.domains).select(
            "domain_a",
            "domain_b",
            (col("shared_users") + _count_set_bits(shared)).alias("shared_users"),
            _count_set_bits(shared).alias("shared_hubs"),
            "users_a",
            "users_b",
            (col("consent_both") + both).alias("consent_both"),
            (
                col("consent_one")
                + _count_set_bits(_intersect_masks(differing, shared))
            ).alias("consent_one"),
        )


def normalised_user_hash() -> Column:
    """Where a user's hash lies between 0 and 1."""
    return xxhash64("user_id") / 2.0**64 + 0.5


def join_pair_attributes(pairs: DataFrame, domains: DataFrame) -> DataFrame:
    """Add the columns of ``domains`` for each side of a pair, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        suffixed = domains.toDF(*(f"{name}_{side}" for name in domains.columns))
        pairs = pairs.join(suffixed, f"domain_{side}")
    return pairs


def _index_hub_users(members: DataFrame, min_domains: int) -> tuple[DataFrame, int]:
    """(user_id, hub) with the hubs numbered from 0, and how many they are."""
    breadth = col("breadth")
    users = (
        members.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("breadth"))
    )
    wide = materialize(users.filter(breadth > min_domains))
    count, narrowest = 0, math.inf
    for domains, alike in sorted(wide.groupBy(breadth).count().collect(), reverse=True):
        if count + alike > _HUBS_PER_DOMAIN * domains:
            break
        count, narrowest = count + alike, domains
    hubs = wide.filter(breadth >= narrowest).orderBy("user_id").limit(count)
    number = row_number().over(Window.orderBy("user_id")) - 1
    return hubs.select("user_id", number.alias("hub")), count


def _with_bitmasks(members: DataFrame, words: int) -> DataFrame:
    """(domain, users, hubs, consenting), the last two as arrays of ``words`` numbers."""
    bit = expr(f"shiftleft(1L, hub % {_WORD_BITS})")
    word = coalesce(floor(col("hub") / _WORD_BITS), lit(0)).cast("int").alias("word")
    parts = members.groupBy("domain", word).agg(
        F.count("user_id").alias("users"),
        struct(
            bit_or(bit).alias("hubs"),
            bit_or(bit * col("user_consent")).alias("consenting"),
        ).alias("bits"),
    )

    def mask(name: str) -> Column:
        places = sequence(lit(0), lit(words - 1))
        return transform(places, lambda at: nvl(col("parts")[at][name], lit(0))).alias(
            name
        )

    by_word = map_from_entries(collect_list(struct("word", "bits"))).alias("parts")
    domains = parts.groupBy("domain").agg(*sum_columns("users"), by_word)
    return domains.select("domain", "users", mask("hubs"), mask("consenting"))


def _compare_domains_in_tiles(
    domains: DataFrame, compare: Callable, schema: str
) -> DataFrame:
    blocks = lit(max(math.ceil(domains.count() / _MASKS_PER_BLOCK), 1))
    block = pmod(xxhash64("domain"), blocks)
    return compare_in_tiles(domains, [], block, blocks, compare, schema)


def _find_matching_pair_indices(
    test: Test, tile: pa.Table, second_block: int
) -> tuple[np.ndarray, np.ndarray]:
    """The two rows of each pair in the tile that shares two or more hubs and passes ``test``."""
    masks = tile["hubs"].combine_chunks().flatten().to_numpy().view(np.uint64)
    first = slice(second_block or None)
    second = slice(second_block, None)
    shared = sum(
        np.bitwise_count(word[first, None] & word[second]).astype(np.int32)
        for word in masks.reshape(len(tile), -1).T
    )
    users = tile["users"].to_numpy()
    passes = (shared >= MIN_SHARED) & test(shared, users[first, None], users[second])
    one, other = np.nonzero(passes if second_block else np.triu(passes, 1))
    return one, other + second_block


def _find_tile_pairs(test: Test, tile: pa.Table, second_block: int) -> pa.Table:
    one, other = map(
        tile["domain"].take, _find_matching_pair_indices(test, tile, second_block)
    )
    return pa.table({"one": one, "other": other})


def _build_tile_forest(test: Test, tile: pa.Table, second_block: int) -> pa.Table:
    """Each linked kind with the number of domains that it links with, and one for its group."""
    one, other = _find_matching_pair_indices(test, tile, second_block)
    alike = tile["alike"].to_numpy()
    links = np.bincount(one, alike[other], len(tile)) + np.bincount(
        other, alike[one], len(tile)
    )
    leader = tile["domain"].take(label_local_components(len(tile), one, other))
    forest = pa.table(
        {"domain": tile["domain"], "leader": leader, "links": links.astype(np.int64)}
    )
    return forest.filter(links > 0)


def _meets_overlap_threshold(min_percent: int, shared, users_a, users_b):
    """Works on columns and on arrays alike."""
    return (shared >= MIN_SHARED) & (
        100 * shared >= min_percent * (users_a + users_b - shared)
    )


def _intersect_masks(mask: Column | str, other: Column | str) -> Column:
    return zip_with(mask, other, lambda a, b: a.bitwiseAND(b))


def _count_set_bits(mask: Column) -> Column:
    return aggregate(mask, lit(0), lambda total, word: total + bit_count(word))


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    back = struct(col("domain_b").alias("domain_a"), col("domain_a").alias("domain_b"))
    return pairs.select(inline(array(struct("domain_a", "domain_b"), back)))
