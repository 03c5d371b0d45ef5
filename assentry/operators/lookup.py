"""Lookup joins and key filters for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64
_FILTER_WORDS = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. If
    ``lookup_df`` was just grouped by these keys, a plain join reuses that partitioning and leaves
    the skew unhandled. The null-safe comparison forces Spark to reshuffle the lookup table.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a DataFrame of narrow rows if its row count is small enough.

    A larger DataFrame is returned unchanged, for a shuffle join. If it holds arrays, pass the
    ``entries`` they were aggregated from, which are then counted instead.
    """
    return (
        broadcast(df) if _is_broadcastable(df if entries is None else entries) else df
    )


class KeySet:
    """The keys in a batch of changes, used to find the stored rows that may be affected.

    Keys are compared by hash, so false positives are possible. If the batch is small enough to
    broadcast, the stored rows are filtered during the scan without a shuffle.
    """

    def __init__(self, changes: DataFrame, keys: Sequence[str]):
        hashes = changes.select(xxhash64(*keys).alias("_changed")).distinct()
        self.is_small = _is_broadcastable(changes)
        self._hashes = broadcast(hashes) if self.is_small else hashes.hint("rebalance")
        self._is_same = xxhash64(*keys) == col("_changed")

    def matching(self, stored: DataFrame) -> DataFrame:
        return stored.join(self._hashes, self._is_same, "semi")

    def others(self, stored: DataFrame) -> DataFrame:
        return stored.join(self._hashes, self._is_same, "anti")


class KeyBloomFilter:
    """A Bloom filter on the keys of ``df``, used to split rows by membership during a scan.

    It is broadcast as at most 2**20 64-bit words, regardless of the number of keys. There are no
    false negatives, and rows with the same key always get the same result. The false positive
    rate is negligible at a million keys and a few percent at ten million, so use it only as a
    pre-filter for an exact step. With ``repeated``, only duplicate keys are added to the filter.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], *, repeated: bool = False):
        hashes = df.select(xxhash64(*keys).alias("hash"))
        if repeated:
            hashes = hashes.groupBy("hash").count().filter("count > 1")
        # Without the coalesce, Spark adds a null check to one side and broadcasts the filter twice.
        unset_bits = expr(f"~coalesce(bit_or({_bloom_mask_sql('hash')}), 0L) AS _unset")
        self._words = broadcast(
            hashes.groupBy(expr(f"{_word('hash')} AS _word")).agg(unset_bits)
        )
        key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
        self._is_listed = expr(
            f"{_word(key_hash)} = _word AND ({_bloom_mask_sql(key_hash)} & _unset) = 0"
        )

    def matching(self, df: DataFrame) -> DataFrame:
        return df.join(self._words, self._is_listed, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self._words, self._is_listed, "anti")


class UserIdLookup:
    """Matches raw events against the non-null ``user_id`` values in ``requests``.

    If their estimated size is at most ``broadcast_bytes``, the ids are broadcast and the events
    are not shuffled. Otherwise a shuffle join is used.
    """

    def __init__(self, requests: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        users = requests.select("user_id").dropna().distinct()
        size_bytes = (
            users.agg(F.sum(octet_length("user_id") + _BYTES_PER_ENTRY)).first()[0] or 0
        )
        self._is_short = size_bytes <= broadcast_bytes
        self._users = broadcast(users) if self._is_short else users

    def count_rows(self, raw: DataFrame, *columns: str) -> DataFrame:
        """Count the requested users' raw rows, returning (user_id, columns, count)."""
        rows = raw.select(col("user.id").alias("user_id"), *columns).dropna(
            subset="user_id"
        )
        if self._is_short:
            return (
                rows.join(self._users, "user_id", "semi").groupBy(*rows.columns).count()
            )
        # Aggregate first to reduce skew. Spark would push a semi join below the aggregation.
        return lookup_join(
            rows.groupBy(*rows.columns).count(), self._users, ["user_id"]
        )

    def remove_from(self, raw: DataFrame) -> DataFrame:
        """Drop the requested users' raw rows. Rows with a null user id are kept."""
        rows = raw.withColumn("user_id", col("user.id"))
        return lookup_join(rows, self._users, ["user_id"], "anti").drop("user_id")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() * _BYTES_PER_ENTRY <= BROADCAST_BYTES


def _word(key_hash: str) -> str:
    return f"({key_hash} & {_FILTER_WORDS - 1})"


def _bloom_mask_sql(key_hash: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    )
    return f"({' | '.join(bits)})"
