"""Vendor exports: feeds of consented page views, and erasure notices.

Each vendor gets a ``feed=NAME`` partition containing only its own rows. NAME is the vendor id if
that is a safe directory name on every file system, and otherwise a digest of the id.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    sort_array,
    unhex,
    when,
)

from assentry.functions.columns import has_consent, sum_columns
from assentry.functions.times import arrival_day
from assentry.functions.tokens import consent_flag, normalize_ids, parse_token
from assentry.operators.clean import clean_events
from assentry.operators.lookup import UserIdLookup, lookup_join
from assentry.schemas import PAGEVIEW
from assentry.sources.partitioned import PartitionedTable

# The SHA-256 block size and the HMAC inner and outer padding bytes (RFC 2104).
_SHA256_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def export_feeds(
    raw: DataFrame, output: str, manifest: str, secret: bytes
) -> DataFrame:
    """Overwrite the feeds at ``output`` with each vendor's page views per day, domain and visitor.

    A page view with consent and a user id is exported to the vendors enabled in its own token.
    Visitors are pseudonymised per vendor, and pseudonyms are stable as long as ``secret`` is
    unchanged. The ``manifest`` is written last and records the row count of each stored feed.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    group_keys = ["day", "domain", "user_id"]
    hmac_message = concat_ws(":", octet_length("vendor"), "vendor", "user_id")
    feeds = (
        clean_events(raw, [PAGEVIEW])
        .filter(has_consent() & col("user_id").isNotNull())
        .withColumn("day", arrival_day())
        .groupBy(*group_keys, "token")
        .agg(count("*").alias("pageviews"))
        .withColumn("vendor", _explode_enabled_vendors())
        .groupBy("vendor", *group_keys)
        .agg(*sum_columns("pageviews"))
        .withColumn("visitor", hmac_sha256(raw.sparkSession, secret, hmac_message))
        .select("vendor", "day", "domain", "visitor", "pageviews")
    )
    stored = _write_partitioned_by_vendor(feeds, output)
    row_counts = stored.groupBy("vendor", "feed").agg(count("*").alias("rows"))
    row_counts.write.mode("overwrite").parquet(manifest)
    return stored.drop("feed")


def export_erasure_notices(
    raw: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``output`` with per-vendor erasure notices for requesters who ever enabled the vendor.

    All raw rows are considered, including duplicates, incomplete rows and rows whose consent was
    later withdrawn, because the vendor may hold data from any of them. Each notice references the
    user's first request.
    """
    first_requests = requests.groupBy("user_id").agg(
        F.min("request_id").alias("request_id")
    )
    vendor_consents = (
        UserIdLookup(requests)
        .count_rows(raw, "domain", "datehour", "user.token")
        .filter(consent_flag(col("token")) == 1)
        .withColumn("vendor", _explode_enabled_vendors())
        .groupBy("vendor", "user_id")
        .agg(
            sort_array(collect_set("domain")).alias("domains"),
            F.min("datehour").alias("first_datehour"),
            F.max("datehour").alias("last_datehour"),
        )
    )
    notices = lookup_join(vendor_consents, first_requests, ["user_id"]).select(
        "vendor", "user_id", "request_id", "domains", "first_datehour", "last_datehour"
    )
    return _write_partitioned_by_vendor(notices, output).drop("feed")


def hmac_sha256(spark: SparkSession, secret: bytes, text: Column) -> Column:
    """Return the hex HMAC of ``text``. The key is passed as data to keep it out of logged query plans."""
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK_BYTES else secret
    )

    def hash_with_padded_key(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0"))
        prefix = spark.createDataFrame(pa.table({"key": [padded_key]})).scalar()
        return sha2(concat(prefix, message), 256)

    return hash_with_padded_key(
        _OUTER_PAD, unhex(hash_with_padded_key(_INNER_PAD, text.cast("binary")))
    )


def _explode_enabled_vendors() -> Column:
    return explode(
        normalize_ids(parse_token(col("token"), "vendors_enabled")["vendors_enabled"])
    )


def _write_partitioned_by_vendor(df: DataFrame, output: str) -> DataFrame:
    vendor = col("vendor")
    digest = concat(lit("sha256."), sha2(vendor, 256))
    feed_name = when(vendor.rlike(r"\A[a-z0-9][a-z0-9_-]{0,63}\z"), vendor).otherwise(
        digest
    )
    df = df.withColumn("feed", feed_name)
    table = PartitionedTable(df.sparkSession, output, df.schema, "feed")
    table.overwrite(df)
    return table.read()
