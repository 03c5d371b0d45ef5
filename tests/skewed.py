"""A synthetic skewed dataset in which a few hot keys account for most of the rows."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    md5,
    pmod,
    posexplode,
    struct,
    to_json,
    when,
)

from assentry.schemas import (
    EVENT_LINE_SCHEMA,
    CONSENT_GIVEN,
    METRIC_EVENT_TYPES,
    RAW_EVENT_SCHEMA,
)
from tests.builders import NO_CONSENT_TOKEN, CONSENT_TOKEN

HOT_KEY_ROW_COUNT = 30_000
HOT_HOUR = "2024-03-05-10"


def write_skewed_dataset(spark: SparkSession, output_dir: Path) -> str:
    """Write the skewed tables and return their directory.

    Every raw event also appears in the reload, late-event and landed-line tables.
    """
    events_df = _rows(spark)
    file_index = when(col("datehour") == HOT_HOUR, col("number") % 49).otherwise(0)
    file_path = format_string("datehour=%s/%d.json", "datehour", file_index)
    requesters = posexplode(lit(["busy", "crawler", "7"])).alias(
        "request_id", "user_id"
    )
    tables = {
        "raw_events": events_df.select(*RAW_EVENT_SCHEMA.names),
        "hour_reloads": events_df.select(
            lit(1).alias("load_no"), *RAW_EVENT_SCHEMA.names
        ),
        "late_events": events_df.select(
            lit(1).alias("batch_no"), *RAW_EVENT_SCHEMA.names
        ),
        "event_lines": events_df.select(
            file_path, "number", to_json(struct(*EVENT_LINE_SCHEMA.names))
        ).toDF("path", "line_no", "line"),
        "erasure_requests": spark.range(1)
        .select(requesters, expr("TIMESTAMP_NTZ '2024-03-04'").alias("requested_at"))
        .withColumn("request_id", col("request_id").cast("bigint")),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _rows(spark: SparkSession) -> DataFrame:
    """Generate one group of unskewed rows and five hot-key groups, all of the same size.

    The hot-key groups are:

    - one user on one domain, with a constant timestamp and sequential ids sharing a prefix
    - distinct rows that share one event id
    - exact duplicates of one consent event
    - one crawler across thousands of domains
    - one domain with thousands of users
    """
    is_exact_duplicate = col("id") % 6 == 5
    row_key = when(is_exact_duplicate, 5).otherwise(col("id"))
    is_hot_user, has_duplicate_id, is_crawler, is_hot_domain = (
        row_key % 6 == group for group in range(4)
    )

    def hash_bucket(num_buckets: int, seed: int) -> Column:
        return pmod(F.hash(row_key, lit(seed)), lit(num_buckets))

    day = 1 + hash_bucket(9, 1)
    hour = 2 * hash_bucket(12, 2)
    user_index = hash_bucket(5000, 3)
    event_time = format_string(
        "2024-03-%02d %02d:%02d:00", day, hour, hash_bucket(60, 4)
    )
    arrival_hour = format_string("2024-03-%02d-%02d", day, hour)
    domain_index = when(is_hot_user | is_hot_domain, 0).when(
        is_crawler, hash_bucket(15_000, 8)
    )
    user_id = (
        when(is_hot_user, "busy")
        .when(is_crawler, "crawler")
        .when(is_hot_domain, row_key.cast("string"))
    )
    event_id = when(has_duplicate_id, "undefined").when(
        is_hot_user, format_string("evt-018e0e3c-%012d", row_key)
    )
    return spark.range(6 * HOT_KEY_ROW_COUNT, numPartitions=8).select(
        (col("id") + 1).alias("number"),
        event_id.otherwise(md5(row_key.cast("string"))).alias("id"),
        when(is_hot_user, "2024-03-05 10:00:00")
        .otherwise(event_time)
        .alias("datetime"),
        when(is_exact_duplicate, CONSENT_GIVEN)
        .otherwise(lit(list(METRIC_EVENT_TYPES))[hash_bucket(3, 5)])
        .alias("type"),
        format_string(
            "%d.example", domain_index.otherwise(user_index % 200 + hash_bucket(2, 6))
        ).alias("domain"),
        struct(
            user_id.otherwise(user_index.cast("string")).alias("id"),
            lit("FR").alias("country"),
            when(hash_bucket(2, 7) == 0, CONSENT_TOKEN)
            .otherwise(NO_CONSENT_TOKEN)
            .alias("token"),
        ).alias("user"),
        when(is_hot_user | has_duplicate_id, HOT_HOUR)
        .otherwise(arrival_hour)
        .alias("datehour"),
    )
