"""Estimates from mergeable sketches, which shuffle a bounded summary instead of every user id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    to_date,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType, StructType

from assentry.functions.columns import has_consent, is_event_type, safe_divide
from assentry.functions.times import arrival_day, format_day
from assentry.operators.clean import clean_events, filter_dated_visitor_events
from assentry.schemas import PAGEVIEW, nullable_fields

VISITOR_SUMMARY_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "day", "domain"),
        *nullable_fields(BinaryType(), "visitors"),
    ]
)

# 2^14 HyperLogLog buckets give a standard error of 0.8%, using at most one byte per bucket.
_HLL_LG_CONFIG_K = 14
_SKETCH_MERGE_TASKS = 256


def approx_unique_users(raw: DataFrame) -> DataFrame:
    """Count page views and estimate unique users, consenting users and viewers per day and domain."""

    def estimate_users(condition: Column) -> Column:
        return hll_sketch_estimate(_visitor_sketch(condition))

    return (
        clean_events(raw)
        .filter(col("user_id").isNotNull())
        .groupBy(arrival_day(), "domain")
        .agg(
            count_if(is_event_type(PAGEVIEW)).alias("pageviews"),
            estimate_users(lit(True)).alias("users"),
            estimate_users(has_consent()).alias("consenting_users"),
            estimate_users(is_event_type(PAGEVIEW)).alias("viewers"),
        )
        .withColumn("views_per_viewer", safe_divide("pageviews", "viewers"))
    )


def visitor_summaries(raw: DataFrame) -> DataFrame:
    """Build an HLL sketch of the visitors per day and domain, to be stored and merged later."""
    return (
        filter_dated_visitor_events(clean_events(raw, consent=False))
        .groupBy("date", "domain")
        .agg(_visitor_sketch(lit(True)).alias("visitors"))
        .select(format_day(col("date")).alias("day"), "domain", "visitors")
    )


def weekly_reach(summaries: DataFrame) -> DataFrame:
    """Estimate weekly unique visitors per domain and across all domains (null ``domain``).

    Weeks start on Monday. Sketch union is idempotent, so duplicate summaries have no effect.
    """
    week_start = trunc(to_date("day"), "week").cast("string")
    return (
        summaries.withColumn("week_start", week_start)
        .groupingSets(
            [("week_start", "domain"), ("week_start",)], "week_start", "domain"
        )
        .agg(
            size(collect_set("day")).cast("bigint").alias("active_days"),
            _deterministic_estimate(hll_union_agg("visitors")).alias("users"),
        )
    )


def approx_views_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily page views per visitor for each domain."""
    percentiles = (50, 90, 99)
    return (
        clean_events(raw, [PAGEVIEW], consent=False)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "domain", arrival_day())
        .count()
        .groupBy("domain")
        .agg(
            count("*").alias("user_days"),
            percentile_approx(
                "count", [percent / 100 for percent in percentiles]
            ).alias("at"),
            F.max("count").alias("max_views"),
        )
        .select(
            "domain",
            "user_days",
            *(
                col("at")[i].alias(f"p{percent}_views")
                for i, percent in enumerate(percentiles)
            ),
            "max_views",
        )
    )


def approx_heavy_users(raw: DataFrame, share: float = 0.002) -> DataFrame:
    """Find user ids with at least ``share`` of all raw rows, in one pass over one column.

    Every such id is returned, and none with less than half that share. Each task builds a
    frequent-items sketch with a count error below a fifth of the share. The sketches are merged
    in two stages so that no single task has to read them all.
    """
    max_items = int(20 / share)
    top_users = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    return (
        raw.select(col("user.id").alias("user_id"))
        .dropna()
        .groupBy((spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merger"))
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {max_items})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant key because Spark cannot merge an empty set of sketches.
        .groupBy(lit("all"))
        .agg(top_users.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("user_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )


def _deterministic_estimate(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as unmerged estimates depend on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _visitor_sketch(condition: Column) -> Column:
    """Build an HLL sketch of the user ids in rows matching ``condition``.

    Ids are hashed first because the sketch would skip the empty string, which is a valid id.
    """
    return hll_sketch_agg(when(condition, xxhash64("user_id")), _HLL_LG_CONFIG_K)
