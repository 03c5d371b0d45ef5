"""Purpose- and vendor-level consent reports derived from consent tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from assentry.functions.columns import (
    evaluate_once,
    has_consent,
    safe_divide,
    sum_columns,
)
from assentry.functions.times import arrival_day
from assentry.functions.tokens import normalize_ids, parse_token
from assentry.operators.clean import (
    EVENT_ORDER,
    VISITOR_KEYS,
    clean_events,
    first_per_key,
    filter_timed_visitor_events,
)
from assentry.operators.cooccurrence import find_frequent_itemsets, compute_pair_weights
from assentry.operators.lookup import lookup_join
from assentry.operators.metrics import with_country
from assentry.operators.sequence import order_by_event_time
from assentry.schemas import CONSENT_GIVEN, PAGEVIEW
from assentry.workspace import materialize

_ENABLED_LISTS = ("vendors_enabled", "purposes_enabled")
_MASK_BITS = 64


def purpose_opt_in(raw: DataFrame) -> DataFrame:
    """Count the answers that enable or disable each purpose, per day and domain."""
    decisions = _explode_decisions(
        clean_events(raw, [CONSENT_GIVEN]), "purposes", "purpose"
    )
    counts = decisions.groupBy(arrival_day(), "domain", "purpose").agg(
        *_decision_count_aggregates()
    )
    return _with_opt_in_rate(counts)


def vendor_opt_in(raw: DataFrame) -> DataFrame:
    """Count opt-ins, opt-outs and domains per vendor and country from visitors' latest answers."""
    counts = (
        _explode_decisions(with_country(_get_latest_answers(raw)), "vendors", "vendor")
        .groupBy("vendor", "country")
        .agg(*_decision_count_aggregates(), count_distinct("domain").alias("domains"))
    )
    return _with_opt_in_rate(counts)


def unasked_vendors(raw: DataFrame) -> DataFrame:
    """Find vendors missing from the latest answers of some of a domain's consenting visitors.

    When a site adds a vendor, earlier consent does not cover it, so those visitors must be prompted
    again. Among visitors whose latest answer has consent, ``asked_users`` enable or disable the
    vendor and ``unasked_users`` do neither. ``first_day`` and ``last_day`` span the answers that
    list the vendor, which distinguishes a new vendor from one that the site has removed.
    """
    list_names = ("vendors_enabled", "vendors_disabled")
    listed_vendors = array_union(
        *(normalize_ids(f"lists.{name}") for name in list_names)
    )
    vendor_set_counts = materialize(
        _get_latest_answers(raw)
        .filter(has_consent())
        .withColumn("lists", parse_token(col("token"), *list_names))
        .groupBy("domain", arrival_day(), sort_array(listed_vendors).alias("vendors"))
        .agg(count("*").alias("users"))
    )
    vendors = (
        vendor_set_counts.withColumn("vendor", explode("vendors"))
        .groupBy("domain", "vendor")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("users").alias("asked_users"),
        )
    )
    return (
        lookup_join(
            vendors,
            vendor_set_counts.groupBy("domain").agg(*sum_columns("users")),
            ["domain"],
        )
        .withColumn("unasked_users", col("users") - col("asked_users"))
        .filter(col("unasked_users") > 0)
        .drop("users")
    )


def vendor_purpose_reach(raw: DataFrame) -> DataFrame:
    """Count the page views, users and domains with consent for each vendor and purpose.

    Exploding every vendor-purpose pair could fan a page view out to thousands of rows. Instead,
    identical choices are pre-aggregated and purposes are encoded as bitmasks: each user or domain
    has one row per vendor, and the masks are decoded only after counting.
    """
    choices = materialize(
        clean_events(raw, [PAGEVIEW])
        .groupBy("user_id", "domain", "token")
        .agg(count("*").alias("pageviews"))
        .select("*", inline(array(parse_token(col("token"), *_ENABLED_LISTS))))
        .filter((size("vendors_enabled") > 0) & (size("purposes_enabled") > 0))
        .select(
            "user_id",
            "domain",
            "pageviews",
            normalize_ids("vendors_enabled").alias("vendors"),
            normalize_ids("purposes_enabled").alias("purposes"),
        )
    )
    purpose_sets = choices.select("purposes").distinct()
    exploded_purposes = purpose_sets.withColumn("purpose", explode("purposes"))
    purpose_bits = _assign_bit_positions(exploded_purposes.select("purpose").distinct())
    masks = materialize(
        exploded_purposes.join(purpose_bits, "purpose")
        .groupBy("purposes", "word")
        .agg(bit_or("bit").alias("mask"))
    )
    encoded_choices = choices.join(masks, "purposes")
    by_domain = materialize(
        encoded_choices.groupBy("domain", "vendors", "word", "mask").agg(
            *sum_columns("pageviews")
        )
    ).withColumn("vendor", explode("vendors"))
    by_user = encoded_choices.filter(col("user_id").isNotNull()).withColumn(
        "vendor", explode("vendors")
    )

    def count_distinct_per_mask(df: DataFrame, column: str, alias: str) -> DataFrame:
        merged = df.groupBy(column, "vendor", "word").agg(bit_or("mask").alias("mask"))
        return merged.groupBy("vendor", "word", "mask").agg(count("*").alias(alias))

    per_mask = (
        by_domain.groupBy("vendor", "word", "mask")
        .agg(*sum_columns("pageviews"))
        .unionByName(
            count_distinct_per_mask(by_user, "user_id", "users"),
            allowMissingColumns=True,
        )
        .unionByName(
            count_distinct_per_mask(by_domain, "domain", "domains"),
            allowMissingColumns=True,
        )
        .fillna(0)
    )
    return (
        per_mask.join(purpose_bits, "word")
        .filter(col("mask").bitwiseAND(col("bit")) != 0)
        .groupBy("vendor", "purpose")
        .agg(*sum_columns("pageviews", "users", "domains"))
    )


def vendor_pairs(raw: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find vendor pairs enabled in at least ``min_percent`` of answers that enable any vendor.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence. A vendor
    below the support threshold cannot be in a frequent pair, so it is safe to prune early.
    """
    vendor_sets, total_answers = _count_enabled_sets(raw, "vendors")
    exploded_vendors = vendor_sets.select(
        "set_id", "answers", explode("ids").alias("vendor")
    )
    frequent_vendors = materialize(
        exploded_vendors.groupBy("vendor")
        .agg(*sum_columns("answers"))
        .filter(100 * col("answers") >= min_percent * total_answers)
    )
    baskets = (
        exploded_vendors.join(frequent_vendors, "vendor", "semi")
        .groupBy("set_id", col("answers").alias("weight"))
        .agg(collect_list("vendor").alias("items"))
    )
    count_product = col("answers_a").cast("double") * col("answers_b")
    return (
        compute_pair_weights(baskets)
        .toDF("vendor_a", "vendor_b", "together")
        .filter(100 * col("together") >= min_percent * total_answers)
        .join(frequent_vendors.toDF("vendor_a", "answers_a"), "vendor_a")
        .join(frequent_vendors.toDF("vendor_b", "answers_b"), "vendor_b")
        .select("vendor_a", "vendor_b", "together", "answers_a", "answers_b")
        .withColumn("lift", col("together") * float(total_answers) / count_product)
    )


def frequent_purpose_sets(raw: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find purpose sets enabled in at least ``min_percent`` of answers that enable any purpose.

    ``exact_answers`` counts the answers that enable exactly this set.
    """
    purpose_sets, total_answers = _count_enabled_sets(raw, "purposes")
    baskets = purpose_sets.select("ids", "answers").toDF("items", "weight")
    itemsets = find_frequent_itemsets(
        baskets, -(-min_percent * total_answers // 100)
    ).toDF("ids", "freq")
    return itemsets.join(purpose_sets, "ids", "left").select(
        array_join("ids", ",").alias("purposes"),
        size("ids").alias("set_size"),
        col("freq").alias("answers"),
        coalesce("answers", lit(0)).alias("exact_answers"),
        safe_divide("freq", lit(total_answers)).alias("support"),
    )


def choice_changes(raw: DataFrame) -> DataFrame:
    """Return each purpose or vendor a visitor granted or withdrew between consecutive answers."""
    answers = filter_timed_visitor_events(clean_events(raw, [CONSENT_GIVEN]))
    current_token = col("token")
    previous_token = col("previous.token")
    changed_answers = (
        order_by_event_time(answers, VISITOR_KEYS, "datetime", "token")
        .with_previous("token")
        .rows.filter(
            col("previous").isNotNull() & ~current_token.eqNullSafe(previous_token)
        )
        .withColumn("new", parse_token(current_token, *_ENABLED_LISTS))
        .withColumn("old", parse_token(previous_token, *_ENABLED_LISTS))
    )

    def diff_enabled_ids(left: str, right: str, kind: str, change: str) -> Column:
        left_ids, right_ids = (
            normalize_ids(f"{name}.{kind}s_enabled") for name in (left, right)
        )
        return struct(
            lit(kind).alias("kind"),
            array_except(left_ids, right_ids).alias("elements"),
            lit(change).alias("change"),
        )

    changes = [
        diff_enabled_ids(left, right, kind, change)
        for kind in ("purpose", "vendor")
        for left, right, change in (
            ("new", "old", "granted"),
            ("old", "new", "withdrawn"),
        )
    ]
    event_columns = ["domain", "user_id", "datehour", "event_id"]
    return changed_answers.select(
        *event_columns, "datetime", inline(array(*changes))
    ).select(
        *event_columns,
        col("datetime").alias("changed_at"),
        "kind",
        explode("elements").alias("element"),
        "change",
    )


def _get_latest_answers(raw: DataFrame) -> DataFrame:
    """Return each visitor's latest answer on each domain."""
    answers = filter_timed_visitor_events(clean_events(raw, [CONSENT_GIVEN]))
    return first_per_key(answers, VISITOR_KEYS, list(map(desc, EVENT_ORDER)))


def _explode_decisions(answers: DataFrame, section: str, id_column: str) -> DataFrame:
    """Explode each answer into one row per listed id. An id in both lists counts as enabled."""
    list_names = (f"{section}_enabled", f"{section}_disabled")
    enabled, disabled = (
        normalize_ids(f"lists.{list_name}") for list_name in list_names
    )
    return (
        answers.withColumn("lists", parse_token(col("token"), *list_names))
        .withColumns(
            {"allowed": size(enabled), "named": array_union(enabled, disabled)}
        )
        .select("*", posexplode_outer("named").alias("index", id_column))
        .filter(col(id_column).isNotNull())
        .withColumn("is_enabled", col("index") < col("allowed"))
    )


def _decision_count_aggregates() -> list[Column]:
    is_enabled = col("is_enabled")
    return [
        count_if(is_enabled).alias("enabled"),
        count_if(~is_enabled).alias("disabled"),
    ]


def _with_opt_in_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "opt_in_rate", safe_divide("enabled", col("enabled") + col("disabled"))
    )


def _count_enabled_sets(raw: DataFrame, section: str) -> tuple[DataFrame, int]:
    """Return distinct non-empty enabled sets as (ids, answers, set_id), and their total answers."""
    list_name = f"{section}_enabled"
    set_counts = materialize(
        clean_events(raw, [CONSENT_GIVEN])
        .select(
            evaluate_once(
                normalize_ids(parse_token(col("token"), list_name)[list_name])
            ).alias("ids")
        )
        .filter(size("ids") > 0)
        .groupBy("ids")
        .agg(count("*").alias("answers"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    return set_counts, set_counts.agg(F.sum("answers")).first()[0] or 0


def _assign_bit_positions(df: DataFrame) -> DataFrame:
    """Assign each row a unique ``bit`` within the bitmask identified by ``word``."""
    indexed = df.withColumn("number", monotonically_increasing_id())
    shift = (col("number") % _MASK_BITS).cast("int")
    return materialize(
        indexed.select(
            *df.columns,
            (col("number") - shift).alias("word"),
            call_function("shiftleft", lit(1).cast("bigint"), shift).alias("bit"),
        )
    )
