"""Clean raw events: drop incomplete rows, deduplicate, and derive the consent flag.

Collectors deliver an event multiple times, and the duplicates may conflict. Deduplication keeps
the row that sorts first by content, so the result does not depend on file order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, isnull, when

from assentry.functions.columns import evaluate_once, is_event_type
from assentry.functions.times import arrival_epoch_day, second_number
from assentry.functions.tokens import TOKEN_LIST_NAMES, consent_flag, parse_token
from assentry.operators.lookup import KeyBloomFilter
from assentry.schemas import EVENT_SCHEMA, RAW_EVENT_SCHEMA

# Fields used to rank duplicate events, in sort order, mapped to their flattened column names.
CONTENT_FIELDS = {
    "datetime": "datetime",
    "type": "event_type",
    "domain": "domain",
    "user.id": "user_id",
    "user.country": "user_country",
    "user.token": "token",
}

VISITOR_KEYS = ("user_id", "domain")
EVENT_ORDER = ("second", "event_id", "datehour")


def is_complete() -> Column:
    """Check that no top-level column of a raw event is null. Nulls inside ``user`` are allowed."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in RAW_EVENT_SCHEMA.names)
    )


def filter_complete_rows(raw: DataFrame) -> DataFrame:
    """Drop raw events with a null in any top-level column."""
    return raw.filter(is_complete())


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark also applies this limit in each task before the shuffle, so a skewed key shuffles only
    one row per task. Sorting is fastest with the most selective key listed first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def sifted_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Apply ``first_per_key``, using a Bloom filter to skip the sort and shuffle for unique keys.

    Key hashes are counted first. The input is scanned three times, so it should be materialized.
    """
    duplicate_keys = KeyBloomFilter(rows, keys, repeated=True)
    return duplicate_keys.others(rows).union(
        first_per_key(duplicate_keys.matching(rows), keys, order)
    )


def deduplicate(raw: DataFrame) -> DataFrame:
    """Keep one raw row per hour and id, preferring complete rows over incomplete ones."""
    order = [is_complete().desc(), *map(asc_nulls_last, CONTENT_FIELDS), isnull("user")]
    return sifted_first_per_key(raw, ["id", "datehour"], order)


def with_consent(raw: DataFrame) -> DataFrame:
    """Add ``user_consent``: 1 if the user's token enables a purpose, else 0."""
    return raw.withColumn("user_consent", consent_flag(col("user.token")))


def extract_token_lists(raw: DataFrame) -> DataFrame:
    """Return each raw event's id and hour with the four lists parsed from its token."""
    token_lists = parse_token(col("user.token"), *TOKEN_LIST_NAMES)
    return raw.withColumn("lists", token_lists).select("id", "datehour", "lists.*")


def flatten(raw: DataFrame) -> DataFrame:
    """Convert complete rows to the flat event schema without deduplicating."""
    return flatten_complete_rows(raw).select(*EVENT_SCHEMA.names)


def flatten_complete_rows(raw: DataFrame) -> DataFrame:
    """Return complete rows with the flat event columns plus ``datetime`` and ``token``."""
    return _with_consent_flag(_flatten_columns(raw))


def clean_events(
    raw: DataFrame,
    types: Sequence[str] | None = None,
    *,
    consent: bool = True,
    sift: bool = False,
) -> DataFrame:
    """Return deduplicated events with the columns of ``flatten_complete_rows``.

    Deduplication is the only shuffle of the full dataset. Three arguments reduce its cost.

    Args:
        types: Return only events of these types. Rows of other types cannot be filtered early,
            as deduplication may select them, but their domain, user and token are nulled out
            before the shuffle.
        consent: Pass false if neither ``token`` nor ``user_consent`` is needed. This avoids
            reading the tokens, which make up most of the data.
        sift: Shuffle only events that have duplicates, at the cost of three scans of ``raw``.
    """
    rows = _flatten_columns(raw) if consent else _flatten_columns(raw).drop("token")
    content_cols = [
        name for name in CONTENT_FIELDS.values() if consent or name != "token"
    ]
    if types is not None:
        detail_cols = content_cols[content_cols.index("event_type") + 1 :]
        rows = rows.withColumns(
            {name: when(is_event_type(*types), col(name)) for name in detail_cols}
        )
    dedup_fn = sifted_first_per_key if sift else first_per_key
    events = dedup_fn(
        rows, ["event_id", "datehour"], list(map(asc_nulls_last, content_cols))
    )
    if types is not None:
        events = events.filter(is_event_type(*types))
    return _with_consent_flag(events) if consent else events


def filter_timed_visitor_events(events: DataFrame) -> DataFrame:
    """Keep events with a user id and a valid datetime, adding the time as numeric ``second``."""
    timed = events.withColumn("second", evaluate_once(second_number()))
    return timed.filter(col("user_id").isNotNull() & col("second").isNotNull())


def filter_dated_visitor_events(events: DataFrame) -> DataFrame:
    """Keep events with a user id and a valid arrival hour, adding its epoch day as ``date``."""
    dated = events.withColumn("date", evaluate_once(arrival_epoch_day()))
    return dated.filter(col("user_id").isNotNull() & col("date").isNotNull())


def _flatten_columns(raw: DataFrame) -> DataFrame:
    flattened = filter_complete_rows(raw).select("id", "datehour", *CONTENT_FIELDS)
    return flattened.toDF("event_id", "datehour", *CONTENT_FIELDS.values())


def _with_consent_flag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("user_consent", consent_flag(col("token")))
