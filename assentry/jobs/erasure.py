"""Apply user erasure requests to the stored raw events."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructType

from assentry.operators.lookup import BROADCAST_BYTES, UserIdLookup, lookup_join
from assentry.schemas import RAW_EVENT_SCHEMA, nullable_fields
from assentry.sources.partitioned import PartitionedTable, collect_distinct_values
from assentry.workspace import cached

# Receipts omit the user id so that it is not retained after erasure.
RECEIPT_SCHEMA = StructType(
    [
        *nullable_fields(LongType(), "request_id", "matching_rows"),
        *nullable_fields(StringType(), "run"),
    ]
)


def erase_users(
    requests: DataFrame,
    path: str,
    receipts: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Hard-delete the requested users' rows from the raw table at ``path`` and return the table.

    Only affected hourly partitions are rewritten. Each (request_id, user_id) request gets one
    receipt with the number of rows matched when it was first processed. Receipts are written before
    the rows are deleted, so a rerun cannot reset that count to 0.
    """
    spark = requests.sparkSession
    table = PartitionedTable(spark, path, RAW_EVENT_SCHEMA)
    table.recover()
    user_lookup = UserIdLookup(requests, broadcast_bytes)
    with cached(user_lookup.count_rows(table.read(), "datehour")) as match_counts_df:
        affected_hours = collect_distinct_values(match_counts_df, "datehour")
        _write_receipts(
            requests,
            match_counts_df,
            PartitionedTable(spark, receipts, RECEIPT_SCHEMA, "run"),
        )
    table.rewrite(
        user_lookup.remove_from(table.read(affected_hours)),
        affected_hours,
        gather=False,
    )
    return table.read()


def _write_receipts(
    requests: DataFrame, match_counts_df: DataFrame, receipts: PartitionedTable
) -> None:
    totals_df = match_counts_df.groupBy("user_id").agg(
        F.sum("count").alias("matching_rows")
    )
    pending_requests_df = requests.join(receipts.read(), "request_id", "anti")
    receipts.replace(
        lookup_join(pending_requests_df, totals_df, ["user_id"], "left")
        .select("request_id", "matching_rows", lit(uuid.uuid4().hex).alias("run"))
        .fillna(0)
    )
