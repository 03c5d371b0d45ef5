"""Skew-safe window calculations that never send all rows of a hot key to one task.

A window partitioned by visitor would send every event from a crawler, or from a placeholder id
shared by millions of people, to a single task. These hot keys are detected first and
range-partitioned into blocks on the full sort key, which works for any distribution of timestamps
and ids. All rows then go through one window, partitioned by key or block, and each block's results
are combined with the aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from assentry.operators.clean import EVENT_ORDER
from assentry.operators.lookup import lookup_join
from assentry.workspace import checkpoint, get_max_parallelism, materialize

_SAMPLES_PER_TASK = 200
_MIN_HOT_ROWS = 1000


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a total ordering per key. Each method adds a column without another shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_block")

    def with_previous(self, *columns: str) -> OrderedRows:
        """Add a ``previous`` struct of ``columns`` lagged by one row, null for a key's first row."""
        return self._scan("previous", struct(*columns), last, coalesce, up_to=-1)

    def with_running_sum(self, name: str, value: Column) -> OrderedRows:
        """Add the running sum of ``value`` per key, including the current row."""
        return self._scan(name, value, F.sum, lambda a, b: coalesce(a + b, a, b))

    def with_running_min(self, name: str, value: Column) -> OrderedRows:
        """Add the running minimum of non-null ``value`` per key, including the current row."""
        return self._scan(name, value, F.min, least)

    def _scan(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        up_to: int = 0,
    ) -> OrderedRows:
        is_split = "_block" in self._rows.columns
        block_keys = [*self._keys, "_block"] if is_split else self._keys
        block_window = Window.partitionBy(*block_keys).orderBy(*self._order)

        def running_agg(end: int) -> Column:
            return aggregate(value).over(
                block_window.rowsBetween(Window.unboundedPreceding, end)
            )

        df = self._rows.withColumn(name, running_agg(up_to))
        if not is_split:
            return replace(self, _rows=df)
        key_window = Window.partitionBy(*self._keys).orderBy("_block")
        prefix_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_agg = aggregate(col("total")).over(prefix_window)
        next_marker = lead(lit(1)).over(block_window)
        # Small enough to broadcast: at most three rows per task, since there is one range partition
        # per task and at most twice as many hot keys as tasks.
        block_prefixes = (
            self._rows.filter(col("_block") > 0)
            .select(
                *block_keys, running_agg(0).alias("total"), next_marker.alias("next")
            )
            .filter(isnull("next"))
            .select(*block_keys, prefix_agg.alias("_earlier"))
        )
        df = lookup_join(df, broadcast(block_prefixes), block_keys, "left")
        df = df.withColumn(name, combine(col(name), col("_earlier"))).drop("_earlier")
        return replace(self, _rows=df)


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
) -> OrderedRows:
    """Order rows within each key. ``df`` is read several times, so it should be stored or cached.

    ``checkpoint_fn`` materializes the blocks of any hot keys so that block ids stay stable.
    """
    num_tasks = get_max_parallelism(df.sparkSession)
    if hot_key_hashes := _find_hot_keys(df, keys, num_tasks):
        is_hot = xxhash64(*keys).isin(hot_key_hashes)
        hot_rows = df.filter(is_hot).repartitionByRange(num_tasks, *keys, *order_by)
        blocks = checkpoint_fn(hot_rows.withColumn("_block", spark_partition_id() + 1))
        df = df.filter(~is_hot).withColumn("_block", lit(0)).union(blocks)
    return OrderedRows(df, keys, order_by)


def order_by_event_time(
    events: DataFrame, keys: Sequence[str], *columns: str
) -> OrderedRows:
    """Order timestamped events within each key by event time, id and arrival hour.

    Only the keys, the sort columns and ``columns`` are selected.
    """
    return in_order(
        materialize(events.select(*keys, *EVENT_ORDER, *columns)), keys, EVENT_ORDER
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], num_tasks: int) -> list[int]:
    """Return the hashes of keys that hold at least about half the average rows per task.

    Counts are estimated from a sample. The choice of keys to split does not affect results.
    """
    row_count = df.count()
    if row_count < _MIN_HOT_ROWS:
        return []
    fraction = min(_SAMPLES_PER_TASK * num_tasks / row_count, 1.0)
    counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, 0)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(
        col("count") >= fraction * max(row_count / num_tasks / 2, _MIN_HOT_ROWS)
    )
    return [row.key for row in hot_keys.collect()]
