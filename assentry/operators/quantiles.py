"""Exact integer quantiles, computed from a histogram to avoid sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative and total counts to (keys, value, ``count``) rows, for use by ``quantile``.

    Null values are not counted. The window holds one row per distinct value, regardless of how
    many observations a key has.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    return histogram.withColumns(
        {
            "_reached": non_null_count.over(running_window),
            "_all": non_null_count.over(full_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the value at rank ceil(n * percent / 100)."""
    return F.min(when(100 * col("_reached") >= percent * col("_all"), col(value_col)))
