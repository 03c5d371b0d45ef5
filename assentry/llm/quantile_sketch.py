"""Quantile sketches stored as DataFrame rows (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch is a histogram with logarithmically spaced buckets. Sketches merge by summing bucket
counts, so the result is independent of partitioning. Each sketch has at most a few thousand
buckets regardless of the input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, ln, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_VALUE = 1e-9


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return (keys, bucket, count) for the non-null values, clamped to a minimum of 1e-9."""
    bucket = ceil(
        ln(greatest(value_col, lit(_MIN_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.dropna(subset=value_col).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or sketches from multiple runs, into one per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return (keys, count) plus a column per named quantile, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    estimate = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    quantile_cols = [
        F.min(when(col("share") >= q, estimate)).alias(name)
        for name, q in quantiles.items()
    ]
    cdf_df = sketches.withColumn("share", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
