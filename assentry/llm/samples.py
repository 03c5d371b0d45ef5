"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def sample_bottom_k(df: DataFrame, hash_col: str, k: int, total_rows: int) -> DataFrame:
    """Return the ``k`` rows with the smallest 64-bit ``hash_col``, out of about ``total_rows``.

    Hashes are uniform, so the input is prefiltered to a few times the expected hash range before
    sorting. Without the filter, every task would send ``k`` rows to the final sort task.
    """
    normalized_hash = col(hash_col) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * total_rows <= 4 * k + 100)
        .orderBy(hash_col)
        .limit(k)
    )
