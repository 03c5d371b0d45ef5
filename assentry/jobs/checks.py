"""Reconciliation checks that jobs run on their output before reporting success."""

from pyspark.sql import DataFrame

_MAX_MISMATCH_EXAMPLES = 5


class ReconciliationError(RuntimeError):
    """Raised when a job's output totals do not match its input."""


def reconcile_totals(
    expected_df: DataFrame, stored_df: DataFrame, join_key: str, label: str
) -> None:
    """Raise if expected and stored counts differ for any ``join_key``. Missing rows count as 0."""
    count_cols = [name for name in stored_df.columns if name != join_key]
    renamed_df = stored_df.withColumnsRenamed(
        {name: f"stored_{name}" for name in count_cols}
    )
    joined_df = (
        expected_df.select(join_key, *count_cols)
        .join(renamed_df, join_key, "full")
        .fillna(0)
    )
    mismatches = joined_df.filter(
        " OR ".join(f"{name} <> stored_{name}" for name in count_cols)
    ).take(_MAX_MISMATCH_EXAMPLES)
    if mismatches:
        raise ReconciliationError(
            f"{label} do not add up: {[row.asDict() for row in mismatches]}"
        )
