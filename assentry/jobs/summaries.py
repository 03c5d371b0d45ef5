"""Stored visitor summaries for computing unique reach without scanning the events."""

from pyspark.sql import DataFrame

from assentry.reports.estimates import VISITOR_SUMMARY_SCHEMA, visitor_summaries
from assentry.sources.partitioned import PartitionedTable


def store_visitor_summaries(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite summaries for the days in ``raw``, which must be complete, and return the full table."""
    table = PartitionedTable(raw.sparkSession, path, VISITOR_SUMMARY_SCHEMA, "day")
    table.replace(visitor_summaries(raw))
    return table.read()
