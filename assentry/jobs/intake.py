"""Ingestion of landing files with line count reconciliation: quarantine and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, when
from pyspark.sql.types import LongType, StringType, StructType

from assentry.functions.columns import sum_columns
from assentry.jobs.checks import reconcile_totals
from assentry.operators.clean import is_complete
from assentry.schemas import EVENT_LINE_SCHEMA, RAW_EVENT_SCHEMA, nullable_fields
from assentry.sources.landing import (
    BLANK,
    MALFORMED,
    OBJECT,
    filter_event_file_lines,
    filter_hour_folder_lines,
    is_event_file,
    parse_lines,
)
from assentry.sources.partitioned import PartitionedTable
from assentry.workspace import cached, materialize

QUARANTINE_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "path"),
        *nullable_fields(LongType(), "line_no"),
        *nullable_fields(StringType(), "datehour", "reason", "missing", "line"),
    ]
)


def quarantine_bad_lines(lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Store valid (path, line_no, line) rows as raw events; quarantine and return the invalid ones.

    A line is ``malformed`` if it is not a JSON object and ``incomplete`` if it lacks any top-level
    fields, which are listed in ``missing``. Both outputs overwrite the hours present in the input.
    """
    spark = lines.sparkSession
    is_object = col("form") == OBJECT
    reason = when(~is_object, col("form")).when(~is_complete(), "incomplete")
    missing_fields = concat_ws(
        ",", *(when(isnull(name), name) for name in EVENT_LINE_SCHEMA.names)
    )
    classified = materialize(
        parse_lines(filter_event_file_lines(lines)).withColumns(
            {
                "reason": reason,
                "missing": when(is_object, missing_fields),
                "line": when(reason.isNotNull(), col("line")),
            }
        )
    )
    event_table = PartitionedTable(spark, output, RAW_EVENT_SCHEMA)
    quarantine_table = PartitionedTable(spark, quarantine, QUARANTINE_SCHEMA)
    non_blank_count = count_if(col("form") != BLANK).alias("count")
    with cached(classified.groupBy("datehour").agg(non_blank_count)) as expected_counts:
        hours = [row.datehour for row in expected_counts.collect()]
        event_table.replace(
            classified.filter(isnull("reason")).select(*RAW_EVENT_SCHEMA.names), hours
        )
        quarantine_table.replace(
            classified.filter(col("reason") != BLANK).select(*QUARANTINE_SCHEMA.names),
            hours,
        )
        stored = [
            table.read(hours).select("datehour")
            for table in (event_table, quarantine_table)
        ]
        stored_counts = stored[0].union(stored[1]).groupBy("datehour").count()
        reconcile_totals(
            expected_counts, stored_counts, "datehour", "Accepted and rejected lines"
        )
    return quarantine_table.read(hours)


def compact_hour_files(lines: DataFrame, output: str, manifest: str) -> DataFrame:
    """Compact each hour's JSON files into a few Parquet files and return the stored manifest.

    The manifest accounts for every file and line in the hour. It is written last, after the
    stored row counts are reconciled with the input. The JSON is read and parsed only once.
    """
    spark = lines.sparkSession
    line_type = when(is_event_file(), col("form"))
    parsed = parse_lines(filter_hour_folder_lines(lines)).drop("line")
    file_counts = parsed.groupBy("datehour", "path").agg(
        count(line_type).alias("lines"),
        count_if(line_type == BLANK).alias("blank_lines"),
        count_if(line_type == MALFORMED).alias("malformed_lines"),
        count_if(line_type == OBJECT).alias("rows_written"),
    )
    hourly_counts = file_counts.groupBy("datehour").agg(
        count_if(is_event_file()).alias("files"),
        count_if(~is_event_file()).alias("skipped_files"),
        *sum_columns("lines", "blank_lines", "malformed_lines", "rows_written"),
    )
    event_table = PartitionedTable(spark, output, RAW_EVENT_SCHEMA)
    manifest_table = PartitionedTable(spark, manifest, hourly_counts.schema)
    with cached(parsed), cached(hourly_counts):
        hours = [row.datehour for row in hourly_counts.collect()]
        event_table.replace(
            parsed.filter(line_type == OBJECT).select(*RAW_EVENT_SCHEMA.names), hours
        )
        stored_counts = (
            event_table.read(hours)
            .groupBy("datehour")
            .agg(count("*").alias("rows_written"))
        )
        reconcile_totals(
            hourly_counts, stored_counts, "datehour", "Lines read and rows stored"
        )
        manifest_table.replace(hourly_counts)
    return manifest_table.read(hours)
