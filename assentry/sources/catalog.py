"""Manage the raw events catalog table, partitioned by hour.

All table metadata is stored in the table's folder, so an in-memory catalog can re-register the
table on each run and no metastore is needed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, when
from pyspark.sql.types import DataType, StructField, StructType

from assentry.schemas import RAW_EVENT_SCHEMA, SchemaMismatch
from assentry.sources.landing import BLANK, filter_event_file_lines, parse_lines
from assentry.sources.location import Location
from assentry.sources.partitioned import (
    PartitionedTable,
    create_empty_df,
    rebalanced_write_conf,
)
from assentry.workspace import session_settings

_SCHEMA_FILE = "_schema"


def create_raw_table(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the table and its database if missing, else validate its schema and partitioning.

    A newly created table recovers any partitions and added fields already stored at ``location``,
    which defaults to the table's warehouse path.
    """
    if spark.catalog.tableExists(name):
        if not _is_schema_extension(spark.table(name).schema, RAW_EVENT_SCHEMA):
            raise SchemaMismatch(
                f"Table {name} lacks fields of {RAW_EVENT_SCHEMA.simpleString()}"
            )
        partition_cols = [
            col.name for col in spark.catalog.listColumns(name) if col.isPartition
        ]
        if partition_cols != ["datehour"]:
            raise ValueError(
                f"Table {name} is partitioned by {partition_cols}, not by datehour"
            )
        return
    folder = _resolve_table_location(spark, name, location)
    folder.make_folder()
    evolved_ddl = Location(spark, f"{folder}/{_SCHEMA_FILE}").read_text()
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({evolved_ddl or RAW_EVENT_SCHEMA.toDDL()}) "
        "USING parquet PARTITIONED BY (datehour) LOCATION :location",
        {"name": name, "location": str(folder)},
    )
    if folder.names():
        spark.catalog.recoverPartitions(name)


def store_raw_table(raw: DataFrame, name: str, location: str | None = None) -> set[str]:
    """Overwrite the whole table with the unmodified raw events and return the hours written."""
    spark = raw.sparkSession
    folder = str(_resolve_table_location(spark, name, location))
    hours = PartitionedTable(spark, folder, RAW_EVENT_SCHEMA).overwrite(raw)
    open_raw_table(spark, name, location)
    return hours


def open_raw_table(
    spark: SparkSession, table: str = "raw_events", table_location: str | None = None
) -> DataFrame:
    """Open a stored table by name, syncing externally added partitions. No data is scanned."""
    if spark.catalog.tableExists(table):
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": table})
    elif not (folder := _resolve_table_location(spark, table, table_location)).exists():
        raise FileNotFoundError(f"There is no table {table} at {folder}")
    create_raw_table(spark, table, table_location)
    # The catalog treats an empty partition value as null.
    return spark.table(table).fillna("", subset=["datehour"])


def add_fields(spark: SparkSession, name: str, fields: Mapping[str, str]) -> None:
    """Extend the table by fields such as ``{"user.languages": "array<string>"}``.

    Stored hours are not rewritten and read as null there; later loads fill the fields. Adding a
    field again changes nothing. A catalog cannot alter a nested field, so the table's entry is
    made anew, which leaves its files alone.
    """
    schema = spark.table(name).drop("datehour").schema
    for field_path, data_type in fields.items():
        schema = _with_field(schema, field_path.split("."), DataType.fromDDL(data_type))
    metadata = _describe_table(spark, name)
    if metadata["Type"] != "EXTERNAL":
        raise ValueError(
            f"The catalog owns the files of {name}, so its entry cannot be replaced"
        )
    schema_ddl = StructType([*schema, RAW_EVENT_SCHEMA["datehour"]]).toDDL()
    Location(spark, f"{metadata['Location']}/{_SCHEMA_FILE}").write_text(schema_ddl)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    create_raw_table(spark, name, metadata["Location"])


def select_declared_fields(df: DataFrame) -> DataFrame:
    """Project ``df`` to the raw event schema, dropping any fields added by schema evolution."""
    return df.to(RAW_EVENT_SCHEMA)


def load_lines(lines: DataFrame, name: str) -> None:
    """Load (path, line) rows, overwriting each input hour's partition with all its files' rows."""
    spark = lines.sparkSession
    schema = spark.table(name).drop("datehour").schema
    is_non_blank = F.col("form") != BLANK
    observed_hours = Observation()
    dynamic_overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    with rebalanced_write_conf(spark), session_settings(spark, dynamic_overwrite_conf):
        (
            parse_lines(filter_event_file_lines(lines), schema)
            .select(*schema.names, "datehour", "form")
            .hint("rebalance", "datehour")
            .observe(
                observed_hours,
                collect_set("datehour").alias("delivered"),
                collect_set(when(is_non_blank, F.col("datehour"))).alias("filled"),
            )
            .filter(is_non_blank)
            .drop("form")
            .write.insertInto(name, overwrite=True)
        )
    for hour in set(observed_hours.get["delivered"]) - set(
        observed_hours.get["filled"]
    ):
        spark.sql(
            "INSERT OVERWRITE IDENTIFIER(:name) PARTITION (datehour = :hour) SELECT * FROM {none}",
            {"name": name, "hour": hour},
            none=create_empty_df(spark, schema),
        )


def _resolve_table_location(
    spark: SparkSession, name: str, location: str | None
) -> Location:
    """Return the table's existing or intended location, creating its database if missing."""
    if spark.catalog.tableExists(name):
        return Location(spark, _describe_table(spark, name)["Location"])
    database, _, table = name.rpartition(".")
    if database and not spark.catalog.databaseExists(database):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return Location(spark, location or f"{database_uri}/{table.lower()}")


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    metadata = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row.col_name: row.data_type for row in metadata.collect()}


def _is_schema_extension(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return all(
            field.name in actual.names
            and _is_schema_extension(actual[field.name].dataType, field.dataType)
            for field in expected
        )
    return actual == expected


def _with_field(
    schema: DataType, field_path: list[str], data_type: DataType
) -> DataType:
    if not field_path and schema == data_type:
        return schema
    if not field_path or not isinstance(schema, StructType):
        raise SchemaMismatch(
            f"A field of type {schema.simpleString()} cannot change its type"
        )
    field_types = {field.name: field.dataType for field in schema}
    current_type = field_types.get(
        field_path[0], StructType() if field_path[1:] else data_type
    )
    field_types[field_path[0]] = _with_field(current_type, field_path[1:], data_type)
    return StructType([StructField(*field) for field in field_types.items()])
