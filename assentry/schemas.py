"""Schema definitions and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Event types included in the metrics, and the name of each type's count column.
PAGEVIEW = "pageview"
CONSENT_ASKED = "consent.asked"
CONSENT_GIVEN = "consent.given"
COUNT_NAMES = {
    PAGEVIEW: "pageviews",
    CONSENT_ASKED: "consents_asked",
    CONSENT_GIVEN: "consents_given",
}
CONSENT_SUFFIX = "_with_consent"

METRIC_EVENT_TYPES = tuple(COUNT_NAMES)
COUNT_COLUMNS = tuple(
    name + suffix for suffix in ("", CONSENT_SUFFIX) for name in COUNT_NAMES.values()
)


def nullable_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


RAW_EVENT_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "id", "datetime", "type", "domain"),
        StructField(
            "user", StructType(nullable_fields(StringType(), "id", "country", "token"))
        ),
        StructField("datehour", StringType()),
    ]
)

# Lines in landed files omit datehour, which comes from the partition folder name.
EVENT_LINE_SCHEMA = StructType(
    [field for field in RAW_EVENT_SCHEMA if field.name != "datehour"]
)

_CHOICES_SCHEMA = StructType(
    nullable_fields(ArrayType(StringType()), "enabled", "disabled")
)
TOKEN_SCHEMA = StructType(nullable_fields(_CHOICES_SCHEMA, "vendors", "purposes"))

EVENT_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "event_id", "event_type", "domain", "datehour"),
        *nullable_fields(StringType(), "user_id", "user_country"),
        StructField("user_consent", IntegerType(), nullable=False),
    ]
)

METRICS_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "datehour", "domain", "country"),
        *nullable_fields(LongType(), *COUNT_COLUMNS),
        StructField("avg_pageviews_per_user", DoubleType(), nullable=False),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when a table does not match its expected schema."""


def diff_schemas(actual: StructType, expected: StructType) -> list[str]:
    """List the differences in column names, types and order between two schemas.

    Spark reads every stored column back as nullable, so nullability is only checked by
    ``validate_schema_strict``.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    differences = [
        f"column {name} is missing"
        for name in expected_types
        if name not in actual_types
    ]
    differences += [
        f"column {name} is not declared"
        for name in actual_types
        if name not in expected_types
    ]
    differences += [
        f"column {name} is {actual_types[name]}, not {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name, data_type) != data_type
    ]
    actual_order = [name for name in actual.names if name in expected_types]
    expected_order = [name for name in expected.names if name in actual_types]
    if actual_order != expected_order:
        differences.append(
            f"columns come in the order {actual_order}, not {expected_order}"
        )
    return differences


def validate_schema(df: DataFrame, expected: StructType, table_name: str) -> DataFrame:
    """Return ``df`` if its schema matches, else raise ``SchemaMismatch`` with the differences."""
    differences = diff_schemas(df.schema, expected)
    if differences:
        raise SchemaMismatch(
            f"Unexpected schema of {table_name}: {'; '.join(differences)}"
        )
    return df


def validate_schema_strict(
    df: DataFrame, expected: StructType, table_name: str
) -> DataFrame:
    """Run ``validate_schema`` on a computed table and check required columns are non-nullable."""
    actual = validate_schema(df, expected, table_name).schema
    violations = [
        field.name for field in expected if actual[field.name].nullable > field.nullable
    ]
    if violations:
        raise SchemaMismatch(
            f"Unexpected schema of {table_name}: {', '.join(violations)} may be null"
        )
    return df
