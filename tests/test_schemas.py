import pytest
from pyspark.sql.functions import lit, nullif

from assentry.operators.clean import flatten
from assentry.operators.metrics import hourly_metrics
from assentry.reports.quality import schema_null_report
from assentry.schemas import (
    EVENT_SCHEMA,
    METRICS_SCHEMA,
    RAW_EVENT_SCHEMA,
    TOKEN_SCHEMA,
    SchemaMismatch,
    validate_schema_strict,
)
from tests.builders import event, raw_table


def test_token_and_raw_event_schema_definitions():
    choices_type = "struct<enabled:array<string>,disabled:array<string>>"
    assert (
        TOKEN_SCHEMA.simpleString()
        == f"struct<vendors:{choices_type},purposes:{choices_type}>"
    )
    assert RAW_EVENT_SCHEMA.simpleString() == (
        "struct<id:string,datetime:string,type:string,domain:string,"
        "user:struct<id:string,country:string,token:string>,datehour:string>"
    )


def test_outputs_match_declared_schemas_including_nullability(spark):
    raw_df = raw_table(spark, [event()])
    assert flatten(raw_df).schema == EVENT_SCHEMA
    assert hourly_metrics(raw_df).schema == METRICS_SCHEMA


@pytest.mark.parametrize("job", [hourly_metrics, schema_null_report])
def test_input_schema_mismatch_raises_and_lists_all_differences(spark, job):
    raw_df = raw_table(spark, []).select(
        "datetime",
        lit(1).alias("id"),
        "domain",
        "user",
        "datehour",
        lit("").alias("page"),
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        job(raw_df)
    for difference in (
        "type is missing",
        "page is not declared",
        "id is int",
        "in the order",
    ):
        assert difference in str(exc_info.value)


def test_strict_validation_rejects_nullable_required_column(spark):
    events_df = flatten(raw_table(spark, []))
    nullable_df = events_df.withColumn("user_consent", nullif("user_consent", lit(0)))
    with pytest.raises(SchemaMismatch, match="user_consent may be null"):
        validate_schema_strict(nullable_df, EVENT_SCHEMA, "the events")
