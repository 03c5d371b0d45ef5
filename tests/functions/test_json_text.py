"""Tests for JSON field type inference. All inputs, including malformed ones, are synthetic."""

from pyspark.sql.functions import col

from assentry.functions.json_text import infer_field_types
from tests.builders import table

ALL_JSON_TYPE_FIELDS = (
    '"s":"5","n":-1.5e3,"i":7,"b":false,"z":null,"a":["x"],"o":{"k":1},"":"{}"'
)
EXPECTED_JSON_TYPES = {
    ("s", "string"),
    ("n", "number"),
    ("i", "number"),
    ("b", "boolean"),
    ("z", "null"),
    ("a", "array"),
    ("o", "object"),
    ("", "string"),
}
EXPECTED_NESTED_JSON_TYPES = {
    ("user", "object"),
    *((f"user.{key}", json_type) for key, json_type in EXPECTED_JSON_TYPES),
}
JSON_MEMBER_CASES = {
    f"{{{ALL_JSON_TYPE_FIELDS}}} trailing text": EXPECTED_JSON_TYPES,
    f'{{"s":1,{ALL_JSON_TYPE_FIELDS}}}': EXPECTED_JSON_TYPES,
    f'{{"user":{{{ALL_JSON_TYPE_FIELDS}}}}}': EXPECTED_NESTED_JSON_TYPES,
    f'{{"user":"first","user":{{"z":1,{ALL_JSON_TYPE_FIELDS}}}}}': EXPECTED_NESTED_JSON_TYPES,
    '{"user":{"id":"u"},"user":[{"id":"u"}]}': {("user", "array")},
    '{"user":"{\\"id\\":1}"}': {("user", "string")},
    '{"user.id":"a","user":{"id":"b"}}': {("user", "object"), ("user.id", "string")},
    '{"\\u0069d":1,"ID":1}': {("id", "number"), ("ID", "number")},
    '{"id":"cut off","user":{': set(),
    '[{"id":1}]': set(),
    '"text"': set(),
    "": set(),
}


def test_infers_field_types_using_last_value_of_duplicate_keys(spark):
    df = table(spark, [(text,) for text in JSON_MEMBER_CASES], "text string")
    actual = df.select("text", infer_field_types(col("text"), "user")).collect()
    assert {text: sorted(map(tuple, fields)) for text, fields in actual} == {
        text: sorted(fields) for text, fields in JSON_MEMBER_CASES.items()
    }
