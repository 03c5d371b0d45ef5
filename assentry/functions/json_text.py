"""Strict JSON parsing that keeps the last value of a duplicate key.

Nearly all input matches its schema and needs only one ``from_json`` call. The rest needs a fallback
parse. For a string field, Spark returns any JSON value as a string, so ``"5"`` and ``5`` are
indistinguishable. For a typed field, it skips a value of another type, leaving an earlier value of
a duplicate key in place. Prefixing every JSON string with a marker before parsing solves both
problems: the first character of a value then identifies its type. Spark also converts decimals to
doubles, so the fallback encodes numbers as strings with a separate marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    expr,
    flatten,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from assentry.functions.columns import bind_once

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_MARKER = "s"
# The closing quote is optional so that truncated input is still scanned only once.
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_MARKED_STRING_PATTERN = rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+")'
# A Unicode noncharacter, reserved for internal use.
_NUMBER_MARKER = "\ufdd0"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'
_MARKED_NUMBER_PATTERN = rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([\d.eE+-]++)"'
# Matches any number that might not round-trip exactly. Can give false positives inside strings.
_INEXACT_NUMBER_PATTERN = r"[:\[,]\s*+(?:-0|-?\d++[.eE])"

# Non-numeric JSON types, keyed by the first character of a marked value and by the prefix of
# Spark's variant type name, respectively.
_JSON_TYPE_BY_MARKED_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_JSON_TYPE_BY_VARIANT_PREFIX = {
    "ST": "string",
    "OB": "object",
    "AR": "array",
    "BO": "boolean",
    "VO": "null",
}


def parse_json_object(json_col: Column, schema_ddl: str) -> Column:
    """Parse the fields in ``schema_ddl`` from a JSON object, ignoring any trailing text.

    Never raises on malformed input; use ``parsed_cleanly`` to validate the result.
    """
    return from_json(
        json_col, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def parsed_cleanly(parsed: Column) -> Column:
    """Return whether the input to ``parse_json_object`` was an object matching the schema."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def is_json_object(json_col: Column) -> Column:
    """Return whether the string starts with a complete JSON object, regardless of its fields."""
    return bind_once(parse_json_object(json_col, "_unused string"), parsed_cleanly)


def extract_typed_fields(json_col: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, returning null if the input is not an object.

    A value of the wrong type becomes null without affecting other fields. String fields are the
    exception: they accept any value as compact JSON, preserving numbers exactly as written.
    """

    def reparse_if_needed(parsed: Column) -> Column:
        is_exact = parsed_cleanly(parsed) & ~json_col.rlike(_INEXACT_NUMBER_PATTERN)
        marked_json = regexp_replace(
            _mark_strings(json_col), _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
        )
        parsed_struct = struct(*(parsed[name].alias(name) for name in schema.names))
        return when(is_exact, parsed_struct).when(
            is_json_object(json_col), _parse_marked_object(marked_json, schema)
        )

    schema_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    return bind_once(parse_json_object(json_col, schema_ddl), reparse_if_needed)


def infer_field_types(json_col: Column, nested: str) -> Column:
    """Return the distinct (key, kind) pairs of a JSON object and its child object ``nested``.

    Nested fields are named ``nested.key``. Input that is not an object yields no fields.
    """

    def merge_field_types(top_level_types: Column, nested_types: Column) -> Column:
        return array_distinct(
            flatten(array_compact(array(top_level_types, nested_types)))
        )

    def infer_from_markers(marked_json: Column) -> Column:
        nested_types = _marked_field_types(
            _get_marked_field(marked_json, nested), f"{nested}."
        )
        return merge_field_types(_marked_field_types(marked_json, ""), nested_types)

    def infer_from_variant(variant: Column) -> Column:
        nested_types = _variant_field_types(variant, f"$.{nested}", f"{nested}.")
        field_types = merge_field_types(
            _variant_field_types(variant, "$", ""), nested_types
        )
        # Variant parsing is faster, but returns null for JSON with duplicate keys.
        return when(variant.isNotNull(), field_types).otherwise(
            bind_once(_mark_strings(json_col), infer_from_markers)
        )

    return bind_once(try_parse_json(json_col), infer_from_variant)


def _variant_field_types(variant: Column, path: str, prefix: str) -> Column:
    def describe_field(entry: Column) -> Column:
        type_prefix = substring(schema_of_variant(entry["value"]), 1, 2)
        key = concat(lit(prefix), entry["key"])
        return struct(
            key.alias("key"),
            _lookup_json_type(type_prefix, _JSON_TYPE_BY_VARIANT_PREFIX).alias("kind"),
        )

    field_map = try_variant_get(variant, path, "map<string,variant>")
    return transform(map_entries(field_map), describe_field)


def _mark_strings(json_col: Column) -> Column:
    return regexp_replace(json_col, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1')


def _parse_marked_object(marked_json: Column, schema: StructType) -> Column:
    def convert_fields(parsed: Column) -> Column:
        values = [
            _parse_marked_value(parsed[_STRING_MARKER + f.name], f.dataType).alias(
                f.name
            )
            for f in schema
        ]
        return struct(*values)

    schema_ddl = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in schema.names)
    return bind_once(parse_json_object(marked_json, schema_ddl), convert_fields)


def _parse_marked_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            compact_json = regexp_replace(value, _MARKED_STRING_PATTERN, '"$1')
            compact_json = regexp_replace(compact_json, _MARKED_NUMBER_PATTERN, "$1")
            return when(
                value.startswith(_STRING_MARKER), substr(value, lit(2))
            ).otherwise(compact_json)
        case StructType():
            return when(value.startswith("{"), _parse_marked_object(value, data_type))
        case ArrayType():
            elements = from_json(when(value.startswith("["), value), "array<string>")
            return transform(
                elements,
                lambda element: _parse_marked_value(element, data_type.elementType),
            )
        case BooleanType():
            return when(value.isin("true", "false"), value == "true")
        case NumericType():
            number_str = when(value.startswith(_NUMBER_MARKER), substr(value, lit(2)))
            return number_str.try_cast(data_type)
    raise ValueError(f"JSON has no values of type {data_type.simpleString()}")


def _get_marked_field(marked_json: Column, key: str) -> Column:
    return parse_json_object(marked_json, f"`{_STRING_MARKER}{key}` string")[
        _STRING_MARKER + key
    ]


def _marked_field_types(marked_json: Column, prefix: str) -> Column:
    def describe_field(entry: Column) -> Column:
        key = concat(lit(prefix), substr(entry["key"], lit(len(_STRING_MARKER) + 1)))
        return struct(
            key.alias("key"), _infer_marked_type(entry["value"]).alias("kind")
        )

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            remaining_keys = F.slice(entries["key"], index + 2, size(entries))
            return ~array_contains(remaining_keys, entry["key"])

        return F.filter(entries, is_last_occurrence)

    entries = map_entries(
        from_json(marked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return transform(bind_once(entries, deduplicate_keys), describe_field)


def _infer_marked_type(value: Column) -> Column:
    return _lookup_json_type(substring(value, 1, 1), _JSON_TYPE_BY_MARKED_PREFIX)


def _lookup_json_type(prefix: Column, type_by_prefix: dict[str, str]) -> Column:
    entries = ", ".join(
        f"'{key}', '{type_name}'"
        for key, type_name in {"": "null", **type_by_prefix}.items()
    )
    json_type = try_element_at(expr(f"map({entries})"), coalesce(prefix, lit("")))
    return coalesce(json_type, lit("number"))
