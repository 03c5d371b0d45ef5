"""Parse consent tokens: JSON listing the vendors and purposes a visitor enabled or disabled."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from assentry.functions.columns import bind_once
from assentry.functions.json_text import extract_typed_fields
from assentry.schemas import TOKEN_SCHEMA

# Maps each list name to its (section, status) path in the token.
_TOKEN_LIST_PATHS = {
    f"{section.name}_{status}": (section.name, status)
    for section in TOKEN_SCHEMA
    for status in section.dataType.names
}
TOKEN_LIST_NAMES = tuple(_TOKEN_LIST_PATHS)

# The canonical compact format written by the consent notice. Id characters are listed explicitly
# because Java then matches them with a single table lookup, whereas it tests ranges sequentially.
_ID_PATTERN = f"[{re.escape(string.ascii_letters + string.digits + '_-.:')}]+"
_ID_LIST_PATTERN = rf'\[(?:"{_ID_PATTERN}(?:","{_ID_PATTERN})*+")?+\]'
_SECTION_PATTERN = rf'\{{"enabled":{_ID_LIST_PATTERN},"disabled":{_ID_LIST_PATTERN}\}}'
_CANONICAL_TOKEN_PATTERN = (
    rf'\A\{{"vendors":{_SECTION_PATTERN},"purposes":{_SECTION_PATTERN}\}}\z'
)
_NO_PURPOSE_ENABLED = 'purposes":{"enabled":[]'


def consent_flag(token: Column) -> Column:
    """Return 1 if the token enables any purpose, otherwise 0 (including null or malformed tokens).

    Nearly all tokens use the canonical format, where a regex match takes half as long as parsing.
    """
    parsed_consent = (
        size(parse_token(token, "purposes_enabled")["purposes_enabled"]) > 0
    )
    fast_path = when(
        token.rlike(_CANONICAL_TOKEN_PATTERN), ~token.contains(_NO_PURPOSE_ENABLED)
    )
    return when(fast_path.otherwise(parsed_consent), 1).otherwise(0)


def parse_token(token: Column, *list_names: str) -> Column:
    """Parse the given ``TOKEN_LIST_NAMES`` into a struct. Missing or non-array lists are null."""

    def select_lists(parsed: Column) -> Column:
        list_cols = [
            parsed[_TOKEN_LIST_PATHS[name][0]][_TOKEN_LIST_PATHS[name][1]].alias(name)
            for name in list_names
        ]
        return when(parsed.isNotNull(), struct(*list_cols))

    return bind_once(
        extract_typed_fields(token, _prune_token_schema(*list_names)), select_lists
    )


def normalize_ids(ids: Column | str) -> Column:
    """Sort and deduplicate an id array, dropping nulls. A null array becomes empty."""
    distinct_ids = array_except(ids, array(lit(None).cast("string")))
    return sort_array(coalesce(distinct_ids, array().cast("array<string>")))


def _prune_token_schema(*list_names: str) -> StructType:
    """Prune the token schema to the given lists."""
    sections = {}
    for section, status in map(_TOKEN_LIST_PATHS.get, list_names):
        sections.setdefault(section, StructType()).add(
            TOKEN_SCHEMA[section].dataType[status]
        )
    return StructType(
        [StructField(section, schema) for section, schema in sections.items()]
    )
