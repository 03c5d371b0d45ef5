"""Tests for consent token parsing. All tokens, including malformed ones, are synthetic."""

import json
import random

from pyspark.sql import functions as F

from assentry.functions.tokens import (
    TOKEN_LIST_NAMES,
    consent_flag,
    normalize_ids,
    parse_token,
)
from assentry.operators.clean import extract_token_lists
from tests.awkward import EDGE_CASE_TOKENS
from tests.builders import (
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    event,
    raw_table,
    table,
    token,
)

TOKENS_WITH_CONSENT = [
    CONSENT_TOKEN,
    '{"purposes":{"enabled":["a"],"disabled":[]}}',
    '{"purposes":{"enabled":[null]}}',
    '{"purposes":{"enabled":[1]}}',
    '{"purposes":{"enabled":["a"]}} trailing text',
    '{"purposes":{"enabled":[]},"purposes":{"enabled":["a"]}}',
    '{"vendors":7,"purposes":{"enabled":["a"],"disabled":"x"}}',
]
TOKENS_WITHOUT_CONSENT = [
    NO_CONSENT_TOKEN,
    None,
    "",
    "{}",
    "not json",
    token([], ["v1"], ["a"]),
    '{"purposes":{"enabled":null}}',
    '{"purposes":{"enabled":"x"}}',
    '{"Purposes":{"enabled":["a"]}}',
    '{"purposes":{"enabled":["a"]}',
    '[{"purposes":{"enabled":["a"]}}]',
    '{"purposes":{"enabled":["a"]},"purposes":{"enabled":[]}}',
    '{"purposes":{"enabled":["a"]},"purposes":5}',
    '{"purposes":{"enabled":["a"],"enabled":"x"}}',
    '{"purposes":{"enabled":["a"]},"vendors":{"enabled":[tru]}}',
]


def evaluate(spark, tokens, column_fn) -> dict:
    df = table(spark, [(text,) for text in tokens], "token string")
    return dict(df.select("token", column_fn(F.col("token"))).collect())


def parse_lists_with_json_module(text: str | None) -> tuple:
    try:
        parsed, _ = json.JSONDecoder().raw_decode((text or "").lstrip())
    except ValueError:
        parsed = None

    def stringify(element):
        is_null_or_string = element is None or isinstance(element, str)
        return (
            element if is_null_or_string else json.dumps(element, separators=(",", ":"))
        )

    def extract_list(name: str):
        node = parsed
        for key in name.split("_"):
            node = node.get(key) if isinstance(node, dict) else None
        return list(map(stringify, node)) if isinstance(node, list) else None

    return tuple(map(extract_list, TOKEN_LIST_NAMES))


def make_corrupted_tokens(count: int) -> list[str]:
    """Fuzz valid tokens with small insertions and deletions that deviate from the standard format."""
    rng = random.Random(5)
    fragments = [
        "",
        "",
        '"',
        ",",
        "[",
        "]",
        "{",
        "}",
        " ",
        "7",
        "é",
        "null",
        '"x"',
        "[]",
        '\\"',
    ]
    tokens = []
    for _ in range(count):
        id_lists = [rng.sample(["a", "b-1", "c.d"], rng.randrange(3)) for _ in range(4)]
        text = token(*id_lists)
        position = rng.randrange(len(text) + 1)
        tokens.append(
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.randrange(4) :]
        )
    return tokens


def test_consent_flag_by_token_structure(spark):
    flags = evaluate(spark, TOKENS_WITH_CONSENT + TOKENS_WITHOUT_CONSENT, consent_flag)
    assert flags == dict.fromkeys(TOKENS_WITH_CONSENT, 1) | dict.fromkeys(
        TOKENS_WITHOUT_CONSENT, 0
    )


def test_token_lists_and_consent_flag_match_strict_json_parser(spark):
    tokens = (
        TOKENS_WITH_CONSENT
        + TOKENS_WITHOUT_CONSENT
        + EDGE_CASE_TOKENS
        + make_corrupted_tokens(4000)
    )
    raw_df = raw_table(spark, [event(id=text, token=text) for text in tokens])
    lists_by_token = {
        text: id_lists for text, _, *id_lists in extract_token_lists(raw_df).collect()
    }
    flags = evaluate(spark, tokens, consent_flag)
    for text in tokens:
        expected = dict(zip(TOKEN_LIST_NAMES, parse_lists_with_json_module(text)))
        assert dict(zip(TOKEN_LIST_NAMES, lists_by_token[text])) == expected, text
        assert flags[text] == bool(expected["purposes_enabled"]), text


def test_parses_long_lists_and_values_without_truncation(spark):
    vendors = [f"v{i}" for i in range(50_000)]
    standard_token = token(["last"], vendors)
    padded_token = json.dumps({"note": 'x\\"' * 100_000, **json.loads(standard_token)})
    lists_by_token = evaluate(
        spark,
        [standard_token, padded_token],
        lambda col: parse_token(col, *TOKEN_LIST_NAMES),
    )
    assert [tuple(parsed) for parsed in lists_by_token.values()] == [
        (vendors, [], ["last"], [])
    ] * 2


def test_normalize_ids_sorts_and_removes_nulls_and_duplicates(spark):
    df = table(spark, [(["b", None, "a", "b", ""],), (None,)], "ids array<string>")
    assert [row[0] for row in df.select(normalize_ids("ids")).collect()] == [
        ["", "a", "b"],
        [],
    ]
