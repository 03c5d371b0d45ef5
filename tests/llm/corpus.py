"""Small test corpora. All words and documents are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ta re mo li san dor ven ka pu ne bel ris".split(),
    "bb": "sch ung kei ach ütz ber ein pfl gö zwi".split(),
    "cc": "eau oi tré qué ç ieu llé aux ên jè".split(),
}
# Intermediate and output column names used by the operators, plus one name that needs quoting.
_CONFLICTING_COLUMNS = (
    "row rank count hash text_hash digest node size bucket block slot position selected kept line "
    "words hashes dropped score spans language key check cell number name share length piece a.b"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate text with Zipf-like word frequencies and a few sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word_rng = random.Random(int(2000 ** rng.random()))
        word = "".join(word_rng.choices(SYLLABLES[lang], k=word_rng.randint(1, 3)))
        parts.append(
            word
            + (".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(parts).rstrip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = "".join(rng.choices("xyzw", k=9))
    return " ".join(words)


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples or texts with positional IDs."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "aa", "web")
        for n, row in enumerate(rows)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


LONG_TEXT = generate_text(99, 200_000)
EDGE_CASE_ROWS = [
    (-1, None, "aa", "web"),
    (-2, "", "aa", "web"),
    (-3, " \n\t\n", None, None),
    (-4, "?! 😀 12", "aa", "web"),
    (-5, LONG_TEXT, "aa", "web"),
    (-6, generate_text(-106), None, "web"),
    (-7, generate_text(-10_007), "aa", None),
    (-7, generate_text(-10_007), "aa", None),
    (None, generate_text(-10_008), "aa", "web"),
    (None, None, None, None),
]


def make_edge_case_documents(spark: SparkSession, extra_rows: list = ()) -> DataFrame:
    """Build a corpus with nulls, empty and very long texts, a duplicate and conflicting columns."""
    return with_conflicting_columns(
        make_documents(spark, [*extra_rows, *EDGE_CASE_ROWS])
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def read_table_as_dict(data_dir: str, table_name: str) -> dict[int, dict]:
    """Read a dataset table without Spark and return its rows keyed by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table.to_pylist()))


def reference_connected_components(node_ids, edges) -> dict:
    """Map each node to the smallest ID in its connected component, using a naive algorithm."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
