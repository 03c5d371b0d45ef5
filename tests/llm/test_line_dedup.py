import random
from collections import defaultdict

from assentry.llm import queries
from assentry.llm.line_dedup import (
    TemplateConfig,
    drop_boilerplate,
    generalise,
    find_recurring_templates,
    strip_boilerplate,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_as_dict,
)


def name(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in f"{number:03}")


def test_assigns_line_to_most_similar_template():
    lines = [
        "x a b c d",
        "x a b c e",
        "x p q r s",
        "x p q r d",
        "x a z c d",
        "x p b c s",
    ]
    expected = ["x a b c <*>"] * 2 + ["x p q r <*>"] * 2 + lines[4:]
    assert generalise(lines, 0.7) == expected


def test_generalises_variable_fields_in_oversized_leaf(spark, monkeypatch):
    """A template shared by five lines is found among hundreds of other lines in the same leaf."""
    monkeypatch.setattr("assentry.llm.line_dedup._LINES_PER_PIECE", 20)
    authors = [name(n % 40 if n < 240 else n) for n in range(300)]
    texts = [
        f"Posted by {author} on {n}.3.2024 in News" for n, author in enumerate(authors)
    ]
    texts += [f"Posted by {name(n)} with kind regards always" for n in range(500, 505)]
    texts += [
        "Posted by " + " ".join(name(n + k) for k in range(5)) for n in range(600, 800)
    ]
    assert_same_rows(
        find_recurring_templates(make_documents(spark, texts)),
        [
            ("Posted by <*> on <#> in News", 300, 0),
            ("Posted by <*> with kind regards always", 5, 300),
        ],
    )


def test_finds_templates_among_dissimilar_lines_with_bounded_chunk_size(
    spark, monkeypatch
):
    """Every token is frequent at its position, so frequency alone cannot identify variable fields."""

    def generalise_with_size_check(lines: list[str], similarity: float) -> list[str]:
        assert len(lines) <= 100
        return generalise(lines, similarity)

    monkeypatch.setattr("assentry.llm.line_dedup._LINES_PER_PIECE", 100)
    monkeypatch.setattr(
        "assentry.llm.line_dedup.generalise", generalise_with_size_check
    )
    rng = random.Random(0)
    words = [name(n) for n in range(40)]
    lines = [["Posted", "by", *rng.choices(words, k=10)] for _ in range(3000)]
    templates = [
        " ".join(
            "<*>" if i in wildcard_positions else token
            for i, token in enumerate(lines.pop())
        )
        for wildcard_positions in ([2], [3], [7], [11], [2, 11], [2, 3, 4], [2, 6, 11])
    ]
    texts = [" ".join(line) for line in lines]
    texts += [
        template.replace("<*>", word) for template in templates for word in words[::8]
    ]
    templates_df = find_recurring_templates(make_documents(spark, texts)).select(
        "template", "n_documents"
    )
    assert_same_rows(templates_df, [(template, 5) for template in templates])


def test_strips_same_lines_regardless_of_chunk_size(spark, monkeypatch):
    """Frequent words fill variable fields throughout each line, scattering a template's lines."""
    rng = random.Random(0)
    words = [name(n) for n in range(10)]
    lines = [["Posted", "by", *rng.choices(words, k=16)] for _ in range(600)]
    templates = [
        " ".join(
            "<*>" if i in wildcard_positions else token
            for i, token in enumerate(lines.pop())
        )
        for wildcard_positions in (
            [2, 6, 10, 14],
            [2, 3, 6, 10, 14],
            [2, 3, 6, 7, 10, 14],
        )
    ]
    texts = [
        template.replace("<*>", word) for template in templates for word in words[::2]
    ]
    docs = make_documents(spark, texts + [" ".join(line) for line in lines])
    for lines_per_chunk in (2000, 20):
        monkeypatch.setattr("assentry.llm.line_dedup._LINES_PER_PIECE", lines_per_chunk)
        stripped_df = strip_boilerplate(docs, keep_first=False).filter("n_dropped > 0")
        assert_same_rows(
            stripped_df.select("doc_id"), [(doc_id,) for doc_id in range(10)]
        )


def test_strips_only_frequent_templates_and_preserves_other_lines(spark):
    def make_body_lines(doc_id: int) -> list[str]:
        base_lines = [f"  {generate_text(doc_id, 20)}\r", "", f"{doc_id} {doc_id}"]
        return (
            base_lines
            + ["Seen in four"] * (doc_id < 4)
            + ["Echo echo"] * 9 * (doc_id == 3)
        )

    footer = "Page {0}  of\t9 for {1}"
    texts = [
        "\n".join([footer.format(n, name(n)), *make_body_lines(n), "Seen in five"])
        for n in range(5)
    ]
    expected = [
        (n, "\n".join(make_body_lines(n)), len(make_body_lines(n)) + 2, 2)
        for n in range(5)
    ]
    docs = make_documents(spark, texts)
    assert_same_rows(strip_boilerplate(docs, keep_first=False), expected)
    assert_same_rows(strip_boilerplate(docs), [(0, texts[0], 6, 0), *expected[1:]])


def test_edge_case_rows(spark):
    long_line = generate_text(3, 30_000).replace("\n", " ")
    extra_docs = [f"own\n{LONG_TEXT.splitlines()[-1]}", long_line, long_line]
    extra_docs += [
        (3, f"first\n{long_line}", "aa", "web"),
        (3, "second\nrow", "aa", "web"),
    ]
    docs = make_edge_case_documents(spark, extra_docs)
    cleaned_df = drop_boilerplate(docs, TemplateConfig(min_documents=2))
    assert cleaned_df.columns == docs.columns
    expected = [(0, "own"), (1, long_line), (3, "first"), (3, "second\nrow")]
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        expected + [row[:2] for row in EDGE_CASE_ROWS],
    )


def test_empty_input(spark):
    assert strip_boilerplate(make_documents(spark, [])).collect() == []


def test_strips_repeated_lines_and_retains_most_other_text_in_sample_dataset(
    spark, sample_dir
):
    docs = read_table_as_dict(sample_dir, "documents")
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc in docs.items():
        for line in doc["text"].split("\n"):
            doc_ids_by_line[line].add(doc_id)
    rows_by_id = collect_by_id(queries.stripped_boilerplate(spark, sample_dir))
    allowed_chars = 0
    for doc_id, doc in docs.items():
        lines = doc["text"].split("\n")
        allowed_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[line]) < 5 or min(doc_ids_by_line[line]) == doc_id
        ]
        remaining = iter(allowed_lines)
        assert all(line in remaining for line in rows_by_id[doc_id].text.splitlines())
        allowed_chars += len("\n".join(allowed_lines))
    assert sum(len(row.text) for row in rows_by_id.values()) >= 0.98 * allowed_chars
