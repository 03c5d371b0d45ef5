from collections import Counter

import corpus_pipeline
from assentry.workspace import materialize
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    read_table_as_dict,
)


def run_pipeline_stages(spark, docs) -> list[list]:
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == input_columns or stage is corpus_pipeline.pack_sequences
        stage_outputs.append(docs.collect())
    return stage_outputs


def test_each_stage_transforms_previous_stage_output(spark):
    footer = "\nRead {} more stories in our newsletter"
    clean_texts = [generate_text(1000 + i, 200) for i in range(120)]
    sources = ["web"] * 100 + ["books"] * 20
    rows = [
        (n, text + footer.format(n), "aa", sources[n])
        for n, text in enumerate(clean_texts)
    ]
    rows += [
        (200, clean_texts[5].replace(" ", "$$ "), "aa", "web"),
        (201, clean_texts[6], "aa", "web"),
    ]
    rows += [(202, replace_random_words(clean_texts[7], 1, 2), "aa", "books")]
    docs = make_edge_case_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    filtered, stripped, deduplicated, mixed, packed = run_pipeline_stages(spark, docs)

    expected = [*range(120), 201, 202, -5, -6, -7, -7, None]
    assert Counter(row.doc_id for row in filtered) == Counter(expected)
    assert [row.doc_id for row in stripped if "newsletter" in row.text] == [0]
    assert len(stripped) == len(filtered) and all(
        row.n_chars == len(row.text) for row in stripped
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(120), -5, -6, -7, None]
    )
    sources = Counter(row.source for row in mixed)
    assert (sources["books"], sources[None]) == (20, 1) and 60 < sources["web"] < 75
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}


def test_empty_input(spark):
    assert run_pipeline_stages(spark, make_documents(spark, [])) == [[]] * 5


def test_removes_low_quality_and_duplicate_documents_from_sample_dataset(
    spark, sample_dir
):
    docs = read_table_as_dict(sample_dir, "documents")
    labels = read_table_as_dict(sample_dir, "labels")
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert (
        len({docs[doc_id]["text"] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(docs)
    )
    assert all(labels[doc_id]["quality"] for doc_id in packed_ids & labels.keys())
