import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assentry.llm import queries
from assentry.llm.packing import pack, plan_slots, assemble_sequences
from assentry.llm.token_pieces import CachingEncoder, resolve_tokenizer_path
from assentry.workspace import materialize, session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    read_table_as_dict,
)
from tests.task_loads import measure_shuffle_rows_per_task


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILENAME)


def reference_chunks(path, rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(path))
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes())
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    checksum,
                    token_ids[start:end],
                )
            )
    return chunks


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def get_contiguous_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length), asserting contiguity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = []
    ranks_by_length = defaultdict(list)
    for slots in plan_slots(histogram, 20):
        for i, rank in enumerate(range(slots.first_rank, slots.end_rank)):
            sequence_index, slot_index = divmod(i, slots.each)
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks_by_length[slots.length].append(rank)
    assert ranks_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }
    assert get_contiguous_sequence_lengths(placements) == best_fit_decreasing(
        list(Counter(histogram).elements()), 20
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(1)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(plan_slots(histogram, 1024)) < 10_000


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("assentry.llm.token_pieces._REMEMBERED_WORDS", 3000)
    fragments = [
        *" \n\t\r.,'!a1é😀  \x85\x1c\x00",
        "  ",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    path = resolve_tokenizer_path(name)
    encoder = CachingEncoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)
        ]
        token_ids, token_counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (token_ids.tolist(), token_counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_round_trips_edge_case_rows_and_documents_at_capacity(spark, tokenizer_path):
    boundary_rows = [
        (count, " a" * count, "aa", "web") for count in (62, 63, 64, 127, 128)
    ]
    packed_df = pack(
        make_edge_case_documents(spark, boundary_rows),
        tokenizer_path,
        capacity=64,
        end_id=2,
    )
    expected = reference_chunks(tokenizer_path, [*boundary_rows, *EDGE_CASE_ROWS], 64)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = [
        (doc_id, row.ids[start:end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


def test_empty_input(spark, tokenizer_path):
    assert (
        pack(make_documents(spark, []), tokenizer_path, capacity=8, end_id=2).collect()
        == []
    )


def test_sample_dataset_matches_sequential_packing(spark, sample_dir, tokenizer_path):
    rows = [
        tuple(row.values())
        for row in read_table_as_dict(sample_dir, "documents").values()
    ]
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_chunks(tokenizer_path, rows, 1024)
    assert_same_rows(
        [row[:5] for row in packed_rows], [chunk[:5] for chunk in expected]
    )
    sequence_lengths = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert sequence_lengths == best_fit_decreasing(
        [row.length for row in packed_rows], 1024
    )


def test_skewed_duplicate_rows_are_spread_across_tasks(spark, tmp_path):
    docs = materialize(
        spark.range(10_001).selectExpr("7L AS doc_id", "'one two three' AS text")
    )
    chunks = []

    def collect_chunks() -> None:
        chunks.extend(queries.pack_for_training(docs, with_ids=True).collect())

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        task_rows_by_stage = measure_shuffle_rows_per_task(
            spark, tmp_path, collect_chunks
        )
    assert {(chunk.length, len(chunk.ids)) for chunk in chunks} == {(4, 4)}
    global_offsets = sorted(
        chunk.sequence_id * queries.SEQUENCE_TOKENS + chunk.offset for chunk in chunks
    )
    assert global_offsets == list(range(0, 4 * 10_001, 4))
    assert max(map(max, task_rows_by_stage)) < 5000
