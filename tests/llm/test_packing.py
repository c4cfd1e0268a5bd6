"""Test that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderlake.llm import jobs, packing
from orderlake.llm.bpe import unpack_ids
from orderlake.llm.packing_plan import pack_best_fit, plan_sequences
from orderlake.llm.tokenizer import pack_ids
from tests.helpers import collect_rows
from tests.llm.corpora import create_df


def build_histogram(counts: dict[int, int], capacity: int) -> list[int]:
    return [counts.get(length, 0) for length in range(capacity + 1)]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Return the sequence count, asserting contiguous IDs and offsets and no capacity overflow."""
    sequence_lengths = defaultdict(int)
    placements = collect_rows(packed_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements.elements()):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("scale", [1, 30, 10**10])
@pytest.mark.parametrize(
    "lengths", [range(1, 129), range(1, 20), range(30, 70), range(65, 129)]
)
def test_plan_meets_demand_exactly_and_is_within_tolerance_of_best_fit(lengths, scale):
    rng = random.Random(3)
    counts = +Counter({length: rng.randint(0, 3 * scale) for length in lengths})
    plan = plan_sequences(build_histogram(counts, 128))
    planned_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert sum(configuration) <= 128
        for length in configuration:
            planned_counts[length] += n_sequences
    assert planned_counts == counts
    assert (
        plan.total()
        <= 1.005 * pack_best_fit(Counter(), build_histogram(counts, 128)).total() + 1
    )


def test_plan_outperforms_best_fit_on_adversarial_demand():
    # 6,000 of (51, 26, 23) and 3,000 of (27, 27, 23, 23) are a perfect packing.
    demand = build_histogram({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert pack_best_fit(Counter(), demand).total() == 11_000
    assert plan_sequences(demand).total() <= 9_045


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = [
        (1, None),
        (2, []),
        (3, [5] * 7),
        (4, [6] * 8),
        (4, [6] * 8),
        (None, [*range(1, 900)]),
    ]
    rows = [(doc_id, None if ids is None else pack_ids(ids)) for doc_id, ids in docs]
    chunks_df = packing.split_into_chunks(
        create_df(spark, rows, "doc_id long, tokens binary", "end"), 8, 0
    )
    assert collect_rows(
        chunks_df.where("doc_id > 0"), "doc_id", "piece", "start", "length"
    ) == Counter(
        [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 8), *[(4, 0, 0, 1), (4, 1, 1, 8)] * 2]
    )
    packed_df = packing.pack_chunks(chunks_df, 8)
    assert validate_and_count_sequences(packed_df, 8) == 116

    sequences_df = packing.assemble_sequences(packed_df).select(
        "sequence_id", unpack_ids("tokens")
    )
    sequences = dict(sequences_df.collect())
    ids_with_eos = {doc_id: [*(ids or []), 0] for doc_id, ids in docs}
    for row in packed_df.collect():
        actual = sequences[row.sequence_id][row.offset :][: row.length]
        assert actual == ids_with_eos[row.doc_id][row.start :][: row.length]


def test_handles_skewed_lengths_duplicates_and_column_name_collisions(spark):
    rows = [(3,)] * 900 + [(i % 10 + 1,) for i in range(100)]
    chunks_df = create_df(
        spark, rows, "length int", "Offset", "row", "copies", "piece_no"
    )
    packed_df = packing.pack_chunks(chunks_df, 10)
    assert collect_rows(packed_df, "length", "copies") == Counter(
        (n, "clash") for (n,) in rows
    )
    assert validate_and_count_sequences(packed_df, 10) <= 356


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert packing.pack_chunks(create_df(spark, [], "length int"), 8).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(
            create_df(spark, [(None,), (0,), (9,), (8,)], "length int"), 8
        )


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.BYTE_VOCABULARY}"
    )
    expected = Counter()
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            checksum = zlib.crc32(pack_ids(ids[start:end]))
            expected[doc["doc_id"], chunk_index, start, end - start, checksum] += 1
    packed_df = jobs.pack_documents(spark, sample)
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        validate_and_count_sequences(packed_df, 2048)
        < sum(row[3] for row in expected) / 2048 + 2
    )
