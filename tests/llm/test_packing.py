"""Tests for packing plans and the text-to-sequence round trip. All texts are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_documents,
    place_pieces,
)
from postpulse.llm.packing_plan import PieceInventory, best_fit, plan_sequences
from tests.llm.corpus import TextGenerator, documents
from tests.support import rows


def count_sequences(plan):
    return sum(pattern.copies for pattern in plan)


def naive_best_fit(counts, capacity):
    free_capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        free_capacity = min(
            (
                free_capacity
                for free_capacity in free_capacities
                if free_capacity >= length
            ),
            default=capacity,
        )
        if free_capacity < capacity:
            free_capacities.remove(free_capacity)
        free_capacities.append(free_capacity - length)
    return sorted(free_capacities)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
@settings(deadline=None)
def test_plan_uses_each_piece_once_within_capacity(counts):
    plan = plan_sequences(counts, 30)
    assert (
        Counter(length for lengths, copies in plan for length in lengths * copies)
        == counts
    )
    assert all(sum(lengths) <= 30 and copies > 0 for lengths, copies in plan)
    free_capacities = [
        30 - sum(lengths)
        for lengths, copies in best_fit(counts, 30)
        for _ in range(copies)
    ]
    assert sorted(free_capacities) == naive_best_fit(counts, 30)


def test_complement_uses_only_available_pieces():
    inventory = PieceInventory({60: 1, 20: 1, 15: 2, 10: 1}, 100)
    assert inventory.complement(35, (60,)) == (20, 15)
    assert inventory.complement(40, (60,)) == (15, 15, 10)
    assert inventory.complement(40, (15,)) is None
    assert inventory.complement(60, (60,)) is None


def test_exact_complements_are_optimal_where_best_fit_is_not():
    counts = {51: 6_000_000, 27: 6_000_000, 26: 6_000_000, 23: 12_000_000}
    assert count_sequences(best_fit(counts, 100)) == 11_000_000
    assert count_sequences(plan_sequences(counts, 100)) == 9_000_000


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_packing_round_trip_preserves_all_token_ids(
    spark, vocabulary, plain_ids, id_bytes
):
    generator = TextGenerator(1)
    texts = [generator.text(generator.randint(1, 30)) for _ in range(150)]
    texts += [None, "", " a" * 63, " a" * 64, generator.text(9000)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), vocabulary, 64, id_bytes
    ).cache()
    pieces = packed_df.collect()
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, f"<u{id_bytes}")
        for row in sequence_rows
    }
    packed_df.unpersist()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            piece.length == 64 or piece.piece == 0
        )
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: plain_ids(text) + [2] for doc_id, text in enumerate(texts)
    }
    total_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.02 * total_tokens / 64
    )


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    packed_df = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, "a")]), vocabulary
    )
    assert rows(packed_df.select("sequence_id", "offset")) == [(0, 0), (0, 2), (0, 4)]
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()


def test_placement_of_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id < 600, 3L, 4L) AS length", "7 AS offset"
    )
    packed_df = place_pieces(pieces_df, 10, lane_pieces=20)
    assert rows(packed_df) == rows(
        place_pieces(pieces_df.repartition(5), 10, lane_pieces=20)
    )
    assert Counter(rows(packed_df.select("sequence_id", "offset"))) == {
        (sequence_id, offset): 1 for sequence_id in range(300) for offset in (0, 4, 7)
    }


def test_rejects_out_of_range_lengths_and_token_ids(spark, vocabulary):
    with pytest.raises(ValueError, match="no length between"):
        place_pieces(
            spark.range(12).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 10
        )
    with pytest.raises(ValueError, match="cannot be stored"):
        split_documents(documents(spark, []), vocabulary, end_id=70_000, id_bytes=2)
