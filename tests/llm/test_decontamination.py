"""Tests for greedy string tiling using a naive reference and injected benchmark items. All texts are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.core.hashing import mix64
from postpulse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_tiles,
)
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def naive_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start, doc_start):
        pairs = list(zip(item[item_start:], doc[doc_start:]))
        return next(
            (
                n
                for n, (item_word, doc_word) in enumerate(pairs)
                if item_word is None or item_word != doc_word
            ),
            len(pairs),
        )

    while True:
        matches = [
            (-get_match_length(item_start, doc_start), item_start, doc_start)
            for item_start in range(len(item))
            for doc_start in range(len(doc))
        ]
        neg_length, item_start, doc_start = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return sorted(tiles)
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_naive_implementation(item, doc, min_match):
    actual = greedy_tiles(
        mix64(np.array(item, np.uint64)), mix64(np.array(doc, np.uint64)), min_match
    )
    assert sorted(actual) == naive_greedy_tiling(item, doc, min_match)


@pytest.mark.parametrize("common_seed_uses", [1, 8])
def test_contamination_join_matches_brute_force(spark, monkeypatch, common_seed_uses):
    monkeypatch.setattr(
        "postpulse.llm.decontamination.COMMON_SEED_USES", common_seed_uses
    )
    generator = TextGenerator(1)
    items = [generator.choices("abcd", k=generator.randint(4, 14)) for _ in range(12)]
    items += [[*"abab", *generator.choices("abcd", k=8)] for _ in range(9)]
    texts = [generator.choices("abcde", k=generator.randint(0, 60)) for _ in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = naive_greedy_tiling(item, text, 4)
            if 2 * (n_matched := sum(length for _, _, length in tiles)) >= len(item):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        n_matched / len(item),
                        len(item),
                        n_matched,
                        tiles,
                    )
                )
    benchmark_df = make_df(spark, ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    assert_rows_equal(
        find_contamination(
            documents(spark, enumerate(map(" ".join, texts))), benchmark_df
        ),
        expected,
    )
    assert 20 < len(expected) < 200


def test_detects_reordered_and_reformatted_items_and_keeps_clean_documents(spark):
    generator = TextGenerator(2)
    parts = [generator.text(8) for _ in range(4)]
    item = " ".join(parts)
    texts = [
        (1, f"{generator.text(50_000)} {item}"),
        (2, f" {generator.text(30)} ".join(reversed(parts))),
        (3, item.replace(" ", ",\n").replace("a", "A")),
        (4, f"{parts[0]} {parts[2]}"),
        (4, f"{parts[0]} {parts[2]}"),
        (5, f"{parts[0]} " * 9),
        (6, " ".join(sorted(item.split()))),
        (7, None),
        (8, ""),
        (9, "too short"),
        (None, item),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = with_conflicting_columns(
        make_df(
            spark,
            ITEMS_SCHEMA,
            (None, item),
            (None, item),
            (1, None),
            (2, ""),
            (3, "too short"),
        )
    )
    matches_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "item_id", "coverage", "size(tiles)"
    )
    assert_rows_equal(
        matches_df,
        [(1, None, 1.0, 1), (2, None, 1.0, 4), (3, None, 1.0, 1), (4, None, 0.5, 2)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), texts[5:])


def test_empty_documents_or_benchmark_yield_no_matches(spark):
    rows = [(1, "one two three four")]
    assert find_contamination(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, *rows)
    ).isEmpty()
