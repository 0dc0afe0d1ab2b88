"""Tests for the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from postpulse.llm.core import linking
from postpulse.llm.core.hashing import mix64
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.jaccard_join import (
    Segmented,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tests.llm.corpus import (
    TextGenerator,
    find_connected_components,
    documents,
    is_similar,
    extract_shingles,
)
from tests.support import assert_rows_equal

EMPTY_COSTS = pd.Series(np.empty(0, np.int64), np.empty(0, np.int64))


def build_segmented_set(elements, threshold):
    return Segmented.of(
        Ragged.of_lengths(
            np.sort(mix64(np.array(elements, np.uint64))), [len(elements)]
        ),
        threshold,
    )


def expected_rows(texts, threshold_pct=75, width=5):
    shingles_by_id = {doc_id: extract_shingles(text, width) for doc_id, text in texts}
    return [
        (doc_id, len(shingles_by_id[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            shingles_by_id, threshold_pct
        ).items()
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_probe_allocation_has_no_false_negatives_at_threshold(threshold):
    rng, n_two_unit_segments = random.Random(0), 0
    for _ in range(400):
        union = rng.sample(range(1, 10**9), rng.randint(1, 80))
        n_differing = int(len(union) * (1 - threshold))
        n_dropped = rng.randint(0, n_differing // 2)
        larger_set = build_segmented_set(union[n_dropped:], threshold)
        index_keys = (
            build_segmented_set(
                union[: len(union) - n_differing + n_dropped], threshold
            )
            .index_keys()
            .values
        )
        # These costs bias the allocation away from the segments that the two sets share.
        adversarial_costs = pd.Series(
            rng.choices([5, 50], k=len(index_keys)), index_keys.view(np.int64)
        )
        for costs in (EMPTY_COSTS, adversarial_costs):
            allocation = larger_set.allocate(costs)
            n_two_unit_segments += (allocation == 2).sum()
            assert np.isin(larger_set.probe_keys(allocation).values, index_keys).any()
    assert n_two_unit_segments or threshold == 1


def test_probe_allocation_avoids_hot_keys():
    segmented = build_segmented_set(range(1, 101), Fraction(3, 4))
    hot_keys = segmented.parts().values[::2]
    probes = segmented.probe_keys(
        segmented.allocate(pd.Series(1000, hot_keys.view(np.int64)))
    )
    assert not np.isin(probes.values, hot_keys).any()


def generate_varied_corpus():
    generator, texts = TextGenerator(2), []
    for _ in range(40):
        original = generator.text(generator.randint(3, 300))
        texts += [original] + [
            generator.altered(original, generator.randint(0, 8)) for _ in range(3)
        ]
    words = generator.words(400)
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(words[:length]) for length in range(20, 70, 3)]
    boilerplate = generator.text(40)
    texts += [
        f"{boilerplate}\n{generator.text(generator.randint(1, 20))}" for _ in range(60)
    ]
    generator.shuffle(texts)
    return list(enumerate(texts, -50))


@pytest.mark.parametrize("percent, width", [(75, 5), (40, 2)])
def test_components_match_brute_force(spark, percent, width):
    texts = generate_varied_corpus()
    assert_rows_equal(
        jaccard_components(documents(spark, texts), percent / 100, width),
        expected_rows(texts, percent, width),
    )


def test_link_counts_match_brute_force_across_blocks_and_edge_cases(spark):
    texts = generate_varied_corpus()
    edge_cases = [
        None,
        None,
        "",
        "a b c d e f g h",
        "a b c d e f g",
        "x " * 50_000,
        "x x x x x",
    ]
    texts += enumerate([text for _, text in texts[:40]] * 2 + edge_cases, 1000)
    shingles_by_id = {doc_id: extract_shingles(text) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            size,
            component_id,
            sum(
                is_similar(shingles_by_id[doc_id], shingles_by_id[other_id])
                for other_id in shingles_by_id
                if other_id != doc_id
            ),
        )
        for doc_id, size, component_id in expected_rows(texts)
    ]
    docs_df = documents(spark, [*texts, *texts[:9], (None, texts[0][1])])
    assert_rows_equal(jaccard_links(docs_df, block_weight=3000), expected)


def test_resolves_large_cluster_with_outliers_across_blocks(spark):
    generator = TextGenerator(3)
    original = generator.text(120)
    texts = [generator.altered(original, generator.randint(0, 6)) for _ in range(200)]
    texts = list(
        enumerate(texts + [generator.altered(text, 2) for text in texts[:100]])
    )
    expected = expected_rows(texts)
    assert len({component_id for _, _, component_id in expected}) > 20
    assert_rows_equal(
        jaccard_components(documents(spark, texts), block_weight=6000), expected
    )


@pytest.mark.parametrize("n_copied, most_seekers", [(0, 1), (100, 10)])
def test_shared_template_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, n_copied, most_seekers
):
    generator = TextGenerator(5)
    original_crossing_tiles = linking._crossing_tiles
    probe_ids = set()
    template = generator.text(84)
    texts = list(
        enumerate(
            [
                f"{template} page{doc_id} {generator.text(19 + doc_id % 12)}"
                for doc_id in range(300)
            ]
        )
    )
    texts += [(300, template)] + [
        (400 + doc_id, f"{text} again") for doc_id, text in texts[:n_copied]
    ]

    def spy_crossing_tiles(members, block_weight):
        probe_ids.update(row.id for row in members.where("seeks").collect())
        return original_crossing_tiles(members, block_weight)

    monkeypatch.setattr(linking, "_crossing_tiles", spy_crossing_tiles)
    assert_rows_equal(
        jaccard_components(documents(spark, texts), block_weight=6000),
        expected_rows(texts),
    )
    assert 300 in probe_ids and len(probe_ids) <= most_seekers


def test_handles_edge_case_rows(spark):
    long_text = TextGenerator(4).text(60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g",
    ]
    texts = list(
        enumerate([*texts, "x " * 500, "x x x x x", long_text, long_text + " more"])
    )
    docs_df = documents(spark, [*texts, *texts, (None, "a b"), (4, "A")])
    assert_rows_equal(jaccard_components(docs_df), expected_rows(texts))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, 0, 1, 2, 3, 4, 6, 7, 8, 9, 11, 13)],
    )


@pytest.mark.parametrize("join", [jaccard_components, jaccard_links])
def test_handles_empty_input(spark, join):
    assert join(documents(spark, [])).isEmpty()
