"""Tests for context-tree weighting against its recursive definition. All texts are synthetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postpulse.llm.language_model import score_texts
from tests.llm.corpus import TextGenerator, documents, folded, words_of
from tests.support import assert_rows_equal


def extract_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\xfe" * depth + folded(text).encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], bit


def weighted_probability(events):
    """Compute the context-tree weighted probability of (context, bit) pairs using exact arithmetic."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def expected_rows(texts, is_held_out, depth):
    events_by_tree = defaultdict(list)
    token_counts = Counter()
    for text in (text for doc_id, text in texts if not is_held_out(doc_id)):
        token_counts.update([*words_of(text), None])
        for tree, *event in extract_bit_contexts(text, depth):
            events_by_tree[tree].append(event)
    train_probabilities = defaultdict(
        lambda: 1,
        {tree: weighted_probability(events) for tree, events in events_by_tree.items()},
    )
    for doc_id, text in texts:
        tokens, smoothed_total = [*words_of(text), None], token_counts.total() + 0.1 * (
            len(token_counts) + 1
        )
        unigram_score = sum(
            math.log10((token_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(
                weighted_probability([*events_by_tree[tree], event])
                / train_probabilities[tree]
            )
            for tree, *event in extract_bit_contexts(text, depth)
        )
        n_known = sum(token in token_counts for token in tokens)
        bits_per_byte = -score * math.log2(10) / (len(folded(text).encode()) + 1)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), n_known, token_counts.total(), unigram_score, score, bits_per_byte


@pytest.mark.parametrize(
    "depth, broadcast_keys", [(0, 1000), (3, 0), (4, 6), (6, 1000)]
)
def test_scores_match_reference_for_each_lookup_strategy(spark, depth, broadcast_keys):
    texts = [
        (1, "abab ab ABAB"),
        (2, "ab ba\nab é"),
        (2, "ab ba\nab é"),
        (3, None),
        (4, "aaaaaaaa"),
    ]
    texts += [(5, "abab ba zz É"), (10, ""), (None, "ab")]
    scores_df = score_texts(
        documents(spark, texts), F.col("doc_id") % 5 == 0, depth, broadcast_keys
    )
    assert_rows_equal(
        scores_df,
        expected_rows(texts, lambda doc_id: doc_id is None or doc_id % 5 == 0, depth),
    )


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    generator = TextGenerator(1)
    vocabulary = generator.words(200)
    held_out_text = " ".join(generator.choices(vocabulary, k=300))
    texts = [
        (1, " ".join(generator.choices(vocabulary, k=400_000))),
        (2, held_out_text),
        (3, "".join(generator.sample(held_out_text, 900))),
    ]
    scores_by_id = {
        row.doc_id: row
        for row in score_texts(documents(spark, texts), F.col("doc_id") > 1).collect()
    }
    assert scores_by_id[1].n_tokens == scores_by_id[1].train_tokens == 400_001
    assert scores_by_id[2].bits_per_byte < 1.6 and scores_by_id[3].bits_per_byte > 6


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    assert_rows_equal(
        score_texts(documents(spark, [(1, "abc")]), F.lit(True)).select(
            "n_known", "bits_per_byte"
        ),
        [(0, 8.0)],
    )
    assert score_texts(documents(spark, []), F.lit(False)).isEmpty()
