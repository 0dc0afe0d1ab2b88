"""Tests for the toxicity classifier on held-out texts. All texts and insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    extract_subwords,
)
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "nincompoop", "scoundrel", "wretchling"]
MISSPELLED_INSULTS = ["blockheadd", "nincompoops", "Scoundrell", "wretchlingz"]


def generate_text_with_insults(generator, insults):
    words = generator.words(generator.randint(40, 150))
    words += generator.choices(insults, k=len(words) // 15) if insults else []
    return " ".join(generator.sample(words, len(words)))


@pytest.fixture(scope="module")
def tables(spark):
    generator = TextGenerator(1)
    texts = [
        (doc_id, generate_text_with_insults(generator, INSULTS * (doc_id % 5 == 0)))
        for doc_id in range(500)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(502)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 1), (10, 0)]
    docs_df = documents(spark, [*texts, texts[0], (501, None), (None, "blockhead")])
    return docs_df, with_conflicting_columns(
        make_df(spark, LABELS_SCHEMA, *labels, *edge_case_labels)
    )


@pytest.fixture(scope="module")
def model(tables):
    return fit_toxicity(*tables)


def predict_probabilities(model, texts):
    return model.probabilities(pa.array([text.encode() for text in texts]))


def test_subwords_include_character_ngrams_and_whole_word():
    word_indices, subword_buckets = extract_subwords(pa.array([b"Cat, cat cats", b""]))
    assert [word_indices[0].tolist(), word_indices[1].tolist()] == [[0, 0, 1], []]
    assert subword_buckets.lengths.tolist() == [3 + 2 + 1 + 1, 4 + 3 + 2 + 1 + 1]
    assert len(set(subword_buckets[0]) & set(subword_buckets[1])) == len(
        [" ca", "cat", " cat"]
    )


@pytest.mark.parametrize("insults", [[], INSULTS, MISSPELLED_INSULTS])
def test_classifies_unseen_texts_and_misspellings(model, insults):
    generator = TextGenerator(2)
    predicted = (
        predict_probabilities(
            model, [generate_text_with_insults(generator, insults) for _ in range(200)]
        )
        >= 0.5
    )
    assert np.mean(predicted == bool(insults)) >= 0.98


def test_score_matches_softmax_of_mean_embedding_logits(model):
    text = f"{TextGenerator(3).text(40)} scoundrel"
    word_indices, subword_buckets = extract_subwords(pa.array([text.encode()]))
    embeddings = dict(zip(model.buckets, model.vectors))
    mean_embedding = np.mean(
        [
            embeddings.get(bucket, 0 * model.vectors[0])
            for bucket in word_indices.expand(subword_buckets).values
        ],
        axis=0,
    )
    exp_logits = np.exp(model.weights @ mean_embedding + model.biases)
    assert predict_probabilities(model, [text])[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_training_on_bounded_sample_is_independent_of_partitioning(tables, model):
    docs_df, labels_df = tables
    config = TrainingConfig(max_examples=200, max_entries=5000, steps=50)
    first_model, second_model = (
        fit_toxicity(docs_df.repartition(n), labels_df.repartition(n), config)
        for n in (1, 5)
    )
    assert np.array_equal(
        first_model.vectors, second_model.vectors
    ) and not np.array_equal(first_model.biases, model.biases)


def test_classifies_edge_case_rows_on_full_text(spark, model):
    generator = TextGenerator(4)
    clean_text = generator.text(400_000)
    toxic_text = " ".join(INSULTS * 10_000)
    texts = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, clean_text),
        (None, "x" * 5000),
        (5, f"{clean_text} {toxic_text}"),
    ]
    docs_df = documents(spark, [*texts, (6, "wretchling"), (6, "wretchling")])
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id"), [(1,), (2,), (3,), (4,), (None,)])
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_model_without_training_examples_predicts_non_toxic(spark, tables):
    docs_df, labels_df = tables
    for untrained_model in (
        fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA)),
        fit_toxicity(documents(spark, []), labels_df),
    ):
        assert 0 < predict_probabilities(untrained_model, INSULTS).max() < 0.5
