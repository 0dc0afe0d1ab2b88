"""Tests for the ML models using held-out data, closed-form solutions and synthetic texts with known structure."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest

from postpulse.learning import classifier
from postpulse.learning.forecast import forecast_arrivals
from postpulse.learning.related_terms import find_nearest_terms
from postpulse.learning.themes import discover_themes
from postpulse.learning.word_weights import learn_word_weights
from postpulse.operators.topics import TopicTable
from postpulse.plans import learned
from postpulse.schemas import MESSAGES, STATUSES, TOPIC_PHRASES
from postpulse.session import overridden
from postpulse.sources import workspace
from tests import plain
from tests.odd_tables import write_tables
from tests.support import (
    HOUR,
    assert_rows_equal,
    at,
    data_dir,
    make_df,
    ms,
    make_posts_df,
    rows,
    fetch_sql_rows,
)

TARGETS = {"negative": -1, "neutral": 0, "positive": 1}


def fit_ridge_weights(examples):
    valid_examples = [
        (text, label.lower())
        for text, label in examples
        if text is not None and str(label).lower() in TARGETS
    ]
    token_sets = [
        {token for token in plain.tokens(text) if len(token) > 1}
        for text, _ in valid_examples
    ]
    vocabulary = [
        word
        for word, n in Counter(word for tokens in token_sets for word in tokens).items()
        if n >= 5
    ]
    features = np.array(
        [[word in tokens for word in vocabulary] for tokens in token_sets], float
    )
    features -= features.mean(axis=0)
    penalty = 0.001 * len(valid_examples) * np.eye(len(vocabulary))
    weights = np.linalg.solve(
        features.T @ features + penalty,
        features.T @ [TARGETS[label] for _, label in valid_examples],
    )
    return dict(zip(vocabulary, weights))


def test_classifier_beats_majority_baseline_on_held_out_data(spark):
    predictions = learned.sentiment_classifier(spark, data_dir("sf0.01")).collect()
    majority_count = max(Counter(row.actual for row in predictions).values())
    assert sum(
        row.actual == row.predicted for row in predictions
    ) - majority_count > 0.2 * len(predictions)
    assert {row.predicted for row in predictions} == set(TARGETS)
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)


def test_classifier_excludes_last_week_from_training(spark, folder):
    label_by_word = {"yay": "Positive", "ugh": "Negative"}
    train_rows = [
        (at(-1), at(0), f"{word} x{i}", label)
        for i in range(4)
        for word, label in label_by_word.items()
    ]
    holdout_rows = [
        (at(0), at(0), "yay new", label) for label in ("Neutral", "NEGATIVE", "Mixed")
    ]
    holdout_rows += [
        (at(1), at(0), "ugh x0", "Negative"),
        (at(1), at(0), "", "Neutral"),
        (at(168 * HOUR), at(0), None, None),
    ]
    predictions_df = classifier.train_and_test(
        make_df(spark, STATUSES, *train_rows, *holdout_rows), folder / "model"
    )
    assert_rows_equal(
        predictions_df.drop("confidence"),
        [("yay new", "negative", "positive"), ("", "neutral", "negative")],
    )


def test_word_weights_match_closed_form_ridge_solution(spark):
    actual = learned.learned_lexicon(spark, data_dir("sf0.01")).collect()
    expected = fit_ridge_weights(
        fetch_sql_rows(
            "SELECT status, sentiment FROM stored_statuses", data_dir("sf0.01")
        )
    )
    assert {row.word: row.weight for row in actual} == pytest.approx(
        expected, abs=0.003
    )
    lexicon_words = {
        word
        for (word,) in fetch_sql_rows("SELECT word FROM lexicon", data_dir("sf0.01"))
    }
    assert {
        row.word for row in actual if row.in_lexicon
    } == lexicon_words & expected.keys()


def test_tail_word_weights_converge_to_same_solution_with_single_state_copy(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: folder)
    rng = random.Random(8)
    examples = [
        (rng.choice(["aa", "aa bb", "bb cc", "", None]), rng.choice([*TARGETS, None]))
        for _ in range(30_000)
    ]
    examples += [
        (f"aa rare{i % 5} rare{i % 7}", "Positive" if i % 5 else "Negative")
        for i in range(35)
    ]
    statuses_df = make_df(spark, STATUSES, *[(at(0), at(0), *row) for row in examples])
    actual = dict(
        rows(learn_word_weights(statuses_df, head_words=3).select("word", "weight"))
    )
    assert actual == pytest.approx(fit_ridge_weights(examples), abs=0.003)
    assert len((folder / folder.names()[0]).names()) == 6


def test_forecast_beats_mean_baseline(spark):
    backtest_rows = sorted(learned.arrival_forecast(spark, data_dir("sf0.1")).collect())
    hourly_counts_sql = (
        "SELECT epoch_ms(arrived_at) // 3600000, count(*) FROM messages GROUP BY 1"
    )
    counts = dict(fetch_sql_rows(hourly_counts_sql, data_dir("sf0.1")))
    series = [counts.get(hour, 0) for hour in range(min(counts), max(counts) + 1)]
    assert [row.actual for row in backtest_rows] == series[-48:]
    baseline_error = statistics.median(
        abs(n - statistics.mean(series[:-48])) for n in series[-48:]
    )
    assert (
        statistics.median(abs(row.actual - row.predicted) for row in backtest_rows)
        < 0.4 * baseline_error
    )
    forecast_rows = sorted(learned.arrival_outlook(spark, data_dir("sf0.1")).collect())
    assert [row.hour_ms - backtest_rows[-1].hour_ms for row in forecast_rows] == [
        step * HOUR * 1000 for step in range(1, 49)
    ]


def test_forecast_uses_only_earlier_hours(spark):
    def backtest(*hours):
        messages_df = make_df(
            spark,
            MESSAGES,
            *[(i, at(hour * HOUR), None) for i, hour in enumerate(hours)],
        )
        return forecast_arrivals(messages_df, hours=2, backtest=True)

    assert_rows_equal(
        backtest(1, 1, *[25] * 9), [(ms(24 * HOUR), 0, 0.0), (ms(25 * HOUR), 9, 2.0)]
    )
    assert_rows_equal(backtest(25), [(ms(24 * HOUR), 0, 0.0), (ms(25 * HOUR), 1, 0.0)])


def make_synthetic_posts():
    rng = random.Random(9)

    def generate_texts(prefix, count, *phrases):
        words = [f"{prefix}{i}" for i in range(12)]
        return [
            " ".join([*rng.sample(words, 3), rng.choice(phrases)]) for _ in range(count)
        ]

    complaints = generate_texts("bill", 300, "refund", "payback") + generate_texts(
        "net", 200, "service outage", "blackout"
    )
    return complaints + generate_texts("fun", 100, "love")


def test_recovers_synthetic_themes(spark, stop_words, lexicon):
    posts_df = make_posts_df(spark, *make_synthetic_posts(), "", None, "unheard words")
    themes = sorted(
        discover_themes(
            posts_df.union(posts_df.limit(9)), stop_words, lexicon, k=3, n_terms=20
        ).collect()
    )
    expected_sizes = [(0, 2, 0), (1, 300, 0), (2, 200, 0), (3, 100, 100)]
    assert [
        (row.theme, row.n_posts, row.n_positive) for row in themes
    ] == expected_sizes
    assert themes[0].top_terms == [] and set(themes[3].top_terms) == {
        f"fun{i}" for i in range(12)
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_recovers_overlapping_themes_across_seeds(spark, stop_words, lexicon, seed):
    rng = random.Random(10)
    vocabularies = [
        [f"w{(12 * theme + i) % 48}" for i in range(16)] for theme in range(4)
    ]
    texts = [
        " ".join(rng.sample(words, 6))
        for words, n in zip(vocabularies, (400, 300, 200, 150))
        for _ in range(n)
    ]
    themes_df = discover_themes(
        make_posts_df(spark, *texts),
        stop_words,
        lexicon,
        k=4,
        n_terms=16,
        max_share=1,
        seed=seed,
    )
    assert [set(row.top_terms) for row in sorted(themes_df.collect())] == list(
        map(set, vocabularies)
    )


def count_shuffled_rows(node):
    """Count the shuffle records written by an executed plan, excluding its cached inputs."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_iteration_shuffles_terms_not_texts_when_broadcast_is_disabled(
    spark, stop_words, lexicon, monkeypatch
):
    shuffled_row_counts = []
    original_advance = workspace.IterationCheckpointer.advance

    def advance_and_record_shuffle(checkpointer, state_df, **aggregates):
        state_df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(state_df._jdf.queryExecution().executedPlan())
        )
        return original_advance(checkpointer, state_df, **aggregates)

    monkeypatch.setattr(
        workspace.IterationCheckpointer, "advance", advance_and_record_shuffle
    )
    rng = random.Random(11)
    vocabularies = [[f"{prefix}{i}" for i in range(20)] for prefix in ("bill", "net")]
    texts = [
        " ".join(rng.sample(words, 8))
        for words, n in zip(vocabularies, (4000, 2000))
        for _ in range(n)
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        themes_df = discover_themes(
            make_posts_df(spark, *texts),
            stop_words,
            lexicon,
            k=2,
            n_terms=20,
            max_share=1,
        )
        assert [set(row.top_terms) for row in sorted(themes_df.collect())] == list(
            map(set, vocabularies)
        )
    assert (
        0
        < min(shuffled_row_counts)
        <= max(shuffled_row_counts)
        <= 5 * 40 * spark.sparkContext.defaultParallelism
    )


def test_themes_are_unchanged_with_small_block_and_slice_sizes(
    spark, stop_words, lexicon, monkeypatch
):
    for name, size in {
        "BLOCK_USES": 150,
        "TEXTS_PER_SLICE": 7,
        "RARE_TEXTS": 50,
    }.items():
        monkeypatch.setattr(f"postpulse.learning.themes.{name}", size)
    posts_df = make_posts_df(spark, *make_synthetic_posts())
    themes = sorted(
        discover_themes(posts_df, stop_words, lexicon, k=3, n_terms=20).collect()
    )
    assert [(row.theme, row.n_posts, row.n_positive) for row in themes] == [
        (1, 300, 0),
        (2, 200, 0),
        (3, 100, 100),
    ]
    assert set(themes[2].top_terms) == {f"fun{i}" for i in range(12)}


def test_theme_sizes_sum_to_count_of_posts_with_text_in_any_language(spark):
    total_df = learned.theme_discovery(spark, data_dir("sf0.001")).selectExpr(
        "sum(n_posts)"
    )
    assert_rows_equal(
        total_df,
        fetch_sql_rows(
            "SELECT count(DISTINCT post_id) FROM posts WHERE text NOT NULL",
            data_dir("sf0.001"),
        ),
    )


def test_shrinkage_favours_terms_with_more_shared_contexts(spark, stop_words):
    def make_context_texts(term, context_words):
        return [
            text
            for word in context_words
            for text in (f"{term} {word}", f"{word} {term}")
        ]

    shared_contexts = [f"near{i}" for i in range(6)]
    unique_contexts = [f"far{i}" for i in range(40)]
    texts = (
        make_context_texts("refund", [*shared_contexts, "odd"])
        + make_context_texts("fluke", ["odd"])
        + make_context_texts("payback", shared_contexts + unique_contexts)
    )
    posts_df = make_posts_df(spark, *texts, *[f"x{i} y{i}" for i in range(2000)])
    topics = TopicTable(make_df(spark, TOPIC_PHRASES, ("acme", "refund")))
    for shrinkage, expected in [(0, ("fluke", 1)), (10, ("payback", 6))]:
        assert rows(
            find_nearest_terms(
                posts_df, topics, stop_words, k=1, doubt=shrinkage
            ).select("term", "n_contexts")
        ) == [expected]


def test_nearest_term_to_phrase_is_its_synonym(spark, stop_words):
    phrases = [
        ("acme", "refund"),
        ("acme", "service outage"),
        ("acme", "unheard"),
        ("acme", "the"),
    ]
    topics = TopicTable(make_df(spark, TOPIC_PHRASES, *phrases, phrases[0]))
    nearest_df = find_nearest_terms(
        make_posts_df(spark, *make_synthetic_posts(), "", None), topics, stop_words, k=2
    )
    assert (
        nearest_df.count()
        == nearest_df.select("phrase", "term").distinct().count()
        == 4
    )
    top_ranked_df = nearest_df.filter("place = 1").select("phrase", "term")
    assert_rows_equal(
        top_ranked_df, [("refund", "payback"), ("service outage", "blackout")]
    )


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_classifier",
        "learned_lexicon",
        "arrival_forecast",
        "theme_discovery",
        "related_terms",
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, name):
    assert getattr(learned, name)(spark, write_tables(tmp_path, {})).collect() == []
