"""Tests for sentiment scoring, using synthetic texts and valences."""

import math
import random

import pytest

from postpulse.operators.full_rules import score_with_full_rules
from postpulse.operators.scoring import label_posts, score_distinct, score_sentiment
from postpulse.operators.words import Idioms, Lexicon
from postpulse.plans.text import (
    emphatic_scores,
    sentiment_scores,
    sentiment_scores_full_rules,
)
from postpulse.schemas import IDIOMS
from postpulse.sources.word_lists import build_english_idioms, read_lexicon
from tests import plain
from tests.support import assert_rows_equal, data_dir, make_df, rows

SCORING_CASES = [
    ("slow aa bb cc dd ee ff gg hh", 0.158, 0.842, 0.0, -0.128, "Neutral"),
    ("", 0.0, 0.0, 0.0, 0.0, "Negative"),
    ("a i", 0.0, 0.0, 0.0, 0.0, "Negative"),
    ("GOOD!", 0.0, 0.0, 1.0, 0.4588, "Positive"),
    ("very good", 0.0, 0.233, 0.767, 0.5095, "Positive"),
    ("not good", 0.713, 0.287, 0.0, -0.357, "Negative"),
    ("never very happy", 0.605, 0.395, 0.0, -0.4708, "Negative"),
    ("good but really bad", 0.565, 0.218, 0.218, -0.6357, "Negative"),
    ("good aa bb cc", 0.0, 0.5, 0.5, 0.4588, "Neutral"),
    ("awful aa bb cc", 0.5, 0.5, 0.0, -0.4588, "Negative"),
    ("good awful", 0.5, 0.0, 0.5, 0.0, "Negative"),
    ("love aa bb cc dd ee", 0.0, 0.556, 0.444, 0.6124, "Neutral"),
    ("don't love", 0.0, 0.2, 0.8, 0.6124, "Positive"),
    (None, None, None, None, None, None),
]

# Expected sum of valences and emphasis for each text under the full rule set.
FULL_RULE_SUMS = {
    "it is (good).": 2.0,
    "it is GOOD": 2.733,
    "IT IS GOOD": 2.0,
    "VERY good": 2.0 + 0.293 + 0.733,
    "good!!": 2.0 + 2 * 0.292,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "good?": 2.0,
    "good??": 2.36,
    "good?????": 2.96,
    "plain words!!!": 0.0,
    "late again :(": -1.4,
    "isn't good": 2.0 * -0.74,
    "isn’t\N{NO-BREAK SPACE}good": 2.0 * -0.74,
    "never so good": 2.293 * 1.5,
    "never been this good": 2.0 * 1.25,
    "the least good": 2.0 * -0.74,
    "at least good": 2.0,
    "kind of good": 2.0 - 0.293,
    "sort of bad": -2.5 + 0.293,
    "kind people": 1.9,
    "it is the bomb": 3.0,
    "one bomb": -2.2,
    "bad ass phone": 1.5,
    "good, but bad": 1.0 - 3.75,
}


def make_texts_df(spark, texts):
    return make_df(spark, "text string", *[(text,) for text in texts])


def test_score_sentiment_matches_worked_examples(spark, lexicon):
    assert_rows_equal(
        score_sentiment(
            make_texts_df(spark, [case[0] for case in SCORING_CASES]), "text", lexicon
        ),
        SCORING_CASES,
    )


def test_scoring_overwrites_score_columns_and_preserves_others(spark, lexicon):
    input_df = make_df(
        spark,
        "`the.id` int, entries int, sentiment string, text string",
        (1, 2, "Mixed", "good"),
    )
    rescored = score_sentiment(
        score_sentiment(input_df, "text", lexicon), "text", lexicon
    )
    assert rows(rescored.select("`the.id`", "entries", "sentiment", "pos")) == [
        (1, 2, "Positive", 1.0)
    ]


def generate_random_texts():
    rng = random.Random(3)
    words = [*plain.VALENCES, *plain.MODIFIERS, "but", "aa", "x", "RT"]
    return [
        " ".join(rng.choices(words, k=length)) for length in [*range(12)] * 250 + [1500]
    ]


def test_score_distinct_matches_reference_and_removes_duplicates(spark, lexicon):
    posts = list(enumerate(generate_random_texts()))
    duplicated = make_df(
        spark,
        "post_id bigint, text string",
        *posts,
        *posts[::3],
        *[posts[-1], (-1, None)] * 50,
    )
    expected = [(post_id, *plain.scores(text)) for post_id, text in posts] + [
        (-1, *[None] * 5)
    ]
    assert_rows_equal(score_distinct(duplicated, "text", lexicon), expected)


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inlined", "joined"])
def test_scores_match_exact_arithmetic_reference(spark, lexicon_tables, inline_limit):
    texts = generate_random_texts()
    scored = score_sentiment(
        make_texts_df(spark, [*texts, None]),
        "text",
        Lexicon(*lexicon_tables, inline_limit),
    )
    assert_rows_equal(
        scored, [(text, *plain.scores(text)) for text in texts] + SCORING_CASES[-1:]
    )


def test_label_posts_returns_same_rows_and_labels_for_any_lexicon_size(
    spark, lexicon, large_lexicon
):
    expected = [
        (post_id, text, label)
        for post_id, (text, *_, label) in enumerate([*SCORING_CASES, (None, None)])
    ] * 2
    posts = make_df(
        spark, "post_id bigint, text string", *[row[:2] for row in expected]
    )
    for case_lexicon in (lexicon, large_lexicon):
        assert_rows_equal(label_posts(posts, case_lexicon), expected)


def test_streaming_scoring_is_exact_and_stateless_with_large_lexicon(
    spark, large_lexicon, tmp_path
):
    texts = [*generate_random_texts(), None, None, "slang59999"]
    make_texts_df(spark, texts).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("text string").parquet(str(tmp_path / "in"))
    writer = score_sentiment(stream, "text", large_lexicon).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    expected = [
        (text, *plain.scores(text.replace("slang59999", "love")))
        for text in texts
        if text is not None
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), expected + SCORING_CASES[-1:] * 2
    )


def test_read_lexicon_handles_extra_columns_and_duplicate_words(spark, tmp_path):
    (tmp_path / "lexicon.tsv").write_text(
        'word\tvalence\ngood\t1.5\t0.9\t[1, 2]\ngood\t2.5\n\n":)\t1\n'
    )
    lexicon = read_lexicon(spark, str(tmp_path / "lexicon.tsv"))
    assert_rows_equal(lexicon.valences, [("good", 2.0), ('":)', 1.0)])
    assert_rows_equal(
        score_sentiment(make_texts_df(spark, ["not good"]), "text", lexicon),
        SCORING_CASES[5:6],
    )


def run_full_rule_scoring(spark, texts, lexicon, idioms=None):
    return score_with_full_rules(
        make_texts_df(spark, texts),
        "text",
        lexicon,
        idioms or build_english_idioms(spark),
    )


def compute_compound_scores(valence_sums):
    return [
        (text, round(total / math.sqrt(total**2 + 15), 4))
        for text, total in valence_sums.items()
    ]


def test_full_rules_produce_expected_compound_scores(spark, lexicon):
    assert_rows_equal(
        run_full_rule_scoring(spark, FULL_RULE_SUMS, lexicon).select(
            "text", "compound"
        ),
        compute_compound_scores(FULL_RULE_SUMS),
    )


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inlined", "joined"])
def test_custom_idiom_is_scored_as_single_term(spark, lexicon, inline_limit):
    idiom_rows = [
        ("a treat", 2.0),
        ("not half bad", 1.8),
        ("over the moon", 3.0),
        ("over the", -1.0),
        ("moon shot", 1.0),
    ]
    valence_sums = {
        "what a treat": 2.0,
        "one treat": 0.0,
        "not half bad": 1.8,
        "not over the moon": 3.0 * -0.74,
        "Over the moon shot": 3.0,
        "over the top and bad, but a treat": (-1.0 - 2.5) / 2 + 3.0,
        "good and over the": 1.0,
    }
    scored = run_full_rule_scoring(
        spark,
        valence_sums,
        lexicon,
        Idioms(make_df(spark, IDIOMS, *idiom_rows), inline_limit),
    )
    assert_rows_equal(
        scored.select("text", "compound"), compute_compound_scores(valence_sums)
    )


def test_full_rules_differ_from_basic_rules_on_most_emphatic_posts(spark):
    scored = emphatic_scores(spark, data_dir("sf0.01")).collect()
    assert (
        len(scored)
        == spark.read.parquet(f"{data_dir('sf0.01')}/emphatic_posts.parquet").count()
    )
    assert sum(row.compound != row.plain_compound for row in scored) > len(scored) / 2


def test_emphasis_boosts_dominant_polarity(spark, lexicon):
    scored = run_full_rule_scoring(spark, ["good aa bb cc!", "", None], lexicon)
    assert_rows_equal(
        scored,
        [
            ("good aa bb cc!", 0.0, 0.477, 0.523, 0.5093, "Positive"),
            SCORING_CASES[1],
            SCORING_CASES[-1],
        ],
    )


def test_punctuation_attached_to_word_is_not_a_separate_token(spark, lexicon):
    scored = run_full_rule_scoring(spark, ['(("good"))...', "good ..."], lexicon)
    assert_rows_equal(
        scored.select("text", "neu"), [('(("good"))...', 0.0), ("good ...", 0.25)]
    )


def test_full_rules_mostly_match_basic_rules_on_clean_text(spark):
    basic = dict(
        rows(sentiment_scores(spark, data_dir("sf0.01")).select("post_id", "compound"))
    )
    full = sentiment_scores_full_rules(spark, data_dir("sf0.01")).collect()
    clean, raw = (
        {row.post_id: row.compound for row in full if row.form == form}
        for form in ("clean", "raw")
    )
    assert len(full) == 2 * len(basic) and clean.keys() == raw.keys() == basic.keys()
    assert (
        len(clean.items() & basic.items())
        > 0.97 * len(basic)
        > len(raw.items() & basic.items())
    )
