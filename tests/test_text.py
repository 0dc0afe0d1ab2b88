"""Tests for text cleaning and extraction. All texts are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.operators.analysis import (
    explode_with_position,
    explode_terms,
    with_terms,
)
from postpulse.operators.words import StopWords
from postpulse.plans.text import drop_stopwords
from postpulse.sources.word_lists import ENGLISH_STOP_WORDS
from tests import plain
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, make_df, rows

CASES = [
    ("RT @Ann: Great day! #Win https://t.example/a1", "great day win", ["win"]),
    ("@foo_bar hello", "bar hello", []),
    ("@foo_bar://x y", "y", []),
    ("@foo_://x y", "x y", []),
    ("We're sure they don't", "we sure they don t", []),
    ("fish &amp; chips &#39;", "fish amp chips 39", ["39"]),
    (
        "#Café #a_b #2017 #x#y ##z",
        "caf a b 2017 x y z",
        ["caf", "a_b", "2017", "x", "y", "z"],
    ),
    ("see http://x.example/p#frag now", "see now", ["frag"]),
    ("look_http://x.example ok", "ok", []),
    ("http://x.example\N{NO-BREAK SPACE}gone kept", "kept", []),
    ("cut https:/…", "cut https", []),
    ("mail bob@site.example", "mail bob example", []),
    ("@ann !!! 😀", "", []),
    ("a\tb\nc  RT art", "a b c art", []),
    ("ÉCOLE İstanbul #\N{KELVIN SIGN}m #oİ", "cole stanbul m o", ["o"]),
    ("@annhttp://x.example/a", "x example a", []),
    ("", "", []),
    (None, None, None),
]

TEXT_FRAGMENTS = [
    *"aZ09_@#:/ \t\n\x0b.'é",
    "://",
    "rt",
    "RE",
    "İ",
    "\N{KELVIN SIGN}",
    "😀",
    "\N{NO-BREAK SPACE}",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


def make_texts_df(spark, texts):
    return make_df(spark, "text string", *[(value,) for value in texts])


def test_cleans_text_and_extracts_hashtags(spark):
    texts_df = make_texts_df(spark, [case[0] for case in CASES])
    assert_rows_equal(
        texts_df.select("text", text.clean_text("text"), text.extract_hashtags("text")),
        CASES,
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True), st.lists(TEXTS | st.text(), max_size=20))
def test_text_functions_match_python_reference(spark, rng, generated_texts):
    texts = generated_texts + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(2000)
    ]
    result = make_texts_df(spark, texts).select(
        "text",
        text.fold_case("text"),
        text.clean_tokens("text"),
        text.clean_tokens(text.clean_text("text")),
        text.extract_hashtags("text"),
        F.sort_array(text.extract_distinct_mentions("text")),
        text.tokenize(text.strip_markup(text.fold_case("text")))
        == text.clean_tokens("text", drop=()),
    )
    expected = [
        (
            t,
            plain.fold(t),
            plain.tokens(t),
            plain.tokens(t),
            plain.hashtags(t),
            sorted(plain.mentions(t)),
            True,
        )
        for t in texts
    ]
    assert_rows_equal(result, expected)


def test_non_ascii_characters_produce_no_tokens(spark):
    non_ascii = "".join(
        chr(code_point)
        for code_point in range(128, 0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert rows(
        make_texts_df(spark, [non_ascii]).select(text.clean_tokens("text"))
    ) == [([],)]


def test_long_words_are_cleaned_in_linear_time_without_truncation(spark):
    texts_df = make_texts_df(spark, ["x" * 1_000_000, "x_" * 500_000])
    start_time = time.perf_counter()
    lengths_df = texts_df.select(
        F.length(text.clean_text("text")), F.length(text.strip_markup("text"))
    )
    assert_rows_equal(lengths_df, [(1_000_000, 1_000_000), (999_999, 1_000_000)])
    assert time.perf_counter() - start_time < 60


@pytest.mark.parametrize(
    ("keyword", "named", "not_named"),
    [
        (
            "acme",
            ["acme", "#acme!", "acme's", "acmecorp acme", "éacme"],
            ["acmecorp", "acme_fans", "1acme"],
        ),
        ("a.c++", ["(a.c++)"], ["abc++", "a.c++x"]),
        ("a-a", ["ba-a-a"], ["ba-a-ab"]),
        (r"x\E.", [r"x\E."], [r"x\Ey", "xy"]),
    ],
)
def test_keywords_match_as_literal_whole_words(spark, keyword, named, not_named):
    matched_df = make_texts_df(spark, named + not_named).filter(
        text.contains_keyword(F.col("text"), F.lit(keyword))
    )
    assert_rows_equal(matched_df, [(value,) for value in named])


@pytest.mark.parametrize(
    "words",
    [
        [],
        [""],
        ["ab"],
        ["a", "ab", "abb", "b-", "ba"],
        ["^a", "]b", "\\.", "&&", "a-", "😀\n", "😀 ", "|("],
    ],
)
def test_extracts_longest_match_at_each_position(spark, words):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*words, *"ab-.😀"], k=rng.randrange(6)))
        for _ in range(500)
    ]

    def find_longest_matches(value):
        matches_by_position = (
            [word for word in words if value.startswith(word, i)]
            for i in range(len(value) + 1)
        )
        return [max(matches, key=len) for matches in matches_by_position if matches]

    result = make_texts_df(spark, texts).select(
        "text", text.extract_longest_matches("text", words)
    )
    assert_rows_equal(result, [(value, find_longest_matches(value)) for value in texts])


@pytest.mark.parametrize("inline_limit", [100, 0])
def test_terms_preserve_order_and_duplicates_with_inlined_or_joined_stop_words(
    spark, inline_limit
):
    stop_words = StopWords(
        make_df(spark, "word string", ("the",), ("is",)), inline_limit
    )
    texts_df = make_texts_df(spark, ["The go is 2 go", "the", "", None])
    positions_df = explode_with_position(
        with_terms(texts_df, "text", stop_words), "terms", "term"
    ).drop("text")
    assert_rows_equal(positions_df, [(1, "go"), (2, "2"), (3, "go")])
    assert_rows_equal(
        explode_terms(texts_df, "text", stop_words), [("go",), ("2",), ("go",)]
    )


def test_built_in_stop_words(spark):
    assert len(set(ENGLISH_STOP_WORDS)) == 153
    reference_sql = f"SELECT * FROM stored_terms WHERE term != '' AND lower(term) NOT IN {ENGLISH_STOP_WORDS}"
    assert assert_matches_sql(
        drop_stopwords(spark, data_dir("sf0.01")), reference_sql, data_dir("sf0.01")
    )
