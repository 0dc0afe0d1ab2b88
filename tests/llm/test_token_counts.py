"""Tests for incremental token counts against full retokenization of the edited text. All texts are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.token_counts import TokenIndexedText, apply_edit_log, index_tokens
from postpulse.sources.workspace import materialize
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_id int, start bigint, length int, replacement string"
)
TEXT_FRAGMENTS = [
    *" \n\tab.'s1é漢",
    "  ",
    "\n\n",
    "\xa0",
    " the",
    " a" * 40,
    "<|endoftext|>",
    "<|endof",
    "'ll",
]
SNIPPETS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
EMPTY_TREE = bytes(16)


@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 2, 9, 300]), SNIPPETS),
        max_size=25,
    )
)
@settings(deadline=None, max_examples=300)
def test_token_count_is_exact_after_each_edit(vocabulary, plain_ids, edits):
    indexed_text = TokenIndexedText("", EMPTY_TREE, vocabulary.encoder())
    text = ""
    for start_fraction, length, replacement in edits:
        start = round(start_fraction * len(text))
        text = text[:start] + replacement + text[start + length :]
        indexed_text.replace(start, length, replacement)
        assert (indexed_text.text, indexed_text.n_tokens) == (
            text,
            len(plain_ids(text)),
        )


def test_applies_successive_edit_logs_to_materialized_index(
    spark, vocabulary, plain_ids
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 200))) for _ in range(60)
    ]
    index_df = index_tokens(documents(spark, enumerate(texts)), vocabulary)
    for edits_per_pass in (1000, 5):
        counts_before, edit_log = [len(plain_ids(text)) for text in texts], []
        for edit_id in range(300):
            doc_id, length, replacement = (
                rng.randrange(50),
                rng.randint(0, 20),
                rng.choice(TEXT_FRAGMENTS),
            )
            start = rng.randint(0, len(texts[doc_id]))
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edit_log.append((doc_id, edit_id, start, length, replacement))
        index_df = materialize(
            apply_edit_log(
                index_df,
                make_df(spark, EDIT_LOG_SCHEMA, *reversed(edit_log)),
                vocabulary,
                edits_per_pass,
            )
        )
        expected = [
            (doc_id, text, counts_before[doc_id], len(plain_ids(text)))
            for doc_id, text in enumerate(texts)
        ]
        assert_rows_equal(
            index_df.select("doc_id", "text", "tokens_before", "n_tokens"), expected
        )
        assert_rows_equal(index_df.selectExpr("sum(n_edits)"), [(300,)])


def test_edit_to_long_text_reencodes_only_nearby_characters(
    spark, vocabulary, plain_ids
):
    text = TextGenerator(2).text(100_000)
    index_df = index_tokens(documents(spark, [(1, text)]), vocabulary)
    edited_row = apply_edit_log(
        index_df,
        make_df(spark, EDIT_LOG_SCHEMA, (1, 1, 300_000, 200_000, "cut")),
        vocabulary,
    ).first()
    assert edited_row.n_tokens == len(
        plain_ids(text[:300_000] + "cut" + text[500_000:])
    )
    assert edited_row.reencoded_chars < 200


def test_handles_edge_case_rows(spark, vocabulary):
    index_df = index_tokens(
        documents(
            spark, [(1, None), (2, "a b"), (2, "a b"), (None, "a"), (3, "a b c")]
        ),
        vocabulary,
    )
    edit_log = [
        (1, None, 99, None, "a"),
        (1, None, 99, None, "a"),
        (2, 1, -5, 6, None),
        (3, 1, None, 1, "x"),
    ]
    edit_log += [
        (3, 2, 0, -4, "b "),
        (3, 2, 0, -4, "a "),
        (None, 1, 0, 1, ""),
        (9, 1, 0, 1, ""),
    ]
    edited_df = apply_edit_log(
        with_conflicting_columns(index_df),
        with_conflicting_columns(make_df(spark, EDIT_LOG_SCHEMA, *edit_log)),
        vocabulary,
    )
    assert_rows_equal(
        edited_df.select("doc_id", "text", "n_tokens", "n_edits"),
        [
            (1, "a", 1, 1),
            (2, " b", 1, 1),
            (2, " b", 1, 1),
            (None, "a", 1, 0),
            (3, "b a a b c", 5, 2),
        ],
    )
    empty_index_df = index_tokens(documents(spark, []), vocabulary)
    assert apply_edit_log(
        empty_index_df, make_df(spark, EDIT_LOG_SCHEMA), vocabulary
    ).isEmpty()
