"""Tests for the helpers shared by the corpus operators. All texts are synthetic."""

import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.llm.core import key_tables
from postpulse.llm.core.documents import deduplicate_by_id, without, materialize_lookup
from postpulse.llm.core.encoding import TOKENIZER_DIR_ENV_VAR, Vocabulary
from postpulse.llm.core.hashing import byte_grams, shingle_sets, split_words
from postpulse.llm.core.key_filter import KeyFilter
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import map_groups
from postpulse.session import overridden
from tests.llm.corpus import documents, extract_shingles, words_of
from tests.support import assert_rows_equal, get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\0\xa0\x85\u2003\u3000aAbÉé.'s1漢😀",
    "  ",
    "x" * 9,
    "y" * 50,
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)
ROWS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=5)


def column_of(texts):
    """Build an Arrow array with a non-zero buffer offset to simulate a sliced batch."""
    return pa.array([b"skipped", *[text.encode() for text in texts]])[1:]


def as_lists(ragged):
    return [ragged[i].tolist() for i in range(len(ragged))]


@given(ROWS)
@settings(deadline=None)
def test_ragged_rows_behave_like_lists(rows):
    ragged = Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))
    assert as_lists(Ragged.of_binary(ragged.to_binary(), np.int64)) == rows
    assert ragged.sums().tolist() == list(map(sum, rows))
    assert as_lists(ragged.keep(ragged.values > 2)) == [
        [value for value in row if value > 2] for row in rows
    ]
    assert as_lists(ragged.followed_by(ragged.distinct())) == [
        row + sorted(set(row)) for row in rows
    ]
    assert ragged.counted()[1].tolist() == [
        n for row in rows for _, n in sorted(Counter(row).items())
    ]


@given(TEXTS)
@settings(deadline=None)
def test_words_map_one_to_one_to_hashes(texts):
    hashes = split_words(column_of(texts)).hashes
    words = list(map(words_of, texts))
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert shingle_sets(column_of(texts), 3).lengths.tolist() == [
        len(extract_shingles(text, 3)) for text in texts
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 30))
@settings(deadline=None)
def test_partition_key_counts_are_independent_of_buffer_size(
    batches, max_buffered_keys
):
    def extract_keys(column):
        return split_words(column).hashes

    actual = Counter()
    columns = list(map(column_of, batches))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(key_tables, "HELD_KEYS", max_buffered_keys)
        record_batches = (
            pa.record_batch({"kind": [0] * len(column), "text": column})
            for column in columns
        )
        for partial_counts in key_tables._count_partition_keys(
            extract_keys, record_batches
        ):
            actual.update(
                dict(zip(partial_counts["key"].tolist(), partial_counts["n"].tolist()))
            )
    assert actual == Counter(
        key
        for column in columns
        for key in extract_keys(column).values.view(np.int64).tolist()
    )


def test_byte_grams_include_current_and_preceding_bytes():
    grams = as_lists(byte_grams(column_of(["Ab", ""]), 2))
    gram_bytes = [[gram.to_bytes(3, "little") for gram in row] for row in grams]
    assert gram_bytes == [[b"\xfe\xfea", b"\xfeab", b"ab\xff"], [b"\xfe\xfe\xff"]]


@given(TEXTS)
@example(["ends in blank lines\n\n", "next", "\n", "last"])
@settings(deadline=None, max_examples=400)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert as_lists(vocabulary.encoder().encode(column_of(texts))) == list(
        map(plain_ids, texts)
    )


def test_chunks_are_reencoded_after_cache_eviction(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr("postpulse.llm.core.encoding.REMEMBERED_CHUNKS", 8)
    text = " ".join(f"word{i}" for i in range(600))
    for _ in range(2):
        assert as_lists(vocabulary.encoder().encode(column_of([text]))) == [
            plain_ids(text)
        ]


def test_rejects_tokenizer_that_merges_across_chunks(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/word_bpe_49k.json")
    (tmp_path / "unsplit.json").write_text(
        json.dumps({"model": {}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, (tmp_path / "unsplit.json").as_uri())


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(F.xxhash64("id").alias("key"))
    keys = keys_df.toArrow()["key"].to_numpy().view(np.uint64)
    key_filter = KeyFilter(keys_df, len(keys))
    assert key_filter.may_hold(keys).all()
    assert key_filter.may_hold(~keys).mean() < 0.01


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(batch):
        return dict(
            zip(("key", "n"), np.unique(batch["key"].to_numpy(), return_counts=True))
        )

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        keys_df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
        assert_rows_equal(
            map_groups(keys_df, "key", count_by_key, "key bigint, n bigint"),
            [(n, 2 * n + 1) for n in range(10)],
        )


def test_deduplicate_keeps_one_row_per_non_null_id(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, None),
            (2, None),
            (None, "c"),
            (None, "c"),
            (3, "d"),
        ],
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "b"), (2, None), (None, "c"), (None, "c"), (3, "d")],
    )


@pytest.mark.parametrize("limit, is_broadcast", [(1, False), (2, True)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("postpulse.llm.core.documents.BROADCAST_ROWS", limit)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = without(
            spark.range(3).toDF("doc_id"),
            materialize_lookup(spark.range(2).toDF("doc_id")),
        )
        assert_rows_equal(filtered_df, [(2,)])
        assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
