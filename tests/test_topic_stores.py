"""Tests for storing multiple topics in one store. The hand-written messages are synthetic."""

from collections import Counter, defaultdict

from postpulse.plans.analyzer import topic_stores
from postpulse.schemas import QUEUE_ENTRIES
from postpulse.streaming.topic_stores import TopicStores
from tests import plain
from tests.feeder import BatchFeeder
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, data_dir, payload, rows, fetch_sql_rows


def test_topics_are_isolated_and_restart_processes_only_new_entries(
    folder, lexicon, stop_words
):
    job = TopicStores(folder, lexicon, stop_words)
    feeder = BatchFeeder(job, QUEUE_ENTRIES)
    feeder.feed(
        (1, "a b", payload(0, "good #z #y #z").encode()),
        (2, "A b", b"ping"),
        (3, "a/b", b'[1, "bad\xff"]'),
    )
    feeder.feed((4, "a b", payload(0, "the").encode()), (5, "a b", b"[1, 2]"))
    feeder.repeat_last_batch()
    assert_rows_equal(
        job.overview(),
        [
            ("a b", 1, 2, 0, 1, 1, 3, 4, 2, ["z", "y"], ["z", "good", "y"]),
            ("A b", 1, 0, 0, 0, 0, 0, 0, 0, [], []),
            ("a/b", 0, 1, 1, 0, 0, 0, 1, 1, [], ["bad"]),
        ],
    )
    assert_rows_equal(
        job.rejects.read(),
        [("A b", 2, "ping", "not_a_pair"), ("a b", 5, "[1, 2]", "bad_text")],
    )
    assert rows(job.stores()["a/b"].read_table("statuses").select("status")) == [
        ("bad�",)
    ]
    assert len((folder / "store").names()) == 12


def test_sample_queue_counts_match_python_reference(spark):
    tables_dir = data_dir("sf0.01")
    counts = defaultdict(lambda: (Counter(), Counter(), Counter()))
    stop_words = {word for (word,) in fetch_sql_rows("FROM stop_words", tables_dir)}
    for _, topic, content in fetch_sql_rows("FROM queue_entries", tables_dir):
        (validity_counts, hashtags, terms), text = (
            counts[topic],
            plain.validate_message(content.decode(errors="replace"))[2],
        )
        validity_counts[text is not None] += 1
        hashtags.update(plain.hashtags(text or ""))
        terms.update(
            token for token in plain.tokens(text or "") if token not in stop_words
        )

    def get_top5(freqs):
        return sorted(freqs, key=lambda item: (-freqs[item], item))[:5]

    assert_rows_equal(
        topic_stores(spark, tables_dir).drop("n_negative", "n_neutral", "n_positive"),
        [
            (
                topic,
                valid[False],
                valid[True],
                tags.total(),
                terms.total(),
                valid[True],
                get_top5(tags),
                get_top5(terms),
            )
            for topic, (valid, tags, terms) in counts.items()
        ],
    )


def test_empty_queue_returns_no_topics(spark, tmp_path):
    assert topic_stores(spark, write_tables(tmp_path, {})).isEmpty()
