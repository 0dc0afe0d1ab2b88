"""Streaming job tests covering micro-batches, restarts, batch retries and late data. All posts are synthetic."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from postpulse.operators.report import report
from postpulse.operators.topics import Topic, TopicTable
from postpulse.operators.upkeep import reconcile
from postpulse.operators.words import Lexicon
from postpulse.plans import live, live_sql
from postpulse.schemas import (
    FEED_LINES,
    HASHTAGS,
    MESSAGES,
    POSTS,
    QUEUE_ENTRIES,
    TERMS,
    TOPIC_PHRASES,
)
from postpulse.session import overridden
from postpulse.sources.feeds import Channel, read_lines
from postpulse.sources.folders import Folder
from postpulse.sources.store import ParquetStore
from postpulse.sources.tables import TableReader
from postpulse.streaming import drill
from postpulse.streaming.alerts import LiveNegativeAlerts
from postpulse.streaming.arrivals import LiveDistinctMessages, LiveReplyPairs
from postpulse.streaming.closed_hours import LiveClosedHours
from postpulse.streaming.counts import (
    LiveHashtagBursts,
    LiveItemCounts,
    LiveTopicSentiment,
)
from postpulse.streaming.ingest import Crawler, Relay
from postpulse.streaming.leaders import LiveHeavyTerms, LiveTopHashtags
from postpulse.streaming.monitor import Monitor
from postpulse.streaming.replay import Replay
from tests.feeder import BatchFeeder
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import (
    HOUR,
    UNKNOWN_TIME,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    ms,
    payload,
    rows,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def message(message_id, text, arrived=0, posted=0):
    return message_id, at(arrived), payload(posted, text)


def test_cluster_job_uses_rocksdb_state_store_in_new_session(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    job = LiveItemCounts(Folder(spark.newSession(), str(tmp_path)), "term")
    feeder = BatchFeeder(job, TERMS)
    feeder.land((at(0), at(0), "go"))
    (query,) = job.launch(feeder.stream, availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_failed_start_leaves_no_active_queries(spark, folder, lexicon):
    job = LiveClosedHours(folder, lexicon)
    (folder / "progress/late/metadata").write_text("not a record of progress")
    with pytest.raises(Py4JJavaError):
        job.start(BatchFeeder(job, MESSAGES).stream)
    assert not spark.streams.active


@pytest.mark.parametrize("bytes_per_batch, n_batches", [(10**9, 3), (600, 6)])
def test_replay_emits_ordered_bounded_batches_with_tied_timestamps(
    spark, folder, monkeypatch, bytes_per_batch, n_batches
):
    monkeypatch.setattr(
        "postpulse.streaming.replay.batch_bytes", lambda _: bytes_per_batch
    )
    job = LiveDistinctMessages(folder)
    messages = make_df(
        spark,
        MESSAGES,
        *[message(i, "a", arrived=min(i, 9), posted=i) for i in range(90)],
    )
    Replay(messages.repartition(4), "arrived_at", "message_id").play(job)
    batch_paths = [(job.log.journal / name).path for name in job.log.journal.names()]
    batches = [
        rows(spark.read.parquet(path, recursiveFileLookup=True)) for path in batch_paths
    ]
    assert list(map(len, batches)) == [90 // n_batches] * n_batches
    assert [row[0] for batch in batches for row in batch] == [ms(i) for i in range(90)]


def test_file_backlog_is_processed_in_bounded_batches(spark, folder, monkeypatch):
    line = json.dumps({"text": "acme outage", "timestamp_ms": "1", "lang": "en"})
    monkeypatch.setattr("postpulse.session.batch_bytes", lambda _: 2 * len(line))
    for i in range(6):
        (folder / f"feed/{i}.jsonl").write_text(line)
    crawler = Crawler(
        folder / "crawler", Topic("acme", ("outage",)), channel=Channel("json")
    )
    crawler.run(read_lines(spark, f"{folder}/feed", streaming=True))
    assert (crawler.folder / "progress/messages/commits").names() == ["0", "1", "2"]
    assert rows(crawler.messages()) == [('["1","acme outage"]',)] * 6


@pytest.mark.parametrize("n_valid", [1, 30])
def test_recovery_drill_injects_failure_when_all_messages_arrive_at_once(
    spark, folder, lexicon, stop_words, monkeypatch, n_valid
):
    messages = [
        message(i, "go") if i < n_valid else (i, at(0), "ping") for i in range(30)
    ]

    def run_drill(name):
        replay = Replay(make_df(spark, MESSAGES, *messages), "arrived_at", "message_id")
        return drill.run_recovery_drill(replay, folder / name, lexicon, stop_words)

    assert rows(
        reconcile(run_drill("real").read()).groupBy("verdict").sum("n_statuses")
    ) == [("ok", n_valid)]
    monkeypatch.setattr(drill._FailOnceStore, "_append", ParquetStore._append)
    with pytest.raises(RuntimeError, match="never stopped"):
        run_drill("undisturbed")


def test_monitor_processes_only_new_lines(spark, folder, lexicon, stop_words):
    feed_dir = Path((folder / "feed").create().path)
    post = {
        "text": "ACME service outage #down",
        "timestamp_ms": str(ms(0)),
        "lang": "en",
    }
    lines = [
        json.dumps(post),
        "",
        '{"limit": 1}',
        '{"text": "cut',
        json.dumps({**post, "timestamp_ms": "n/a"}),
    ]
    relayed = []
    for run in (1, 2):
        (feed_dir / f"{run}.jsonl").write_text("\n".join(lines))
        monitor = Monitor(
            folder / "out",
            Topic("acme", ("outage", "service outage")),
            lexicon,
            stop_words,
        )
        monitor.run(read_lines(spark, str(feed_dir), streaming=True))
        monitor.refresh_report()
        stats, _, _, hashtags, _ = json.loads(monitor.board.document())
        assert (stats["num_processed"], stats["num_batch"], hashtags) == (
            2 * run,
            run,
            [["down", 2 * run, 100]],
        )
        relayed.append(rows(monitor.relay.published().select("entry_id", "message")))
        rejected = rows(monitor.analyzer.rejects.read().select("message_id", "payload"))
        assert len(rejected) == 2 * run and set(rejected) < set(relayed[-1])
    assert len(dict(relayed[1])) == 8 and sorted(relayed[1])[:4] == relayed[0]


def test_live_monitor_starts_on_empty_feed_and_reports_from_running_counts(
    spark, folder, lexicon, stop_words
):
    posts = [
        {
            "text": f"acme outage #n{i % 2}",
            "timestamp_ms": str(ms(i * HOUR)),
            "lang": "en",
        }
        for i in range(6)
    ]
    lines = make_df(
        spark,
        FEED_LINES,
        *[(i, at(i), json.dumps(post)) for i, post in enumerate(posts)],
    )
    monitor = Monitor(
        folder, Topic("acme", ("outage",)), lexicon, stop_words, keep_counts=True
    )
    Replay(lines, "line_id", min_deliveries=2, as_lines=True).play(monitor)
    live_report = monitor.refresh_report().first()
    assert (live_report.stats.num_processed, live_report.stats.num_batch) == (6, 2)
    assert live_report == report(monitor.analyzer.store.read()).first()


def test_relay_writes_separate_logs_for_arbitrary_topic_names(folder):
    names = ["a/b c", "a_b_c", "", "007", "é" * 300]
    relay = Relay(folder)
    feeder = BatchFeeder(relay, QUEUE_ENTRIES)
    feeder.feed(*[(i, name, b"x") for i, name in enumerate(names)])
    feeder.repeat_last_batch()
    assert len((folder / "topics").names()) == len(names)
    for i, name in enumerate(names):
        assert rows(relay.published(name)) == [(i, name, "x", False)]


def test_relay_writes_topic_key_value_records_to_non_file_sink(spark, folder):
    BatchFeeder(
        Relay(folder, Channel("memory", {"queryName": "relayed"})), QUEUE_ENTRIES
    ).feed((7, "main", b"\xff"))
    assert rows(spark.table("relayed").select("topic", "key", "value")) == [
        ("main", "7", "\ufffd")
    ]


def test_counts_update_per_batch_and_retries_are_idempotent(folder):
    job = LiveItemCounts(folder, "term")
    feeder = BatchFeeder(job, TERMS)
    feeder.feed((at(0), at(9), "Go"), (at(0), UNKNOWN_TIME, "old"), (at(0), at(0), ""))
    assert_rows_equal(job.current(), [("go", 1, at(9), at(9)), ("old", 1, None, None)])
    feeder.feed((at(5), at(-HOUR), "go"))
    feeder.repeat_last_batch()
    feeder.feed((at(9), UNKNOWN_TIME, "go"))
    assert_rows_equal(
        job.current(), [("go", 3, at(-HOUR), at(9)), ("old", 1, None, None)]
    )


def test_late_row_merges_two_bursts(folder):
    job = LiveHashtagBursts(folder, min_freq=2)
    feeder = BatchFeeder(job, HASHTAGS)
    feeder.feed(*[(at(0), at(second), "go") for second in (0, 100, 3700, 3700, 5501)])
    assert_rows_equal(
        job.current(), [("go", at(0), at(100), 2), ("go", at(3700), at(3700), 2)]
    )
    feeder.feed((at(0), at(1900), "GO"))
    assert_rows_equal(job.current(), [("go", at(0), at(3700), 5)])


def test_top_hashtags_are_ranked_by_cumulative_count_across_batches(folder):
    job = LiveTopHashtags(folder, k=1)
    feeder = BatchFeeder(job, MESSAGES)
    feeder.feed(message(1, "#a #a #a #steady #steady"))
    assert rows(job.current()) == [(1, "a", 3, 60.0)]
    feeder.feed(message(2, "#b #b #b #steady #steady"))
    feeder.repeat_last_batch()
    assert rows(job.current()) == [(1, "steady", 4, 40.0)]


def test_heavy_hitters_stay_within_error_bounds_with_bounded_state(spark, folder):
    rng, counts = random.Random(4), Counter()
    job = LiveHeavyTerms(folder, one_in=20)
    feeder = BatchFeeder(job, TERMS)
    for batch in range(3):
        terms = (
            [f"rare{rng.randrange(300)}" for _ in range(1000)]
            + ["steady"] * 200
            + [f"burst{batch}"] * 400 * batch
        )
        feeder.feed(*[(at(0), at(0), term) for term in terms])
        counts.update(terms)
    feeder.repeat_last_batch()
    estimates = {
        term: freq
        for term, freq, total in rows(job.current())
        if total == counts.total()
    }
    assert {"steady", "burst2"} <= estimates.keys() <= {"steady", "burst1", "burst2"}
    assert all(
        0 <= counts[term] - freq <= counts.total() / 40
        for term, freq in estimates.items()
    )
    assert all(
        spark.read.parquet(f"{folder}/summary/{name}").count() <= 41
        for name in (folder / "summary").names()
    )


def test_deduplicates_across_restarts_regardless_of_payload_formatting(folder):
    job = LiveDistinctMessages(folder)
    feeder = BatchFeeder(job, MESSAGES)
    feeder.feed((1, at(0), '["7", "é"]'), (2, at(0), '[7,"\\u00e9"]'))
    feeder.feed(
        (3, at(0), '["007", "é"]'), (4, at(0), '["7", "É"]'), (5, at(0), '["8", "é"]')
    )
    feeder.repeat_last_batch()
    assert_rows_equal(job.log.read(), [(7, "é"), (7, "É"), (8, "é")])


def test_reply_pair_is_emitted_once_regardless_of_arrival_order(folder, lexicon):
    def make_post(post_id, second, text, reply_to_id=None):
        return {
            "post_id": post_id,
            "timestamp_ms": str(ms(second)),
            "text": text,
            "reply_to_id": reply_to_id,
        }

    parent = make_post(1, 0, "bad")
    early_reply = make_post(2, HOUR, "good", 1)
    job = LiveReplyPairs(folder, lexicon)
    feeder = BatchFeeder(job, POSTS)
    feeder.feed(
        early_reply,
        early_reply,
        make_post(3, HOUR + 0.001, "good", 1),
        make_post(4, 0, "good", 4),
    )
    assert rows(job.log.read()) == []
    feeder.feed(parent, early_reply, make_post(5, 0, "aa", 1))
    feeder.repeat_last_batch()
    pairs = [
        (2, 1, HOUR * 1000, "Positive", "Negative"),
        (5, 1, 0, "Neutral", "Negative"),
    ]
    assert_rows_equal(job.log.read(), pairs)
    feeder.feed(make_post(6, 1, "bad", 1), make_post(7, -1, "bad", 1), early_reply)
    feeder.feed(parent)
    assert_rows_equal(job.log.read(), [*pairs, (6, 1, 1000, "Negative", "Negative")])


def test_hourly_windows_close_by_arrival_time_and_evict_state(folder, lexicon):
    job = LiveClosedHours(folder, lexicon)
    feeder = BatchFeeder(job, MESSAGES)
    feeder.feed(
        message(1, "good"),
        (2, at(1), '["9999999999999", "bad"]'),
        message(3, "bad", arrived=3 * HOUR - 0.001),
    )
    assert rows(job.closed()) == []
    feeder.feed((4, at(3 * HOUR), "ping"))
    assert rows(job.closed()) == [(ms(0), 1, 0, 1)]
    feeder.land(message(5, "good", arrived=3 * HOUR))
    queries = list(job.launch(feeder.stream, availableNow=True))
    for query in queries:
        query.awaitTermination()
    assert rows(job.closed()) == [(ms(0), 1, 0, 1)]
    assert rows(job.late().select("message_id")) == [(5,)]
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    "name", ["live_topic_sentiment", "live_reply_sentiment", "live_closed_hours"]
)
def test_results_match_sql_when_lexicon_exceeds_inline_limit(
    spark, lexicon_tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        TableReader, "lexicon", lambda _: Lexicon(*lexicon_tables, inline_limit=0)
    )
    tables_dir = write_tables(tmp_path, generate_edge_case_rows())
    assert assert_matches_sql(
        getattr(live, name)(spark, tables_dir),
        getattr(live_sql, name.upper()),
        tables_dir,
    )


def test_reply_pairs_resume_from_checkpoint_with_large_lexicon(
    folder, lexicon, large_lexicon
):
    for post_id, (current_lexicon, text) in enumerate(
        [(lexicon, "bad"), (large_lexicon, "slang59999")]
    ):
        job = LiveReplyPairs(folder, current_lexicon)
        BatchFeeder(job, POSTS).feed(
            {"post_id": post_id, "timestamp_ms": "5", "text": text, "reply_to_id": 0}
        )
    assert rows(job.log.read()) == [(1, 0, 0, "Positive", "Negative")]


def test_closed_hours_resume_from_checkpoint_with_large_lexicon(
    folder, lexicon, large_lexicon
):
    for i, current_lexicon in enumerate([lexicon, large_lexicon, lexicon]):
        job = LiveClosedHours(folder, current_lexicon)
        BatchFeeder(job, MESSAGES).feed(message(i, "slang59999", arrived=i * 2 * HOUR))
    assert rows(job.closed()) == [(ms(0), 0, 1, 1)]


def test_topic_sentiment_resumes_from_checkpoint_with_large_lexicon_and_topics(
    spark, folder, lexicon, large_lexicon
):
    phrases = make_df(spark, TOPIC_PHRASES, ("acme", "slang"))
    line = json.dumps({"text": "acme slang59999", "timestamp_ms": "1", "lang": "en"})
    for line_id, (current_lexicon, inline_limit) in enumerate(
        [(lexicon, 1), (large_lexicon, 0)]
    ):
        job = LiveTopicSentiment(
            folder, TopicTable(phrases, inline_limit), current_lexicon
        )
        BatchFeeder(job, FEED_LINES).feed((line_id, at(0), line))
    assert rows(job.current()) == [("acme", 2, 0.0, 50.0, 50.0)]


def compute_expected_alerts(phrase, messages):
    alerts, negative_flags = [], []
    for message_id, arrived_at, content in messages:
        if phrase in content:
            negative_flags = [*negative_flags[-9:], "bad" in content]
            is_open = bool(alerts) and alerts[-1][-1] is None
            if len(negative_flags) == 10 and sum(negative_flags) >= 4 and not is_open:
                alerts.append([phrase, message_id, arrived_at, None, None])
            elif sum(negative_flags) <= 1 and is_open:
                alerts[-1][-2:] = message_id, arrived_at
    return alerts


def test_alerts_match_sequential_reference_across_batches_and_partitions(
    spark, folder, lexicon
):
    rng = random.Random(5)
    phrases = ["hot"] * 9 + ["hot cold"]
    sentiment_words = ["bad", "good", "good", "good"]
    texts = [f"{rng.choice(phrases)} {rng.choice(sentiment_words)}" for _ in range(900)]
    # Fifty messages share each arrival time, and later times have smaller ids.
    messages = [
        message(i % 50 - 100 * (i // 50), text, arrived=i // 50)
        for i, text in enumerate(texts)
    ]
    job = LiveNegativeAlerts(folder, Topic("acme", ("hot", "cold", "unused")), lexicon)
    feeder = BatchFeeder(job, MESSAGES)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        for start, end in [(0, 4), (4, 90), (90, 93), (93, 900)]:
            feeder.feed(*messages[start:end])
            expected = compute_expected_alerts(
                "hot", messages[:end]
            ) + compute_expected_alerts("cold", messages[:end])
            assert_rows_equal(job.current(), expected)
        feeder.repeat_last_batch()
    assert_rows_equal(job.current(), expected)
    assert len(expected) > 10
