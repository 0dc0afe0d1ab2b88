"""End-to-end CLI tests, from feed files to the printed report. All posts are synthetic."""

import json
import signal

import pyarrow.parquet as pq
import pytest

from postpulse import cli
from postpulse.schemas import FEED_LINES, MESSAGES, QUEUE_ENTRIES, STATUSES
from postpulse.sources.store import ParquetStore
from postpulse.streaming.monitor import Monitor
from tests.support import (
    HOUR,
    make_arrow_table,
    at,
    data_dir,
    make_df,
    ms,
    payload,
    rows,
)

TOPIC_ARGS = ["--anchor", "Acme", "--phrases", "Refund", "outage"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    post = {"text": "Love the #Acme refund", "timestamp_ms": str(ms(0)), "lang": "en"}
    (tmp_path / "feed/1.jsonl").write_text(
        f"{json.dumps(post)}\r\nToo many connections\r\n"
    )
    (tmp_path / "lexicon.tsv").write_text("love\t3.2\n")

    def run_command(*args):
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_live_monitor_shuts_down_gracefully_on_sigterm(
    spark, run, tmp_path, monkeypatch
):
    original_refresh = Monitor.refresh_report

    def stop_after_first_batch(monitor):
        if original_refresh(monitor).first().stats.num_batch and spark.streams.active:
            signal.raise_signal(signal.SIGTERM)

    monkeypatch.setattr(cli.streams, "REPORT_EVERY_SECONDS", 0.1)
    monkeypatch.setattr(Monitor, "refresh_report", stop_after_first_batch)
    output = run(
        "monitor",
        tmp_path / "feed",
        tmp_path / "out",
        *TOPIC_ARGS,
        "--live",
        "--interval",
        "1 second",
    )
    assert json.loads(output)[0]["num_processed"] == 1 and not spark.streams.active


def test_report_fails_on_missing_store(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("report", tmp_path / "no-store", tmp_path / "reports")


def land(landing_dir, schema, *data):
    landing_dir.mkdir()
    pq.write_table(make_arrow_table(schema, data), landing_dir / "1.parquet")
    return landing_dir


def test_analyzer_subscribes_to_single_relay_topic(spark, run, tmp_path):
    entries = [
        (1, "main", b"x"),
        (2, "main", payload(0, "Go on").encode()),
        (3, "other", payload(0, "no").encode()),
    ]
    (tmp_path / "stop.txt").write_text("GO\n")
    run("relay", land(tmp_path / "queues", QUEUE_ENTRIES, *entries), tmp_path / "relay")
    published_df = spark.read.parquet(str(tmp_path / "relay/topics")).drop("log")
    assert rows(published_df) == [
        (queue, str(entry_id), content.decode(), False)
        for entry_id, queue, content in entries
    ]
    run(
        "analyze",
        tmp_path / "relay",
        tmp_path / "out",
        "--topic",
        "main",
        "--stop-words",
        tmp_path / "stop.txt",
    )
    assert json.loads(run("report", tmp_path / "out/store", tmp_path / "reports"))[
        4
    ] == [["on", 1, 100]]
    rejects_df = spark.read.parquet(str(tmp_path / "out/rejects")).filter(
        "arrived_at IS NOT NULL"
    )
    assert rows(rejects_df.select("message_id", "reason")) == [(1, "not_a_pair")]


def test_archive_exports_posts(spark, run, tmp_path):
    lines_dir = land(
        tmp_path / "lines",
        FEED_LINES,
        (1, at(0), '{"id": 7, "text": "a", "timestamp_ms": 1}'),
    )
    run("archive", lines_dir, tmp_path / "out", "--export", tmp_path / "posts")
    assert rows(
        spark.read.parquet(str(tmp_path / "posts")).select("post_id", "text")
    ) == [(7, "a")]


def test_open_alerts_are_printed(run, tmp_path):
    texts = ["awful refund", "awful refund", "awful outage", "great outage"]
    messages_dir = land(
        tmp_path / "messages",
        MESSAGES,
        *[(i, at(i), payload(i, text)) for i, text in enumerate(texts)],
    )
    output = run(
        "alert",
        messages_dir,
        tmp_path / "out",
        *TOPIC_ARGS,
        "--span",
        2,
        "--raise-at",
        2,
    )
    assert "refund" in output and "outage" not in output
    with pytest.raises(ValueError, match="clear_at < raise_at"):
        run("alert", messages_dir, tmp_path / "other", *TOPIC_ARGS, "--clear-at", 4)


def test_store_backfill_reconcile_repair_compact_and_relabel(
    spark, run, folder, tmp_path
):
    messages = [
        (day, at(24 * HOUR * day), payload(24 * HOUR * day, f"love #day{day}"))
        for day in range(3)
    ]
    run("backfill", land(tmp_path / "messages", MESSAGES, *messages), tmp_path)
    assert "agree" in run("reconcile", tmp_path / "store")
    ParquetStore(folder / "store").append(
        "statuses", "cut", make_df(spark, STATUSES, (at(9), at(0), "#cut", "Mixed"))
    )
    with pytest.raises(SystemExit, match="disagree: 1"):
        run("reconcile", tmp_path / "store")
    run("repair", tmp_path / "store", tmp_path / "mended")
    assert "agree" in run("reconcile", tmp_path / "mended")

    run("compact", tmp_path / "mended", tmp_path / "days")
    assert run("superseded", tmp_path / "days") == ""
    single_day_args = [tmp_path / "reports", "--days", "2024-03-05", "2024-03-05"]
    report = json.loads(run("report", tmp_path / "days", *single_day_args))
    assert report == json.loads(run("report", tmp_path / "mended", *single_day_args))
    assert report[0]["num_batch"] == 1 and report[3] == [["day1", 1, 100]]

    assert "mixed" in run(
        "relabel",
        tmp_path / "mended",
        tmp_path / "new",
        "--lexicon",
        tmp_path / "lexicon.tsv",
    )
    label_counts_df = (
        spark.read.parquet(str(tmp_path / "new")).groupBy("sentiment").count()
    )
    assert rows(label_counts_df) == [("Neutral", 1), ("Positive", 3)]


def test_only_single_topic_queries_accept_anchor_override(run):
    assert (
        "acme"
        not in run(
            "query", "posts_on_topic", data_dir("sf0.001"), "--anchor", "unheard"
        ).lower()
    )
    with pytest.raises(SystemExit, match="takes no --anchor"):
        run("query", "top_terms", data_dir("sf0.001"), "--anchor", "acme")


def test_named_query_is_printed_or_written(spark, run, tmp_path):
    assert "acme" in run("query", "top_terms", data_dir("sf0.001"))
    assert "place, term, freq, pct" in run("describe", "top_terms")
    run("query", "top_terms", data_dir("sf0.001"), "--out", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
