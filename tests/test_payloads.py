"""Tests for feed lines, queue entries and messages. All payloads are synthetic, and many are deliberately corrupted."""

import json
import random

from postpulse.operators import feed
from postpulse.operators.messages import (
    validate_messages,
    decode_messages,
    split_invalid,
)
from postpulse.plans import ingest, ingest_sql
from postpulse.plans.analyzer import feed_to_report
from postpulse.schemas import QUEUE_ENTRIES
from tests import plain
from tests.odd_tables import write_tables
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    make_df,
    make_messages_df,
    ms,
    rows,
    fetch_sql_rows,
)

MESSAGES = [
    '["1709510400999", "Hi \\u00c9\\n"]',
    ' [ 12 , "" ]\r\n',
    '["\\u0031", "x\\\\"]',
    '["1", "a"] trailing',
    '["1", "a"],["1"]]',
    "['1', 'a']",
    '["1", {"a": "b"}]',
    '["1", ["a"]]',
    '["1", null]',
    '["1", NaN]',
    '[-0, "a"]',
    '[1.0, "a"]',
    '[1e3, "a"]',
    '["12345678901234", "a"]',
    '["1\\n", "a"]',
    '["１", "a"]',
    '["1", "a", "b"]',
    "",
]
LINES = [
    '{"text": "a\\tb", "timestamp_ms": "x", "lang": "en"}',
    '{"lang": 5, "timestamp_ms": 17, "text": ""}',
    '{"timestamp_ms": 123456789012345678901234567890, "text": "a"}',
    '{"timestamp_ms": 1.0, "text": "a"}',
    '{"timestamp_ms": "1", "text": 5}',
    '{"timestamp_ms": "1", "Text": "a"}',
    '{"inner": {"timestamp_ms": "1", "text": "a", "lang": "en"}, "more": [1, null]}',
    '{"timestamp_ms": "1", "text": "a", "_seal": 1, "broken": "b", "line": []}',
    '{"timestamp_ms": "1", "text": "a"}{"timestamp_ms": "2", "text": "b"}',
    '[{"timestamp_ms": "1", "text": "a"}]',
    "{}",
    "null",
    " \t\r\x0b",
    "\N{NO-BREAK SPACE}",
    '{"timestamp_ms": -1.5e+3, "text": "v1:", "text": "a: 1, \\"b\\": \\"c\\\\", "timestamp_ms": -12}',
    '{"timestamp_ms": "1", "text": "a", "text": null}',
]

# On-topic feed lines that exercise the edge cases of post validation.
ON_TOPIC_FIELDS = '"text": "acme refund", "lang": "en"'
EDGE_CASE_LINES = [
    *[f'\N{ZERO WIDTH NO-BREAK SPACE}{{"timestamp_ms": "1", {ON_TOPIC_FIELDS}}}'] * 9,
    f'{{"timestamp_ms": {"9" * 39}, {ON_TOPIC_FIELDS}}}',
    f'{{"timestamp_ms": 100000000000000000000.0, {ON_TOPIC_FIELDS}}}',
    f'{{"timestamp_ms": -0, {ON_TOPIC_FIELDS}}}',
    f'{{"timestamp_ms": 2, {ON_TOPIC_FIELDS}, "lang": {{"k": 1, "k": 2}}}}',
    f'{{"timestamp_ms": 3, {ON_TOPIC_FIELDS}, "further": {"7" * 1100}}}',
    f'{{"timestamp_ms": 4, {ON_TOPIC_FIELDS}, "further": {"[" * 900}{"]" * 900}}}',
    f'{{"timestamp_ms": 5, {ON_TOPIC_FIELDS}, "further": {json.dumps(["é:"] * 50_000)}}}',
]


def add_corrupted_samples(samples, count=6000):
    rng = random.Random(1)
    corrupted = []
    for sample in rng.choices(samples, k=count):
        position = rng.randrange(len(sample) + 1)
        insertion = rng.choice(["", *'"\\,:[]{} \t1xe'])
        corrupted.append(
            sample[:position]
            + insertion
            + sample[position + rng.choice([0, 1, 1, 99]) :]
        )
    return samples + corrupted


def test_validate_messages_matches_strict_json_parser(spark):
    payloads = [None, *add_corrupted_samples(MESSAGES)]
    validated = validate_messages(make_messages_df(spark, *payloads)).select(
        "payload", "reason", "posted_ms", "text"
    )
    assert_rows_equal(
        validated, [(payload, *plain.validate_message(payload)) for payload in payloads]
    )


def test_parse_feed_matches_strict_json_parser(spark):
    lines = add_corrupted_samples(LINES) + EDGE_CASE_LINES
    parsed = feed.parse_feed(
        make_df(spark, "line string, payload string", *[(line, line) for line in lines])
    )
    assert_rows_equal(parsed, [(line, *plain.parse_line(line)) for line in lines])


def test_funnel_crawler_and_report_agree_on_edge_cases_regardless_of_file_splits(
    spark, tmp_path
):
    lines = [(line_id, at(0), line) for line_id, line in enumerate(EDGE_CASE_LINES)]
    input_dir = write_tables(
        tmp_path, {"feed_lines": lines, "topic_phrases": [("acme", "refund")]}
    )
    assert rows(ingest.feed_funnel(spark, input_dir)) == [(ms(0), 16, 9, 6, 5, 5, 5, 5)]
    assert_rows_equal(
        ingest.crawl_feed(spark, input_dir).select("timestamp_ms"),
        zip(["9" * 39, "-0", "3", "4", "5"]),
    )
    assert ingest.read_posts(spark, input_dir).count() == 6
    assert rows(
        feed_to_report(spark, input_dir).filter("section = 'stats'").select("n")
    ) == [(3,)]


def test_decode_messages_truncates_to_seconds_and_lowercases_only_ascii(spark):
    decoded = decode_messages(
        make_messages_df(spark, json.dumps([ms(0.999), "ÉCOLE Hi"]))
    )
    assert rows(decoded.select("status_time", "status")) == [(at(0), "École hi")]


def test_every_message_is_either_valid_or_rejected(spark):
    valid, rejected = split_invalid(
        validate_messages(make_messages_df(spark, None, *MESSAGES))
    )
    assert_rows_equal(
        valid.select("message_id").union(rejected.select("message_id")),
        zip(range(len(MESSAGES) + 1)),
    )
    assert valid.count() == 3


def test_invalid_utf8_uses_maximal_subpart_replacement(spark):
    rng = random.Random(2)
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf4\xf5\xff"
    payloads = ["\N{REPLACEMENT CHARACTER}".encode()]
    payloads += [bytes(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    entries = [(i, "queue", payload) for i, payload in enumerate(payloads)]
    assert_rows_equal(
        feed.queue_entries_to_messages(make_df(spark, QUEUE_ENTRIES, *entries)),
        map(relayed, entries),
    )


def relayed(entry):
    entry_id, queue, payload = entry
    message = payload.decode(errors="replace")
    return entry_id, queue, message, message.encode() != payload


def test_relay_publishes_each_sample_entry_once(spark):
    entries = fetch_sql_rows("FROM queue_entries", data_dir("sf0.01"))
    assert_rows_equal(
        ingest.relay_queue(spark, data_dir("sf0.01")), map(relayed, entries)
    )
    assert_rows_equal(
        ingest.read_messages(spark, data_dir("sf0.01")),
        [relayed(entry)[2:3] for entry in entries],
    )


def test_crawler_emits_one_ascii_line_per_match(spark):
    crawled = ingest.crawl_feed(spark, data_dir("sf0.01"))
    assert_rows_equal(
        crawled.drop("payload"),
        fetch_sql_rows(ingest_sql.CRAWLED_POSTS, data_dir("sf0.01")),
    )
    for timestamp_ms, text, payload in rows(crawled):
        assert payload.isascii() and len(payload.splitlines()) == 1
        assert json.loads(payload) == [timestamp_ms, text]


def test_encode_messages_is_lossless(spark):
    encoded = rows(ingest.encode_messages(spark, data_dir("sf0.01")))
    expected = fetch_sql_rows(ingest_sql.PROJECT_POSTS, data_dir("sf0.01"))
    assert sorted(
        (post_id, *json.loads(payload)) for post_id, payload in encoded
    ) == sorted(expected)
