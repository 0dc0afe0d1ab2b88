"""A small data folder full of odd rows. All of it is made up for the tests, the corrupted text included."""

import json
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq

from postpulse.schemas import INPUT_TABLES
from tests import plain
from tests.support import HOUR, UNKNOWN_TIME, make_arrow_table, at, ms

WORDS = [
    *plain.VALENCES,
    *plain.MODIFIERS,
    *plain.STOP_WORDS,
    "Acme",
    "ACME's",
    "#acme",
    "acmecorp",
    "acme_fans",
    "refund",
    "Service Outage",
    "a++ plan",
    "50% off",
    "CAFÉ",
    "but",
    "RT",
    "re",
    "don't",
    "&#39;",
    "İstanbul",
    "\N{KELVIN SIGN}ind",
    "😀",
    "\N{NO-BREAK SPACE}",
    "\t",
    "\n",
    "back\\slash",
    '"so"',
    "@Ann",
    "@ann_b",
    "@bob@cat",
    "@@dan",
    "desk@mail.example",
    "http://x.example/p#frag",
    "@annhttp://x.example",
    "#refund",
    "#a",
    "#A",
    "#b",
    "#c",
    "#d",
    "#x#y",
    "##z",
    "#é",
    "#a #b #c #d",
    "#refund #p #q",
    "#q #r",
]
TOPICS = [
    ("acme", "refund"),
    ("acme", "outage"),
    ("acme", "service outage"),
    ("acme", "50% off"),
    ("acme", "good"),
    ("acmecorp", "a++ plan"),
    ("acmecorp", "refund"),
    ("a++", "plan"),
    ("café", "acme"),
    ("silent", "nothing"),
]
LABELS = ["Negative", "Neutral", "Positive"] * 4 + [
    "POSITIVE",
    " neutral",
    "Mixed",
    "unknown",
    "",
    None,
]
ITEMS = ["acme"] * 8 + ["Acme", "a", "b", "good", "É", "é", "～", "😀", " a", "", None]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "ping",
    "[]",
    "null",
    '["1"]',
    '["1","a","b"]',
    '["x","a"]',
    '["1",5]',
    '["1","cut',
    '[1,"a"] x',
]


def _text(rng):
    return " ".join(
        rng.choices(
            ["Acme", *WORDS],
            [12] + [1] * len(WORDS),
            k=rng.choice([0, 1, 2, 3, 5, 8, 13]),
        )
    )


def _random_offset_seconds(rng):
    """Return an offset mostly within two weeks, skewed towards hour boundaries and a single traffic spike."""
    boundary_offset = rng.randrange(0, 336, 8) * HOUR + rng.choice(
        [-1, -0.001, 0, 60, 1800]
    )
    return rng.choice(
        [
            boundary_offset,
            boundary_offset,
            rng.uniform(0, 336 * HOUR),
            50 * HOUR,
            50 * HOUR + rng.randrange(200),
        ]
    )


def _random_timestamp_ms(rng, offset_seconds):
    valid_timestamps = [
        str(ms(offset_seconds - rng.choice([0, 1, HOUR, 3 * HOUR])))
    ] * 20
    return rng.choice(
        [
            *valid_timestamps,
            "0",
            "0001",
            "9999999999999",
            "",
            "n/a",
            "-5",
            "1" * 16,
            f"{ms(offset_seconds)}\n",
            None,
        ]
    )


def _posts(rng):
    posts = []
    for post_id in range(-20, 380):
        reply_to_id = rng.choice(
            [3, 3, post_id - 1, post_id, post_id + 150, 9999, None, None]
        )
        handle = rng.choice(["Ann", "ann", "ann_b", "Bob", " dan", "", None])
        text = None if rng.random() < 0.05 else _text(rng)
        lang = rng.choice(["en"] * 8 + ["EN", "en-gb", None])
        author_id = rng.choice([1, 1, 1, 2, 3, -4, None])
        repost_of_id = rng.choice([None] * 4 + [3, 3, 7, 9999])
        posts.append(
            (
                post_id,
                _random_timestamp_ms(rng, post_id * 20),
                text,
                lang,
                author_id,
                handle,
                reply_to_id,
                repost_of_id,
            )
        )
    return posts + rng.choices(posts, k=40) + [posts[30]] * 200


def _generate_stored_rows(rng, count, make_content):
    records = []
    for _ in range(count):
        offset_seconds = _random_offset_seconds(rng)
        lagged_times = [
            at(offset_seconds - rng.choice([-5, 0, 2, 2.5, HOUR, 100 * HOUR]))
        ] * 18
        posted_at = rng.choice(
            [
                *lagged_times,
                UNKNOWN_TIME,
                datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
            ]
        )
        records.append((at(offset_seconds), posted_at, *make_content()))
    return records + [records[0]] * (count // 2)


def generate_edge_case_rows(seed=7):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    lines, messages = [], []
    for i in range(400):
        offset_seconds = _random_offset_seconds(rng)
        post = {
            "timestamp_ms": _random_timestamp_ms(rng, offset_seconds),
            "text": _text(rng),
            "lang": rng.choice(["en"] * 4 + [7]),
        }
        metadata = {
            "id": i % 150,
            "author": {"id": i % 3},
            "repost_of": {"id": "7", "text": "acme refund"},
        }
        line = json.dumps(post | metadata, indent=rng.choice([None, 1]))
        delete_notice = f'{{"delete":{{"id":{i // 3}}}}}'
        lines.append(
            (
                i,
                at(offset_seconds),
                rng.choice(
                    [line] * 30 + [line[:-9], delete_notice, *MALFORMED_PAYLOADS]
                ),
            )
        )
        payload = json.dumps(
            [post["timestamp_ms"], post["text"]], ensure_ascii=i % 2 == 0
        )
        messages.append(
            (
                -i,
                at(offset_seconds),
                rng.choice(
                    [payload] * 40
                    + ['[5,"bad refund"]'] * 15
                    + [None, *MALFORMED_PAYLOADS]
                ),
            )
        )
    queues = ["main", "a/b c", "", "007", "é"]
    return {
        "feed_lines": lines,
        "messages": messages,
        "queue_entries": [
            (i, rng.choice(queues), rng.randbytes(rng.randrange(5))) for i in range(200)
        ],
        "posts": _posts(rng),
        "stored_statuses": _generate_stored_rows(
            rng,
            400,
            lambda: (rng.choice([_text(rng)] * 9 + [None]), rng.choice(LABELS)),
        ),
        "stored_hashtags": _generate_stored_rows(
            rng, 400, lambda: (rng.choice(ITEMS),)
        ),
        "stored_terms": _generate_stored_rows(rng, 800, lambda: (rng.choice(ITEMS),)),
        "stored_batches": [
            (at(_random_offset_seconds(rng)), rng.choice([1, 2, 0, -3, None]))
            for _ in range(200)
        ],
        "lexicon": list(plain.VALENCES.items()),
        "modifier_words": list(plain.MODIFIERS.items()),
        "stop_words": [(word,) for word in plain.STOP_WORDS],
        "topic_phrases": TOPICS + TOPICS[:1],
    }


def write_tables(output_dir, rows_by_table):
    """Write every input table as Parquet and return the directory. Tables not in ``rows_by_table`` are empty."""
    for table, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            f"{output_dir}/{table}.parquet",
        )
    return str(output_dir)
