"""Tests for the post archive across micro-batches. All feed lines are synthetic."""

import json

import pytest

from postpulse.operators.feed import extract_archive_events
from postpulse.schemas import FEED_LINES
from postpulse.sources import logs
from postpulse.streaming.archive import PostArchive
from tests.feeder import BatchFeeder
from tests.support import assert_rows_equal, at, make_df


def post(line_id, post_id, text, **fields):
    return (
        line_id,
        at(0),
        json.dumps({"id": post_id, "text": text, "timestamp_ms": "1", **fields}),
    )


def make_delete_notice(line_id, post_id):
    return line_id, at(0), json.dumps({"delete": {"id": post_id}})


def test_ids_must_be_integers_in_bigint_range(spark):
    lines = [
        post(
            1,
            -(2**63),
            "a",
            author={"id": 5, "handle": "Ann"},
            reply_to_id=6,
            repost_of={"id": 7},
            lang="de",
        ),
        post(
            2,
            2,
            "b",
            author={"id": "5", "handle": 5},
            reply_to_id=2**63,
            repost_of=[{"id": 7}],
            delete={"id": 9},
        ),
        post(3, 3, "c", author='{"id": 5}', reply_to_id=6.0),
        *[post(4, post_id, "d") for post_id in ("4", 4.0, True, None)],
        *[make_delete_notice(5, post_id) for post_id in (8, "8", [8])],
        (6, at(0), '{"delete": {"id": 8}'),
    ]
    assert_rows_equal(
        extract_archive_events(make_df(spark, FEED_LINES, *lines).drop("received_at")),
        [
            (1, -(2**63), "1", "a", "de", 5, "Ann", 6, 7, False),
            (2, 2, "1", "b", *[None] * 5, False),
            (3, 3, "1", "c", *[None] * 5, False),
            (5, 8, *[None] * 7, True),
        ],
    )


@pytest.mark.parametrize("fold_every", [2, 20])
def test_handles_out_of_order_duplicates_and_deletes_across_restarts(
    folder, monkeypatch, fold_every
):
    monkeypatch.setattr(logs, "FOLD_EVERY", fold_every)
    archive = PostArchive(folder)
    feeder = BatchFeeder(archive, FEED_LINES)

    def assert_archived(*expected_posts):
        assert_rows_equal(
            archive.current().select("post_id", "text", "reply_to_id"), expected_posts
        )

    feeder.feed(
        post(11, 1, "copy"),
        post(10, 1, "one"),
        post(12, 2, "two", reply_to_id=1),
        make_delete_notice(13, 3),
    )
    assert_archived((1, "one", None), (2, "two", 1))
    feeder.feed(
        make_delete_notice(20, 1),
        post(21, 2, "later"),
        post(22, 3, "deleted before"),
        post(23, 4, "x"),
        make_delete_notice(24, 4),
    )
    assert_archived((2, "two", 1))
    feeder.feed(
        post(1, 1, "earlier, but deleted"), post(2, 2, "earlier"), post(30, 5, "five")
    )
    feeder.repeat_last_batch()
    feeder.feed((40, at(0), ""))
    assert_archived((2, "earlier", None), (5, "five", None))
