"""Transform the provider's raw feed into messages: parse, filter, match and encode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import payloads
from postpulse.functions.text import contains_keyword
from postpulse.functions.times import epoch_ms, hour_key
from postpulse.operators.frames import nested_literal, with_computed
from postpulse.operators.topics import Topic, match_phrases

ENGLISH = ("en",)

_IS_POST = "_time IS NOT NULL AND _text IS NOT NULL"


def _parse_json_fields(lines: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse each line into ``_object`` and extract ``_time``, ``_text`` and ``_lang`` (null on a type mismatch)."""
    parsed = payloads.parse_object(
        F.col("payload"), "timestamp_ms", "text", "lang", *extra_fields
    )
    raw_timestamp = F.col("_object.timestamp_ms")
    return with_computed(
        with_computed(lines, _object=parsed),
        _time=F.coalesce(
            payloads.json_string(raw_timestamp), payloads.json_integer(raw_timestamp)
        ),
        _text=payloads.json_string(F.col("_object.text")),
        _lang=payloads.json_string(F.col("_object.lang")),
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Replace each line's ``payload`` with ``outcome`` and, for a post, ``timestamp_ms``, ``text`` and ``lang``.

    The outcome is 'blank' for a keep-alive, 'malformed' for anything but a single JSON object, 'post' for an
    object with string text and a string or integer timestamp, and 'other' for the rest, such as notices.
    """
    is_post = F.expr(_IS_POST)
    outcome = (
        F.when(is_post, "post")
        .when(F.isnotnull("_object"), "other")
        .when(F.col("payload").rlike(r"\S"), "malformed")
        .otherwise("blank")
    )
    return _parse_json_fields(lines).select(
        *lines.drop("payload").columns,
        outcome.alias("outcome"),
        F.when(is_post, F.col("_time")).alias("timestamp_ms"),
        F.when(is_post, F.col("_text")).alias("text"),
        F.when(is_post, F.col("_lang")).alias("lang"),
    )


def extract_posts(lines: DataFrame) -> DataFrame:
    """Parse the feed and keep only the posts."""
    return parse_feed(lines).filter(F.isnotnull("text")).drop("outcome")


def extract_archive_events(lines: DataFrame) -> DataFrame:
    """Extract posts that have an id and delete notices (flagged ``is_deleted``) into the archive's columns.

    An id must be a JSON integer that fits in a long. Any other value is treated as null.
    """

    def parse_id(field: str) -> Column:
        return payloads.json_integer(F.col(field)).try_cast("bigint")

    parsed = with_computed(
        _parse_json_fields(lines, "id", "author", "reply_to_id", "repost_of", "delete"),
        _author=payloads.json_object(F.col("_object.author"), "id", "handle"),
        _original=payloads.json_object(F.col("_object.repost_of"), "id"),
        _notice=payloads.json_object(F.col("_object.delete"), "id"),
    )
    return parsed.select(
        *lines.drop("payload").columns,
        F.when(F.expr(_IS_POST), parse_id("_object.id"))
        .otherwise(parse_id("_notice.id"))
        .alias("post_id"),
        F.col("_time").alias("timestamp_ms"),
        F.col("_text").alias("text"),
        F.col("_lang").alias("lang"),
        parse_id("_author.id").alias("author_id"),
        payloads.json_string(F.col("_author.handle")).alias("author_handle"),
        parse_id("_object.reply_to_id").alias("reply_to_id"),
        parse_id("_original.id").alias("repost_of_id"),
        F.expr(f"NOT ({_IS_POST}) AS is_deleted"),
    ).filter("post_id IS NOT NULL")


def project_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the timestamp and the text, dropping posts with a null timestamp or text."""
    return posts.select(*extra_cols, "timestamp_ms", "text").filter(
        "timestamp_ms IS NOT NULL AND text IS NOT NULL"
    )


def filter_valid_timestamps(posts: DataFrame) -> DataFrame:
    """Keep posts with a valid ``timestamp_ms`` and add its numeric value as ``posted_ms``."""
    return with_computed(posts, posted_ms=epoch_ms("timestamp_ms")).filter(
        "posted_ms IS NOT NULL"
    )


def filter_language(posts: DataFrame, languages: Sequence[str] = ENGLISH) -> DataFrame:
    """Keep posts whose ``lang`` tag exactly matches one of ``languages``."""
    return posts.filter(F.col("lang").isin(*languages))


def filter_track(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep posts that contain one of the lowercase ``keywords`` as a whole word, ignoring the text's case."""
    lowercased = with_computed(posts, _lowered=F.lower("text"))
    keyword_array = nested_literal(list(keywords), "array<string>")
    return lowercased.filter(
        F.exists(
            keyword_array, lambda keyword: contains_keyword(F.col("_lowered"), keyword)
        )
    ).drop("_lowered")


def encode_messages(posts: DataFrame) -> DataFrame:
    """Replace ``timestamp_ms`` and ``text`` with a message ``payload`` that encodes both."""
    return posts.withColumn(
        "payload", payloads.encode_pair("timestamp_ms", "text")
    ).drop("timestamp_ms", "text")


def crawl(
    lines: DataFrame, topic: Topic, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Convert a feed to messages, one per matching phrase in each post that contains the topic's anchor keyword."""
    tracked_posts = filter_track(
        filter_language(extract_posts(lines), languages), [topic.anchor]
    )
    return encode_messages(project_posts(match_phrases(tracked_posts, topic)))


def hourly_crawl_funnel(
    lines: DataFrame, topic: Topic, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Count the lines that pass each step of ``crawl``, per hour of ``received_at``."""
    parsed = parse_feed(lines.select("received_at", "payload"))
    parsed = with_computed(
        parsed, lowered=F.when(F.col("lang").isin(*languages), F.lower("text"))
    )
    parsed = with_computed(
        parsed, tracked=F.when(topic.is_named(F.col("lowered")), F.col("lowered"))
    )
    matched = topic.with_phrases(parsed, "tracked").withColumn(
        "matches", F.array_size("phrases")
    )
    return matched.groupBy(hour_key("received_at").alias("hour_ms")).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(outcome = 'malformed') AS n_malformed"),
        F.expr("count_if(outcome = 'post') AS n_posts"),
        F.expr("count(lowered) AS n_english"),
        F.expr("count(matches) AS n_tracked"),
        F.expr("count_if(matches > 0) AS n_on_topic"),
        F.expr("coalesce(sum(matches), 0) AS n_messages"),
    )


def queue_entries_to_messages(entries: DataFrame) -> DataFrame:
    """Decode entries as UTF-8 messages with the queue name as topic. ``repaired`` flags replaced invalid bytes."""
    return entries.select(
        "entry_id",
        F.col("queue_name").alias("topic"),
        payloads.decode_utf8(F.col("payload")).alias("message"),
        F.expr("NOT is_valid_utf8(string(payload)) AS repaired"),
    )
