"""Ingestion queries for the raw feed, topic filtering, the queues and the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import payloads, times
from postpulse.operators import feed, messages, topics
from postpulse.operators.frames import with_computed
from postpulse.plans import DEFAULT_ANCHOR
from postpulse.schemas import REJECTS
from postpulse.sources import feeds
from postpulse.sources.logs import AppendLog
from postpulse.sources.tables import TableReader
from postpulse.sources.workspace import materialize, new_temp_folder
from postpulse.streaming.archive import PostArchive
from postpulse.streaming.ingest import Crawler, Relay
from postpulse.streaming.replay import Replay


def _parse_payload_pair(messages_df: DataFrame) -> DataFrame:
    parsed_df = with_computed(messages_df, pair=payloads.parse_pair(F.col("payload")))
    return parsed_df.selectExpr("pair[0] AS timestamp_ms", "pair[1] AS text", "payload")


def crawl_feed(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Replay the raw feed through the crawler, with a restart, and return the logged messages.

    An English post that contains the anchor as a whole word is logged once per matching phrase.

    Columns: timestamp_ms, text, payload
    """
    tables = TableReader(spark, data_dir)
    crawler = Crawler(new_temp_folder(spark, "crawler"), tables.topics().topic(anchor))
    Replay(tables.read("feed_lines"), "line_id", as_lines=True).play_with_restart(
        crawler
    )
    return _parse_payload_pair(crawler.messages())


def relay_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all queue entries through the relay, with a restart, and return the published messages.

    Invalid UTF-8 bytes are replaced with U+FFFD so that subscribers do not have to handle them.

    Columns: entry_id, topic, message, repaired
    """
    relay = Relay(new_temp_folder(spark, "relay"))
    Replay(
        TableReader(spark, data_dir).read("queue_entries"), "entry_id"
    ).play_with_restart(relay)
    return relay.published()


def feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the post archive by replaying the raw feed, with a restart.

    Posts are deduplicated, keeping the earliest feed line. Posts deleted by the provider are excluded, whether the
    deletion notice arrived before or after the post. Replies to deleted posts are retained.

    Columns: post_id, timestamp_ms, text, lang, author_id, author_handle, reply_to_id, repost_of_id
    """
    archive = PostArchive(new_temp_folder(spark, "archive"))
    Replay(
        TableReader(spark, data_dir).read("feed_lines"), "line_id"
    ).play_with_restart(archive)
    return archive.current()


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed line and extract the fields of posts.

    The outcome is 'post', 'blank' for a keep-alive, 'malformed' for an invalid line, or 'other' for a notice.

    Columns: line_id, outcome, timestamp_ms, text, lang
    """
    return feed.parse_feed(
        TableReader(spark, data_dir).texts("feed_lines").select("line_id", "payload")
    )


def feed_funnel(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Count the feed lines that pass each crawler filter, per hour.

    When message volume drops, this shows whether the provider, the language filter or the phrase list is the cause.

    Columns: hour_ms, n_lines, n_malformed, n_posts, n_english, n_tracked, n_on_topic, n_messages
    """
    tables = TableReader(spark, data_dir)
    return feed.hourly_crawl_funnel(
        tables.texts("feed_lines"), tables.topics().topic(anchor)
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to JSON Lines files and read the posts back.

    Columns: timestamp_ms, text, lang
    """
    landing_dir = new_temp_folder(spark, "feed")
    feeds.normalize_payload_lines(
        TableReader(spark, data_dir).texts("feed_lines").select("payload")
    ).write.text(landing_dir.path)
    return feeds.read_posts(spark, landing_dir.path)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary queue payloads into the text that subscribers receive.

    Columns: payload
    """
    queue_options = {
        "path": TableReader(spark, data_dir).location("queue_entries").path
    }
    return feeds.read_messages(spark, "parquet", queue_options, column="payload binary")


def write_messages(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Append archived posts that match the topic to a message log, then read them back and decode them.

    Columns: timestamp_ms, text
    """
    log_options = {"path": new_temp_folder(spark, "messages").path}
    feeds.write_messages(
        feed.encode_messages(posts_on_topic(spark, data_dir, anchor)),
        "text",
        log_options,
    )
    return _parse_payload_pair(feeds.read_messages(spark, "text", log_options)).drop(
        "payload"
    )


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive rows with a non-null timestamp and text.

    Columns: post_id, timestamp_ms, text
    """
    return feed.project_posts(TableReader(spark, data_dir).read("posts"), "post_id")


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive rows tagged as English.

    Columns: post_id, timestamp_ms, text, lang, author_id, author_handle, reply_to_id, repost_of_id
    """
    return feed.filter_language(TableReader(spark, data_dir).read("posts"))


def filter_track(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Return archive rows that contain the anchor as a whole word.

    Columns: post_id, text
    """
    return feed.filter_track(
        TableReader(spark, data_dir).texts("posts").select("post_id", "text"), [anchor]
    )


def posts_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English posts that contain tracked keywords as whole words, with the matched keywords.

    The keywords are the anchors of all topics. '#Acme' matches acme, but 'acmecorp' does not.

    Columns: post_id, text, keywords
    """
    tables = TableReader(spark, data_dir)
    return topics.tracked_keywords(
        tables.english_posts().select("post_id", "text"), tables.topics()
    )


def filter_topic(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Return archive rows that contain the anchor and at least one of its phrases.

    Columns: post_id, text
    """
    tables = TableReader(spark, data_dir)
    return topics.filter_topic(
        tables.texts("posts"), tables.topics().topic(anchor)
    ).select("post_id", "text")


def posts_on_topic(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Return distinct posts that match the topic, with the number of matching phrases.

    Use this where the crawler's one message per phrase would overcount. No language filter is applied.

    Columns: post_id, timestamp_ms, text, n_phrases
    """
    tables = TableReader(spark, data_dir)
    posts_df = feed.project_posts(tables.texts("posts"), "post_id")
    return topics.filter_topic(posts_df, tables.topics().topic(anchor)).distinct()


def match_phrases(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Return each archive row once per matching topic phrase, as the crawler would emit it.

    Columns: post_id, phrase
    """
    tables = TableReader(spark, data_dir)
    return topics.match_phrases(
        tables.texts("posts"), tables.topics().topic(anchor)
    ).select("post_id", "phrase")


def phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every post against the phrases of all topics.

    A match requires both the anchor and the phrase as literal substrings of the lowercased text. Duplicate posts
    count once.

    Columns: post_id, anchor, phrase
    """
    tables = TableReader(spark, data_dir)
    return (
        tables.topics()
        .matches(tables.texts("posts"))
        .select("post_id", "anchor", "phrase")
        .distinct()
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archive row that has a timestamp and text as a message payload.

    Columns: post_id, payload
    """
    return feed.encode_messages(
        feed.project_posts(TableReader(spark, data_dir).texts("posts"), "post_id")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original timestamp and text of each valid message.

    Columns: message_id, posted_ms, text
    """
    decoded_df = messages.decode_messages(
        TableReader(spark, data_dir).texts("messages")
    )
    return decoded_df.select("message_id", "posted_ms", "text")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and text of each valid message, normalized for storage.

    The timestamp is truncated to the second, and only A to Z are lowercased.

    Columns: message_id, status_time, status
    """
    decoded_df = messages.decode_messages(
        TableReader(spark, data_dir).texts("messages")
    )
    return decoded_df.select("message_id", "status_time", "status")


def split_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by arrival day and validation outcome ('valid' or the rejection reason).

    Columns: day, outcome, n
    """
    validated_df = messages.validate_messages(
        TableReader(spark, data_dir).texts("messages")
    )
    valid_df, rejected_df = messages.split_invalid(
        materialize(validated_df.select("arrived_at", "reason"))
    )
    outcomes_df = valid_df.withColumn("outcome", F.lit("valid")).union(rejected_df)
    return outcomes_df.groupBy(times.utc_day("arrived_at").alias("day"), "outcome").agg(
        F.count("*").alias("n")
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages and their rejection reasons to a quarantine table and read them back.

    The reason is 'not_a_pair', 'bad_time' or 'bad_text'. The raw payload is preserved so that it can be fixed and
    resent.

    Columns: message_id, arrived_at, payload, reason
    """
    _, rejected_df = messages.split_invalid(
        messages.validate_messages(TableReader(spark, data_dir).texts("messages"))
    )
    quarantine = AppendLog(new_temp_folder(spark, "rejects"), REJECTS)
    quarantine.append("retained", rejected_df)
    return quarantine.read()
