"""DuckDB SQL for the expected results of the ``ingest`` queries."""

from postpulse.plans.shared_sql import (
    CHECKED_MESSAGES,
    CRAWLED,
    ENGLISH_POSTS,
    PARSED_FEED,
    POSTS,
    VALID_MESSAGES,
    day,
    hour,
    matches,
    names,
)


def _extract_json_id(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '{path}' AS BIGINT) END"


FEED_ARCHIVE = f"""
WITH lines AS (
    SELECT *, CASE WHEN outcome IN ('post', 'other') THEN payload END AS doc
    FROM {PARSED_FEED} JOIN feed_lines USING (line_id))
SELECT {_extract_json_id("$.id")} AS post_id, timestamp_ms, text, lang, {_extract_json_id("$.author.id")} AS author_id,
       CASE WHEN json_type(doc, '$.author.handle') = 'VARCHAR' THEN doc ->> '$.author.handle' END AS author_handle,
       {_extract_json_id("$.reply_to_id")} AS reply_to_id, {_extract_json_id("$.repost_of.id")} AS repost_of_id
FROM lines ANTI JOIN (SELECT {_extract_json_id("$.delete.id")} AS deleted FROM lines WHERE outcome = 'other')
    ON deleted = {_extract_json_id("$.id")}
WHERE outcome = 'post' AND post_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY post_id)"""

CRAWLED_POSTS = f"SELECT timestamp_ms, text FROM {CRAWLED}"

FEED_PARSE = f"SELECT line_id, outcome, timestamp_ms, text, lang FROM {PARSED_FEED}"

FEED_FUNNEL = f"""
SELECT {hour("received_at")} AS hour_ms, count(*) AS n_lines,
       count(*) FILTER (outcome = 'malformed') AS n_malformed, count(*) FILTER (outcome = 'post') AS n_posts,
       count(*) FILTER (lang = 'en') AS n_english,
       count(*) FILTER (lang = 'en' AND {names("text", "'acme'")}) AS n_tracked,
       count(sent) AS n_on_topic, coalesce(sum(sent), 0)::BIGINT AS n_messages
FROM {PARSED_FEED} LEFT JOIN (SELECT line_id, count(*) AS sent FROM {CRAWLED} GROUP BY 1) USING (line_id)
GROUP BY 1"""

READ_POSTS = (
    f"SELECT timestamp_ms, text, lang FROM {PARSED_FEED} WHERE outcome = 'post'"
)

PROJECT_POSTS = "SELECT post_id, timestamp_ms, text FROM posts WHERE timestamp_ms IS NOT NULL AND text IS NOT NULL"

FILTER_LANGUAGE = "SELECT * FROM posts WHERE lang = 'en'"

FILTER_TRACK = f"""SELECT post_id, text FROM posts WHERE {names("text", "'acme'")}"""

POSTS_TRACKED = f"""
SELECT post_id, text, list(anchor ORDER BY anchor) AS keywords
FROM {ENGLISH_POSTS} JOIN (SELECT DISTINCT anchor FROM topic_phrases)
    ON CASE WHEN contains(lower(text), anchor) THEN {names("text", "anchor")} END
GROUP BY 1, 2"""

FILTER_TOPIC = f"""
SELECT post_id, text FROM posts WHERE post_id IN (SELECT post_id FROM {matches(POSTS)} WHERE anchor = 'acme')"""

POSTS_ON_TOPIC = f"""
SELECT post_id, timestamp_ms, text, count(*)::INT AS n_phrases
FROM {matches(POSTS)} WHERE anchor = 'acme' AND timestamp_ms IS NOT NULL GROUP BY 1, 2, 3"""

WRITE_MESSAGES = f"SELECT timestamp_ms, text FROM ({POSTS_ON_TOPIC})"

MATCH_PHRASES = f"SELECT post_id, phrase FROM {matches('posts')} WHERE anchor = 'acme'"

PHRASE_MATCHES = f"SELECT post_id, anchor, phrase FROM {matches(POSTS)}"

DECODE_MESSAGES = f"SELECT message_id, posted_ms, text FROM {VALID_MESSAGES}"

MESSAGE_DECODE = f"SELECT message_id, status_time, status FROM {VALID_MESSAGES}"

SPLIT_INVALID = f"""
SELECT {day("arrived_at")} AS day, coalesce(reason, 'valid') AS outcome, count(*) AS n
FROM {CHECKED_MESSAGES} GROUP BY 1, 2"""

MESSAGE_REJECTS = f"SELECT message_id, arrived_at, payload, reason FROM {CHECKED_MESSAGES} WHERE reason IS NOT NULL"
