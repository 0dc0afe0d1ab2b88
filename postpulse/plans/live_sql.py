"""DuckDB SQL for the expected final results of the ``live`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.dashboard_sql import DASHBOARD_REPORT, HOURLY_SENTIMENT, top_five
from postpulse.plans.shared_sql import HAS_KNOWN_TIME, SCORED_MESSAGES, VALID_MESSAGES

_TIMED_HASHTAGS = f"""(
    SELECT lower(hashtag) AS hashtag, status_time FROM stored_hashtags WHERE {HAS_KNOWN_TIME} AND hashtag != '')"""


def _item_counts(column: str) -> str:
    return f"""
    SELECT lower({column}) AS {column}, count(*) AS freq, min(status_time) FILTER ({HAS_KNOWN_TIME}) AS first_seen,
           max(status_time) FILTER ({HAS_KNOWN_TIME}) AS last_seen
    FROM stored_{column}s WHERE {column} != '' GROUP BY 1"""


LIVE_COUNTS = DASHBOARD_REPORT

LIVE_HOURLY_SENTIMENT = HOURLY_SENTIMENT

LIVE_TERM_COUNTS = _item_counts("term")

LIVE_HASHTAG_COUNTS = _item_counts("hashtag")

LIVE_TOPIC_SENTIMENT = f"""
WITH members AS (
    SELECT DISTINCT line_id, anchor, sentiment FROM {sql.matches(sql.scored(sql.PARSED_FEED))} WHERE lang = 'en')
SELECT anchor, n, 100 * n_negative / greatest(n, 1) AS pct_negative, 100 * n_neutral / greatest(n, 1) AS pct_neutral,
       100 * n_positive / greatest(n, 1) AS pct_positive
FROM (SELECT anchor, count(line_id) AS n, {sql.LABEL_COUNTS}
      FROM (SELECT DISTINCT anchor FROM topic_phrases) LEFT JOIN members USING (anchor) GROUP BY 1)"""

LIVE_SLIDING_HASHTAGS = f"""
SELECT (floor(epoch(status_time) / 900)::BIGINT - back) * 900000 AS window_ms, hashtag, count(*) AS freq
FROM (SELECT *, unnest(range(4)) AS back FROM {_TIMED_HASHTAGS}) GROUP BY 1, 2 HAVING freq >= 3"""

LIVE_HASHTAG_BURSTS = f"""
WITH paused AS (
    SELECT *,
        epoch_us(status_time) - lag(epoch_us(status_time)) OVER (PARTITION BY hashtag ORDER BY status_time) AS pause
    FROM {_TIMED_HASHTAGS}),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY hashtag ORDER BY status_time) AS burst
    FROM paused)
SELECT hashtag, min(status_time) AS first_time, max(status_time) AS last_time, count(*) AS freq
FROM numbered GROUP BY hashtag, burst HAVING freq >= 5"""

LIVE_TOP_HASHTAGS = top_five(
    f"(SELECT unnest({sql.hashtags('text')}) AS hashtag FROM {VALID_MESSAGES})",
    "hashtag",
)

LIVE_DISTINCT_MESSAGES = f"SELECT DISTINCT posted_ms, text FROM {VALID_MESSAGES}"

LIVE_NEGATIVE_ALERTS = f"""
WITH counted AS (
    SELECT phrase, message_id, arrived_at, row_number() OVER recent AS place,
           count(*) FILTER (sentiment = 'Negative') OVER recent AS n
    FROM {SCORED_MESSAGES} JOIN {sql.PHRASES} ON anchor = 'acme' AND contains(status, phrase)
    WINDOW recent AS (PARTITION BY phrase ORDER BY arrived_at, message_id ROWS 9 PRECEDING)),
turns AS (
    SELECT * FROM counted WHERE place >= 10 AND (n >= 4 OR n <= 1)
    QUALIFY (n >= 4) != lag(n >= 4, 1, false) OVER (PARTITION BY phrase ORDER BY place))
SELECT phrase, message_id AS raised_id, arrived_at AS raised_at,
       lead(message_id) OVER w AS cleared_id, lead(arrived_at) OVER w AS cleared_at
FROM turns WINDOW w AS (PARTITION BY phrase ORDER BY place) QUALIFY n >= 4"""

LIVE_REPLY_SENTIMENT = f"""
WITH labelled AS (SELECT * FROM {sql.scored(sql.POSTS)} WHERE text IS NOT NULL)
SELECT reply.post_id AS reply_id, parent.post_id AS parent_id, reply.ms - parent.ms AS delay_ms,
       reply.sentiment AS reply_sentiment, parent.sentiment AS parent_sentiment
FROM labelled reply JOIN labelled parent ON reply.reply_to_id = parent.post_id
WHERE reply_id != parent_id AND delay_ms BETWEEN 0 AND 3600000"""

LIVE_CLOSED_HOURS = f"""
SELECT {sql.hour("status_time")} AS hour_ms, {sql.LABEL_COUNTS}
FROM {SCORED_MESSAGES}
WHERE epoch_us(arrived_at) < (hour_ms + 3 * 3600000) * 1000
  AND (SELECT max(epoch_us(arrived_at)) FROM messages) >= (hour_ms + 3 * 3600000) * 1000
GROUP BY 1"""
