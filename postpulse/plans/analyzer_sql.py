"""Reference DuckDB SQL for the ``analyzer`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.dashboard_sql import report_figures
from postpulse.plans.shared_sql import SCORED_MESSAGES, STOP_LIST

_ROW_COUNTS = f"""{sql.LABEL_COUNTS},
    sum(len({sql.hashtags("text")}))::BIGINT AS n_hashtags, sum(len({sql.terms("text")}))::BIGINT AS n_terms"""


def _slot_end(slot_seconds: int) -> str:
    return f"to_timestamp((floor(epoch(arrived_at) / {slot_seconds}) + 1) * {slot_seconds}) AS process_time"


def _row_counts_per_slot(slot_seconds: int) -> str:
    return f"""
    SELECT {_slot_end(slot_seconds)}, count(*) AS status_count, {_ROW_COUNTS}
    FROM {SCORED_MESSAGES}, {STOP_LIST} GROUP BY 1"""


ANALYZE = f"SELECT message_id, status_time, status, sentiment FROM {SCORED_MESSAGES}"

STAMP_BATCH = f"SELECT message_id, {_slot_end(5)} FROM messages"

STATUS_ROWS = (
    f"SELECT {_slot_end(5)}, status_time, status, sentiment FROM {SCORED_MESSAGES}"
)

BATCH_SUMMARY = f"SELECT {_slot_end(5)}, count(*) AS status_count FROM {sql.VALID_MESSAGES} GROUP BY 1"

FAN_OUT = _row_counts_per_slot(86_400)

ANALYZE_BACKFILL = _row_counts_per_slot(5)

ANALYZE_STREAM = f"""
WITH analyzed AS {SCORED_MESSAGES}
SELECT 'statuses' AS table_name, status_time, status AS content, sentiment FROM analyzed
UNION ALL SELECT 'hashtags', status_time, unnest({sql.hashtags("text")}), NULL FROM analyzed
UNION ALL SELECT 'terms', status_time, unnest({sql.terms("text")}), NULL FROM analyzed, {STOP_LIST}"""

ANALYZE_RESUME = f"""
SELECT {sql.hour("status_time")} AS hour_ms, count(*) AS n_statuses, {_ROW_COUNTS},
       (sum(count(*)) OVER ())::BIGINT AS summary_total
FROM {SCORED_MESSAGES}, {STOP_LIST} GROUP BY 1"""

RUN_STREAM = ANALYZE_RESUME

RESUME_STREAM = f"""
SELECT {sql.hour("status_time")} AS hour_ms, lower(sentiment) AS sentiment, count(*) AS n
FROM {SCORED_MESSAGES} GROUP BY 1, 2"""

FEED_TO_REPORT = f"""
WITH sent AS (
    SELECT text, to_timestamp({sql.VALID_TIMESTAMP_MS} // 1000) AS status_time FROM {sql.CRAWLED}
    WHERE status_time IS NOT NULL),
statuses AS {sql.scored("sent")},
hashtags AS (SELECT unnest({sql.hashtags("text")}) AS hashtag FROM sent),
terms AS (SELECT unnest({sql.terms("text")}) AS term FROM sent, {STOP_LIST})
{report_figures("statuses", "hashtags", "terms")}"""
