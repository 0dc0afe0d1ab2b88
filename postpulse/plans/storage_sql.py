"""DuckDB reference SQL for the ``storage`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.shared_sql import day, hour

_ALL_ROWS = """(
    SELECT 'stored_statuses' AS table_name, process_time, status_time AS time, length(status) AS content
    FROM stored_statuses
    UNION ALL SELECT 'stored_hashtags', process_time, status_time, length(hashtag) FROM stored_hashtags
    UNION ALL SELECT 'stored_terms', process_time, status_time, length(term) FROM stored_terms
    UNION ALL SELECT 'stored_batches', process_time, process_time, status_count FROM stored_batches)"""

APPEND_STATUSES = "SELECT * FROM stored_statuses"

APPEND_HASHTAGS = "SELECT * FROM stored_hashtags"

APPEND_TERMS = "SELECT * FROM stored_terms"

APPEND_SUMMARY = "SELECT * FROM stored_batches"

READ_TABLE = f"""
SELECT table_name, {day("process_time")} AS day, count(*) AS n_rows, count(*) - count(content) AS n_null,
       coalesce(sum(content), 0)::BIGINT AS content_total, min(time) AS first_time, max(time) AS last_time
FROM {_ALL_ROWS} GROUP BY 1, 2"""

CREATE_TABLES = READ_TABLE

STORE_DATABASE_ROUND_TRIP = READ_TABLE

STORE_COMPACT = f"""
SELECT table_name, {day("time")} AS day, count(*) AS n_rows, count(DISTINCT process_time) AS n_batches,
       min(process_time) AS first_batch, max(process_time) AS last_batch
FROM {_ALL_ROWS} GROUP BY 1, 2"""

STORE_RECONCILE = f"""
SELECT process_time, count(*) FILTER (table_name = 'stored_statuses') AS n_statuses,
       count(*) FILTER (table_name = 'stored_hashtags') AS n_hashtags,
       count(*) FILTER (table_name = 'stored_terms') AS n_terms,
       count(*) FILTER (table_name = 'stored_batches') AS n_summaries,
       coalesce(sum(content) FILTER (table_name = 'stored_batches'), 0)::BIGINT AS claimed,
       CASE WHEN n_statuses = 0 THEN 'no_statuses' WHEN n_summaries = 0 THEN 'no_summary'
            WHEN claimed != n_statuses THEN 'count_differs' ELSE 'ok' END AS verdict
FROM {_ALL_ROWS} GROUP BY 1"""

STORE_REPAIR = f"""
SELECT *, count(*) AS n_added FROM (
    (SELECT 'hashtags' AS table_name, process_time, status_time, unnest({sql.hashtags("status")}) AS item
     FROM stored_statuses
     EXCEPT ALL SELECT 'hashtags', process_time, status_time, lower(hashtag) FROM stored_hashtags)
    UNION ALL
    (SELECT 'terms', process_time, status_time, unnest({sql.terms("status")}) FROM stored_statuses, {sql.STOP_LIST}
     EXCEPT ALL SELECT 'terms', process_time, status_time, lower(term) FROM stored_terms))
GROUP BY ALL"""

HISTORY_RELABEL = f"""
WITH history AS (SELECT status_time, status AS text, {sql.STORED_LABEL} AS old_label FROM stored_statuses)
SELECT {day("status_time")} AS day, old_label, coalesce(lower(sentiment), old_label) AS new_label, count(*) AS n
FROM {sql.scored("history")} GROUP BY 1, 2, 3"""

COUNTS_MERGE = f"""
SELECT {hour("status_time")} AS hour_ms, lower(sentiment) AS sentiment, count(*) FILTER (NOT added) AS n_before,
       count(*) FILTER (added) AS n_added, count(*) AS n
FROM (SELECT status_time, sentiment, false AS added FROM stored_statuses
      UNION ALL SELECT status_time, sentiment, true FROM {sql.SCORED_MESSAGES})
WHERE lower(sentiment) IN ('positive', 'negative', 'neutral') GROUP BY 1, 2"""
