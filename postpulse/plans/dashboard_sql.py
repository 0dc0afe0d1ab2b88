"""DuckDB SQL for the expected results of the ``dashboard`` queries."""

from postpulse.plans.shared_sql import HAS_KNOWN_TIME, STORED_LABEL, day, hour, seconds

_LABELS = "unnest(['positive', 'negative', 'neutral'])"


def ranking(relation: str, column: str) -> str:
    """Build a subquery that ranks a column's values by frequency, with percentages and cumulative percentages."""
    return f"""(
    SELECT {column}, freq, 100 * freq / sum(freq) OVER () AS pct, row_number() OVER w AS place,
           100 * sum(freq) OVER w / sum(freq) OVER () AS covered_pct
    FROM (SELECT lower({column}) AS {column}, count(*) AS freq FROM {relation} WHERE {column} != '' GROUP BY 1)
    WINDOW w AS (ORDER BY freq DESC, {column}))"""


def top_five(relation: str, column: str) -> str:
    return f"SELECT place::INT AS place, {column}, freq, pct FROM {ranking(relation, column)} WHERE place <= 5"


def _filled_hours(statuses: str) -> str:
    return f"""
    SELECT hour_ms, label AS sentiment, count(*) FILTER (lower(sentiment) = label) AS n
    FROM (SELECT {hour("status_time")} AS hour_ms, sentiment, {_LABELS} AS label FROM {statuses}) GROUP BY 1, 2"""


def report_figures(statuses: str, hashtags: str, terms: str) -> str:
    """Build the query for the report metrics that do not depend on the summary table."""
    return f"""
    SELECT 'stats' AS section, 'num_processed' AS item, 0 AS place, NULL::BIGINT AS hour_ms, count(*) AS n,
           NULL::DOUBLE AS pct
    FROM {statuses}
    UNION ALL
    SELECT 'sentiment', label, 0, NULL, count(sentiment),
           100 * count(sentiment) / (SELECT greatest(count(*), 1) FROM {statuses})
    FROM (SELECT {_LABELS} AS label) LEFT JOIN {statuses} ON lower(sentiment) = label GROUP BY label
    UNION ALL
    SELECT 'hourly', sentiment, (dense_rank() OVER (ORDER BY hour_ms))::INT, hour_ms, n, NULL
    FROM ({_filled_hours(statuses)})
    UNION ALL SELECT 'hashtag', hashtag, place, NULL, freq, pct FROM ({top_five(hashtags, "hashtag")})
    UNION ALL SELECT 'term', term, place, NULL, freq, pct FROM ({top_five(terms, "term")})"""


BATCH_GAPS = f"""
SELECT process_time, {seconds("process_time")} - lag({seconds("process_time")}) OVER (ORDER BY process_time) AS gap_s
FROM stored_batches QUALIFY gap_s IS NOT NULL"""

BATCH_COUNT = "SELECT count(*) AS num_batch FROM stored_batches"

AVG_BATCH_GAP = f"SELECT coalesce(floor(avg(gap_s)), 0)::BIGINT AS avg_time_window FROM ({BATCH_GAPS})"

DASHBOARD_REPORT = f"""
{report_figures("stored_statuses", "stored_hashtags", "stored_terms")}
UNION ALL SELECT 'stats', 'num_batch', 0, NULL, ({BATCH_COUNT}), NULL
UNION ALL SELECT 'stats', 'avg_time_window', 0, NULL, ({AVG_BATCH_GAP}), NULL"""

HOUR_KEY = f"SELECT status_time, {hour('status_time')} AS hour_ms FROM stored_statuses"

NORMALIZE_KEY = "SELECT DISTINCT hashtag, lower(hashtag) AS key FROM stored_hashtags"

OBSERVED_HOURS = (
    f"SELECT DISTINCT {hour('status_time')} AS hour_ms FROM stored_statuses"
)

HOURLY_SENTIMENT = f"""
SELECT {hour("status_time")} AS hour_ms, {STORED_LABEL} AS sentiment, count(*) AS n
FROM stored_statuses GROUP BY 1, 2"""

HOURLY_SENTIMENT_WIDE = f"""
SELECT {hour("status_time")} AS hour_ms, count(*) FILTER (lower(sentiment) = 'positive') AS positive,
       count(*) FILTER (lower(sentiment) = 'negative') AS negative,
       count(*) FILTER (lower(sentiment) = 'neutral') AS neutral
FROM stored_statuses GROUP BY 1"""

PIVOT_HOURLY = HOURLY_SENTIMENT_WIDE

FILL_HOURLY = _filled_hours("stored_statuses")

HOURLY_SERIES = f"""
WITH points AS (
    SELECT * FROM ({FILL_HOURLY})
    QUALIFY n > 0 OR 1 = row_number() OVER (
        PARTITION BY hour_ms ORDER BY n, list_position(['positive', 'negative', 'neutral'], sentiment)))
SELECT sentiment, coalesce(list({{'hour_ms': hour_ms, 'n': n}} ORDER BY hour_ms) FILTER (n >= 0), []) AS points
FROM (SELECT {_LABELS} AS sentiment) LEFT JOIN points USING (sentiment) GROUP BY 1"""

TOTAL_PROCESSED = "SELECT count(*) AS num_processed FROM stored_statuses"

SENTIMENT_COUNTS = f"""
SELECT sentiment, count(one) AS n
FROM (SELECT {STORED_LABEL} AS sentiment, 1 AS one FROM stored_statuses)
FULL JOIN (SELECT {_LABELS} AS sentiment) USING (sentiment) GROUP BY 1"""

SENTIMENT_SHARE = (
    f"SELECT *, 100 * n / greatest(sum(n) OVER (), 1) AS pct FROM ({SENTIMENT_COUNTS})"
)

HASHTAG_COUNTS = f"SELECT hashtag, freq FROM {ranking('stored_hashtags', 'hashtag')}"

TERM_COUNTS = f"SELECT term, freq FROM {ranking('stored_terms', 'term')}"

TOP_HASHTAGS = top_five("stored_hashtags", "hashtag")

TOP_TERMS = top_five("stored_terms", "term")

HASHTAG_SHARE = (
    f"SELECT hashtag, freq, pct, place FROM {ranking('stored_hashtags', 'hashtag')}"
)

TERM_SHARE = f"SELECT * FROM {ranking('stored_terms', 'term')}"

ANALYZER_RUNS = f"""
WITH gaps AS (
    SELECT process_time, coalesce(status_count, 0) AS size,
           {seconds("process_time")} - lag({seconds("process_time")}) OVER (ORDER BY process_time) AS gap
    FROM stored_batches),
numbered AS (SELECT *, count(*) FILTER (gap > 60) OVER (ORDER BY process_time) AS run FROM gaps)
SELECT min(process_time) AS run_start, max(process_time) AS run_end, count(*) AS n_batches,
       sum(size)::BIGINT AS n_statuses, max(size) AS largest_batch, max(gap) FILTER (gap > 60) AS pause_s
FROM numbered GROUP BY run"""

PROCESSING_LAG = f"""
WITH lags AS (
    SELECT {day("process_time")} AS day, {seconds("process_time")} - {seconds("status_time")} AS lag,
           {hour("status_time")} < {hour("process_time")} AS late
    FROM stored_statuses WHERE {HAS_KNOWN_TIME}),
days AS (
    SELECT day, count(*) AS n, list(lag ORDER BY lag) AS sorted, count(*) FILTER (late) AS n_late
    FROM lags GROUP BY 1)
SELECT day, n, sorted[(50 * n + 99) // 100] AS p50_s, sorted[(95 * n + 99) // 100] AS p95_s,
       sorted[(99 * n + 99) // 100] AS p99_s, sorted[n] AS max_s, n_late
FROM days"""
