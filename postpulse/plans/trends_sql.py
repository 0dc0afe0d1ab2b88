"""DuckDB reference SQL for the ``trends`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.shared_sql import HAS_KNOWN_TIME, LABEL_COUNTS, day, hour

_HOURLY_COUNTS = f"""(
    SELECT {hour("status_time")} AS hour_ms, count(*) AS n, {LABEL_COUNTS}
    FROM stored_statuses WHERE {HAS_KNOWN_TIME} GROUP BY 1)"""


def _daily_counts_sql(item_col: str) -> str:
    return f"""(
    SELECT {day("status_time")} AS day, lower({item_col}) AS {item_col}, count(*) AS freq
    FROM stored_{item_col}s WHERE {HAS_KNOWN_TIME} AND {item_col} != '' GROUP BY 1, 2)"""


def _cumulative_top_items_sql(item_col: str) -> str:
    return f"""(
    SELECT day, list(item ORDER BY freq DESC, item)[:5] AS {item_col}s
    FROM (SELECT day, lower({item_col}) AS item, count(*) AS freq
          FROM days JOIN stored_{item_col}s ON {day("process_time")} <= day WHERE {item_col} != '' GROUP BY 1, 2)
    GROUP BY 1)"""


REPORT_AS_OF = f"""
WITH days AS (SELECT DISTINCT {day("process_time")} AS day FROM stored_statuses),
labels AS (
    SELECT day, count(*) AS n, {LABEL_COUNTS}
    FROM days JOIN stored_statuses ON {day("process_time")} <= day GROUP BY 1)
SELECT day, n AS num_processed, 100 * n_positive / n AS pct_positive, 100 * n_negative / n AS pct_negative,
       100 * n_neutral / n AS pct_neutral, coalesce(hashtags, []) AS top_hashtags, coalesce(terms, []) AS top_terms
FROM labels LEFT JOIN {_cumulative_top_items_sql("hashtag")} USING (day) LEFT JOIN {_cumulative_top_items_sql("term")} USING (day)"""

SENTIMENT_ROLLING = f"""
SELECT hour_ms, n, (sum(n) OVER recent)::BIGINT AS n_24h,
       100 * sum(n_positive - n_negative) OVER recent / sum(n) OVER recent AS net_24h,
       100 * sum(n_positive - n_negative) OVER earlier / sum(n) OVER earlier AS net_before
FROM {_HOURLY_COUNTS}
WINDOW recent AS (ORDER BY hour_ms // 3600000 RANGE 23 PRECEDING),
       earlier AS (ORDER BY hour_ms // 3600000 RANGE BETWEEN 47 PRECEDING AND 24 PRECEDING)"""

SENTIMENT_ROLLUP = f"""
WITH timed AS (SELECT make_timestamp(epoch_us(status_time)) AS t, sentiment FROM stored_statuses WHERE {HAS_KNOWN_TIME})
SELECT level, bucket, count(*) AS n, {LABEL_COUNTS}
FROM (SELECT sentiment, unnest(['day', 'week', 'weekday', 'clock_hour', 'all']) AS level,
             unnest([strftime(t, '%Y-%m-%d'), strftime(date_trunc('week', t), '%Y-%m-%d'), isodow(t)::VARCHAR,
                     strftime(t, '%H'), 'all']) AS bucket
      FROM timed)
GROUP BY 1, 2"""

HASHTAG_SENTIMENT = f"""
SELECT hashtag, count(*) AS n_statuses, {LABEL_COUNTS}, 100 * (n_positive - n_negative) / n_statuses AS net
FROM (SELECT sentiment, unnest(list_distinct({sql.hashtags("status")})) AS hashtag FROM stored_statuses)
GROUP BY 1"""

DAILY_TOP_HASHTAGS = f"""
WITH ranked AS (
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY freq DESC, hashtag))::INT AS place, hashtag, freq,
           100 * freq / sum(freq) OVER (PARTITION BY day) AS pct
    FROM {_daily_counts_sql("hashtag")})
SELECT today.*, earlier.place AS place_before
FROM ranked today LEFT JOIN ranked earlier ON earlier.day = today.day - 1 AND earlier.hashtag = today.hashtag
WHERE today.place <= 5"""

TRENDING_TERMS = f"""
WITH counts AS {_daily_counts_sql("term")},
past AS (
    SELECT day + age::INT AS day, term, sum(freq)::BIGINT AS earlier
    FROM (SELECT *, unnest(range(1, 8)) AS age FROM counts) GROUP BY 1, 2),
compared AS (
    SELECT day, term, freq, coalesce(earlier, 0) AS freq_before, sum(freq) OVER (PARTITION BY day) AS t, b
    FROM counts LEFT JOIN past USING (day, term)
    JOIN (SELECT day, sum(earlier) AS b FROM past GROUP BY 1) USING (day))
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY (freq + 1) / (freq_before + 1) DESC, freq DESC, term))::INT
           AS place,
       term, freq, freq_before, ((freq + 1) / (t + 1)) / ((freq_before + 1) / (b + 1)) AS rise
FROM compared WHERE freq >= 3 QUALIFY place <= 10"""

VOLUME_SPIKES = f"""
WITH hours AS {_HOURLY_COUNTS},
based AS (
    SELECT h.hour_ms, h.n, h.n_negative, avg(coalesce(b.n, 0)) AS base_mean, stddev_pop(coalesce(b.n, 0)) AS base_sd
    FROM (SELECT *, unnest(range(1, 25)) AS age FROM hours) h
    LEFT JOIN hours b ON b.hour_ms = h.hour_ms - age * 3600000 GROUP BY 1, 2, 3),
leaders AS (
    SELECT hour_ms, first(hashtag ORDER BY freq DESC, hashtag) AS top_hashtag
    FROM (SELECT {hour("status_time")} AS hour_ms, lower(hashtag) AS hashtag, count(*) AS freq
          FROM stored_hashtags WHERE {HAS_KNOWN_TIME} AND hashtag != '' GROUP BY 1, 2)
    GROUP BY 1)
SELECT hour_ms, n, base_mean, base_sd, n_negative, top_hashtag
FROM based LEFT JOIN leaders USING (hour_ms) WHERE n >= 10 AND n > base_mean + 3 * base_sd + 1e-9"""

DISTINCTIVE_TERMS = f"""
WITH counts AS (
    SELECT sentiment, term, count(*) AS freq
    FROM (SELECT lower(sentiment) AS sentiment, unnest({sql.terms("status")}) AS term
          FROM stored_statuses, {sql.STOP_LIST})
    WHERE sentiment IN ('negative', 'neutral', 'positive') GROUP BY 1, 2),
compared AS (
    SELECT *, (sum(freq) OVER (PARTITION BY term) - freq)::BIGINT AS freq_other,
           sum(freq) OVER (PARTITION BY sentiment) AS t, sum(freq) OVER () - t AS o
    FROM counts)
SELECT sentiment,
       (row_number() OVER (PARTITION BY sentiment ORDER BY (freq + 1) / (freq_other + 1) DESC, freq DESC, term))::INT
           AS place,
       term, freq, freq_other, ((freq + 1) / (t + 1)) / ((freq_other + 1) / (o + 1)) AS ratio
FROM compared WHERE freq >= 5 QUALIFY place <= 25"""

TERM_COLLOCATIONS = f"""
WITH pairs AS (
    SELECT unnest(words[:-2]) AS first_term, unnest(words[2:]) AS second_term
    FROM (SELECT {sql.tokens("status")} AS words FROM stored_statuses) WHERE len(words) > 1)
SELECT first_term, second_term, count(*) AS freq,
       freq * sum(freq) OVER () / (sum(freq) OVER (PARTITION BY first_term) * sum(freq) OVER (PARTITION BY second_term))
           AS lift
FROM pairs
WHERE first_term NOT IN (SELECT word FROM stop_words) AND second_term NOT IN (SELECT word FROM stop_words)
GROUP BY 1, 2 QUALIFY freq >= 5"""

EXACT_VOCABULARY = f"""
WITH counts AS {_daily_counts_sql("term")},
days AS (SELECT day, sum(freq)::BIGINT AS n_rows, count(*) AS terms_day FROM counts GROUP BY 1)
SELECT days.*, count(DISTINCT term) AS terms_week
FROM days JOIN counts ON counts.day BETWEEN days.day - 6 AND days.day GROUP BY ALL"""
