"""DuckDB reference SQL for the ``topics`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.shared_sql import ENGLISH_POSTS

_SCORED_MATCHES = sql.matches(sql.scored(ENGLISH_POSTS))

TOPIC_HOURLY_SENTIMENT = f"""
SELECT anchor, ms - ms % 3600000 AS hour_ms, label AS sentiment, count(*) FILTER (sentiment = label) AS n
FROM (SELECT *, unnest(['Negative', 'Neutral', 'Positive']) AS label FROM {_SCORED_MATCHES} WHERE ms IS NOT NULL)
GROUP BY 1, 2, 3"""

TOPIC_TOP_LISTS = f"""
WITH matched AS (SELECT anchor, text FROM {sql.matches(ENGLISH_POSTS)} WHERE ms IS NOT NULL),
items AS (
    SELECT anchor, 'hashtag' AS kind, unnest({sql.hashtags("text")}) AS item FROM matched
    UNION ALL SELECT anchor, 'term', unnest({sql.terms("text")}) FROM matched, {sql.STOP_LIST})
SELECT anchor, kind, (row_number() OVER (PARTITION BY anchor, kind ORDER BY count(*) DESC, item))::INT AS place,
       item, count(*) AS freq, 100 * freq / sum(freq) OVER (PARTITION BY anchor, kind) AS pct
FROM items GROUP BY anchor, kind, item QUALIFY place <= 5"""

PHRASE_SENTIMENT_DAILY = f"""
SELECT anchor, phrase, make_timestamp(ms * 1000)::DATE AS day, count(*) AS n_posts, {sql.OPINION_COUNTS},
       100 * (n_positive - n_negative) / n_posts AS net,
       first(post_id ORDER BY compound, post_id) AS worst_post_id,
       first(post_id ORDER BY compound DESC, post_id) AS best_post_id
FROM {_SCORED_MATCHES} WHERE ms IS NOT NULL GROUP BY 1, 2, 3"""

SENTIMENT_BY_WEIGHTING = f"""
WITH members AS (
    SELECT anchor, post_id, author_id, repost_of_id, sentiment, count(*) AS n_phrases,
           count(*) OVER (PARTITION BY anchor, author_id) AS n_by_author
    FROM {_SCORED_MATCHES} GROUP BY 1, 2, 3, 4, 5),
weighed AS (
    SELECT anchor, sentiment, unnest(['per_match', 'per_post', 'originals', 'per_author']) AS weighting,
           unnest([n_phrases, 1, (repost_of_id IS NULL)::INT, (author_id IS NOT NULL)::INT / n_by_author]) AS weight
    FROM members)
SELECT anchor, weighting, sum(weight) AS total_weight,
       100 * sum(if(sentiment = 'Negative', weight, 0)) / total_weight AS pct_negative,
       100 * sum(if(sentiment = 'Neutral', weight, 0)) / total_weight AS pct_neutral,
       100 * sum(if(sentiment = 'Positive', weight, 0)) / total_weight AS pct_positive
FROM weighed GROUP BY 1, 2 HAVING total_weight > 0"""

PHRASE_CANDIDATES = f"""
WITH near AS (
    SELECT anchor, post_id, text, bool_or(contains(lowered, phrase)) AS caught
    FROM (SELECT *, lower(text) AS lowered FROM {ENGLISH_POSTS}) JOIN topic_phrases ON contains(lowered, anchor)
    GROUP BY 1, 2, 3),
counts AS (
    SELECT anchor, hashtag, count(*) FILTER (NOT caught) AS n_missed, count(*) FILTER (caught) AS n_caught
    FROM (SELECT *, unnest(list_distinct({sql.hashtags("text")})) AS hashtag FROM near) GROUP BY 1, 2)
SELECT anchor, (row_number() OVER (PARTITION BY anchor ORDER BY n_missed DESC, n_caught DESC, hashtag))::INT AS place,
       hashtag, n_missed, n_caught
FROM counts WHERE n_missed > 0 AND n_caught > 0 AND hashtag != anchor QUALIFY place <= 10"""

SORTED_TOPIC_SCORES = f"""
SELECT anchor, list(compound ORDER BY compound) AS scores
FROM (SELECT DISTINCT anchor, post_id, compound FROM {_SCORED_MATCHES}) GROUP BY 1"""
