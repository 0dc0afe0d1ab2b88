"""DuckDB reference SQL for the ``text`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.shared_sql import POSTS, SCORED_MESSAGES

_TEXTS = "posts WHERE text IS NOT NULL"

FOLD_CASE = f"SELECT post_id, {sql.folded('text')} AS status FROM {_TEXTS}"

STRIP_MARKUP = f"SELECT post_id, {sql.stripped('text')} AS stripped FROM {_TEXTS}"

TOKENIZE = (
    rf"SELECT post_id, regexp_extract_all(text, '[^ \t-\r]+') AS tokens FROM {_TEXTS}"
)

EXTRACT_HASHTAGS = f"SELECT post_id, {sql.hashtags('text')} AS hashtags FROM {_TEXTS}"

EVENT_TIME = f"SELECT post_id, to_timestamp({sql.VALID_TIMESTAMP_MS} // 1000) AS status_time FROM posts"

CLEAN_TEXT = f"""
SELECT message_id, coalesce(array_to_string({sql.tokens("text")}, ' '), '') AS clean FROM {sql.VALID_MESSAGES}"""

TEXT_CLEAN = f"""
SELECT post_id, coalesce(array_to_string(words, ' '), '') AS clean, len(words)::INT AS n_tokens
FROM (SELECT post_id, {sql.tokens("text")} AS words FROM {POSTS} WHERE text IS NOT NULL)"""

HASHTAG_ROWS = f"""
SELECT post_id, generate_subscripts(items, 1)::INT AS place, unnest(items) AS hashtag
FROM (SELECT post_id, {sql.hashtags("text")} AS items FROM {POSTS})"""

TERM_ROWS = f"""
SELECT post_id, generate_subscripts(items, 1)::INT AS place, unnest(items) AS term
FROM (SELECT post_id, {sql.terms("text")} AS items FROM {POSTS}, {sql.STOP_LIST})"""

SENTIMENT_SCORES = f"""
SELECT post_id, neg, neu, pos, compound, sentiment FROM {sql.scored(POSTS)} WHERE text IS NOT NULL"""

SCORE_SENTIMENT = f"SELECT message_id, neg, neu, pos, compound FROM {SCORED_MESSAGES}"

LABEL_SENTIMENT = f"SELECT message_id, sentiment FROM {SCORED_MESSAGES}"

LABEL_RULE_COMPARISON = f"""
WITH labelled AS (
    SELECT sentiment, 1 AS one,
        CASE WHEN compound >= 0.05 THEN 'Positive' WHEN compound <= -0.05 THEN 'Negative' ELSE 'Neutral' END
            AS compound_label
    FROM {SCORED_MESSAGES}),
cells AS (
    SELECT sentiment, unnest(['Negative', 'Neutral', 'Positive']) AS compound_label
    FROM (SELECT unnest(['Negative', 'Neutral', 'Positive']) AS sentiment))
SELECT sentiment, compound_label, count(one) AS n, 100 * n / greatest(sum(n) OVER (), 1) AS pct
FROM cells LEFT JOIN labelled USING (sentiment, compound_label) GROUP BY 1, 2"""

LEXICON_WORD_IMPACT = f"""
WITH valued AS {sql.token_values(sql.ENGLISH_POSTS)},
hits AS (SELECT text_key, word, count(*) AS n FROM valued JOIN lexicon USING (word) GROUP BY 1, 2),
rescored AS (
    SELECT text_key, word, n, {sql.PROPORTIONS}
    FROM (SELECT hits.*, if(valued.word = hits.word, 0, v) AS v FROM hits JOIN valued USING (text_key))
    GROUP BY 1, 2, 3),
per_post AS (
    SELECT word, n, sentiment != label_without AS flips
    FROM (SELECT text_key, word, n, {sql.LABEL} AS label_without FROM rescored)
    JOIN {sql.scored(sql.ENGLISH_POSTS)} ON text_key = md5(text))
SELECT word, valence, coalesce(sum(n), 0)::BIGINT AS n_hits, count(n) AS n_posts, count(*) FILTER (flips) AS n_flips
FROM lexicon LEFT JOIN per_post USING (word) GROUP BY 1, 2"""
