"""DuckDB SQL for the expected results of the ``networks`` queries."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.shared_sql import ENGLISH_POSTS, OPINION_COUNTS, POSTS, scored

_TAG_SET = f"unnest(list_distinct({sql.hashtags('text')}))"

_PAIRS = f"""
tagged AS MATERIALIZED (SELECT post_id, {_TAG_SET} AS tag FROM {POSTS}),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n, count(DISTINCT post_id) OVER () AS total FROM tagged),
pairs AS MATERIALIZED (
    SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b, a.total
    FROM counted a JOIN counted b ON a.post_id = b.post_id AND a.tag != b.tag GROUP BY ALL HAVING n_both >= 2)"""

HASHTAG_PAIRS = f"""
WITH {_PAIRS}
SELECT * EXCLUDE (total), n_both / (n_a + n_b - n_both) AS jaccard, n_both * total / (n_a * n_b) AS lift
FROM pairs WHERE hashtag_a < hashtag_b"""

HASHTAG_COMMUNITIES = f"""
WITH RECURSIVE {_PAIRS},
links AS (SELECT * FROM pairs WHERE 20 * n_both >= n_a + n_b - n_both),
reached(hashtag, origin) AS (
    SELECT hashtag_a, hashtag_a FROM links
    UNION SELECT hashtag_b, origin FROM reached JOIN links ON hashtag = hashtag_a WHERE origin < hashtag_b)
SELECT hashtag, min(origin) AS community, count(*) OVER (PARTITION BY min(origin)) AS n_members, n_links
FROM reached JOIN (SELECT hashtag_a AS hashtag, count(*) AS n_links FROM links GROUP BY 1) USING (hashtag)
GROUP BY hashtag, n_links"""

TOPIC_EXPANSION = f"""
WITH RECURSIVE {_PAIRS},
reached(hashtag, hops, start_hashtag) USING KEY (hashtag) AS (
    SELECT DISTINCT tag, 0, tag FROM tagged
    WHERE tag IN (SELECT replace(phrase, ' ', '') FROM topic_phrases WHERE anchor = 'acme')
    UNION ALL
    SELECT hashtag_b, min(hops) + 1, min(start_hashtag) FROM reached JOIN pairs ON hashtag = hashtag_a
    WHERE n_both * total >= 2 * n_a * n_b AND hashtag_b NOT IN (SELECT hashtag FROM recurring.reached)
    GROUP BY 1)
SELECT * FROM reached"""


def _itemsets_cte(size: int) -> str:
    return f"""
    sets_{size} AS MATERIALIZED (
        SELECT post_id, s.author_id, s.total, s.bundle || ' ' || t.tag AS bundle, t.tag, {size} AS n_hashtags
        FROM sets_{size - 1} s JOIN sets_1 t USING (post_id) WHERE s.tag < t.tag
        QUALIFY count(*) OVER (PARTITION BY s.bundle, t.tag) >= greatest(3, s.total / 10000))"""


HASHTAG_BUNDLES = f"""
WITH sets_1 AS MATERIALIZED (
    SELECT *, tag AS bundle, count(DISTINCT post_id) OVER () AS total
    FROM (SELECT post_id, author_id, {_TAG_SET} AS tag FROM {POSTS} WHERE repost_of_id IS NULL)),
{_itemsets_cte(2)}, {_itemsets_cte(3)}, {_itemsets_cte(4)}
SELECT bundle, n_hashtags, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY 1, 2"""


def _smoothing_step_cte(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT s.hashtag, s.own, coalesce((s.own + sum(n_both * other.score) / sum(n_both)) / 2, s.own) AS score
        FROM scores_0 s LEFT JOIN pairs ON hashtag_a = s.hashtag
        LEFT JOIN scores_{step - 1} other ON hashtag_b = other.hashtag GROUP BY 1, 2)"""


HASHTAG_NEGATIVITY_SPREAD = f"""
WITH {_PAIRS},
scores_0 AS MATERIALIZED (
    SELECT tag AS hashtag, avg((sentiment = 'Negative')::INT) AS own, own AS score
    FROM tagged JOIN {scored(POSTS)} USING (post_id) GROUP BY 1),
{", ".join(_smoothing_step_cte(step) for step in range(1, 11))}
SELECT * FROM scores_10"""

EXACT_HASHTAG_REACH = f"""
SELECT hashtag, count(DISTINCT author_id) AS reach
FROM (SELECT author_id, {_TAG_SET} AS hashtag FROM posts WHERE author_id IS NOT NULL) GROUP BY 1"""

MENTION_SENTIMENT = f"""
SELECT handle, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors, {OPINION_COUNTS}
FROM (SELECT *, unnest({sql.mentions("text")}) AS handle FROM {scored(ENGLISH_POSTS)}) GROUP BY 1"""


def _page_rank_step_cte(step: int) -> str:
    return f"""
    ranks_{step} AS MATERIALIZED (
        SELECT handle, is_sink, n_mentioners,
               (0.15 + 0.85 * sum(if(is_sink, r.score, 0)) OVER ()) / count(*) OVER ()
                   + 0.85 * coalesce(got, 0) AS score
        FROM ranks_{step - 1} r LEFT JOIN (
            SELECT target, sum(score * share) AS got FROM links JOIN ranks_{step - 1} ON source = handle GROUP BY 1
        ) ON target = handle)"""


MENTION_RANK = f"""
WITH links AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT lower(author_handle) AS source, unnest({sql.mentions("text")}) AS target FROM {POSTS})
    WHERE source != target GROUP BY 1, 2),
ranks_0 AS MATERIALIZED (
    SELECT handle, bool_and(incoming) AS is_sink, count(*) FILTER (incoming) AS n_mentioners,
           1 / count(*) OVER () AS score
    FROM (SELECT source AS handle, false AS incoming FROM links UNION ALL SELECT target, true FROM links)
    GROUP BY 1),
{", ".join(_page_rank_step_cte(step) for step in range(1, 21))}
SELECT handle, score, n_mentioners FROM ranks_20"""

AUTHOR_SENTIMENT = f"""
SELECT * EXCLUDE (opinions), len(list_filter(opinions[2:], lambda label, i: label != opinions[i])) AS n_swings,
       opinions[-1] AS last_opinion
FROM (SELECT author_id, count(*) AS n_posts, {OPINION_COUNTS},
             coalesce(list(sentiment ORDER BY post_id) FILTER (sentiment != 'Neutral'), []) AS opinions
      FROM {scored(ENGLISH_POSTS)} WHERE author_id IS NOT NULL GROUP BY 1)"""

VIRAL_POSTS = f"""
WITH reposts AS (SELECT *, repost_of_id AS source_id FROM {POSTS} WHERE repost_of_id IS NOT NULL),
sizes AS (SELECT source_id, count(*) AS n_reposts, count(DISTINCT author_id) AS n_authors FROM reposts GROUP BY 1),
peaks AS (
    SELECT source_id, ms - ms % 3600000 AS peak_hour_ms, count(*) AS n_peak FROM reposts WHERE ms IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n_peak DESC, peak_hour_ms) = 1)
SELECT (row_number() OVER (ORDER BY n_reposts DESC, source_id))::INT AS place, *
FROM sizes LEFT JOIN peaks USING (source_id)
LEFT JOIN (SELECT post_id AS source_id, sentiment FROM {scored(POSTS)}) USING (source_id)
QUALIFY place <= 100"""

REPLY_THREADS = f"""
WITH RECURSIVE labelled AS MATERIALIZED {scored(POSTS)},
links AS (
    SELECT post_id, reply_to_id FROM labelled
    WHERE reply_to_id < post_id AND reply_to_id IN (SELECT post_id FROM labelled)),
threads(post_id, root_id, steps) AS (
    SELECT post_id, post_id, 0 FROM labelled ANTI JOIN links USING (post_id)
    UNION ALL SELECT links.post_id, root_id, steps + 1 FROM threads JOIN links ON reply_to_id = threads.post_id)
SELECT root_id, count(*) AS n_posts, max(steps) AS depth, count(DISTINCT author_id) AS n_authors, {OPINION_COUNTS}
FROM threads JOIN labelled USING (post_id) GROUP BY 1 HAVING n_posts >= 2"""
