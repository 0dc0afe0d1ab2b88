"""DuckDB SQL fragments shared by the reference queries.

They favor simplicity over performance and are implemented independently of the Spark code.
"""

HAS_KNOWN_TIME = "epoch_us(status_time) != 1000000"
STORED_LABEL = "coalesce(nullif(lower(sentiment), ''), 'unknown')"
VALID_TIMESTAMP_MS = "CASE WHEN regexp_full_match(timestamp_ms, '[0-9]{1,13}') THEN timestamp_ms::BIGINT END"
PHRASES = "(SELECT DISTINCT * FROM topic_phrases)"

LABEL_COUNTS = """
    count(*) FILTER (lower(sentiment) = 'negative') AS n_negative,
    count(*) FILTER (lower(sentiment) = 'neutral') AS n_neutral,
    count(*) FILTER (lower(sentiment) = 'positive') AS n_positive"""

OPINION_COUNTS = """
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    count(*) FILTER (sentiment = 'Positive') AS n_positive"""


def hour(timestamp: str) -> str:
    return f"(floor(epoch({timestamp}) / 3600)::BIGINT * 3600000)"


def day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def seconds(timestamp: str) -> str:
    return f"floor(epoch({timestamp}))::BIGINT"


def folded(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def stripped(text: str) -> str:
    return rf"regexp_replace({text}, '@[A-Za-z0-9]+|[^A-Za-z0-9 \t]|\w+://[^ \t-\r]+', ' ', 'g')"


def tokens(text: str) -> str:
    return rf"list_filter(regexp_extract_all({stripped(folded(text))}, '\S+'), lambda w: w NOT IN ('re', 'rt'))"


def terms(text: str) -> str:
    """Return SQL for a text's tokens without stop words. The query must have ``STOP_LIST`` in its FROM clause."""
    return f"list_filter({tokens(text)}, lambda w: NOT list_contains(stop_list, w))"


def hashtags(text: str) -> str:
    return rf"regexp_extract_all({folded(text)}, '#(\w+)', 1)"


def mentions(text: str) -> str:
    normalized = rf"regexp_replace(regexp_replace({folded(text)}, '(\w)@', '\1 ', 'g'), '@', ' @', 'g')"
    return rf"list_distinct(regexp_extract_all({normalized}, '@(\w+)', 1))"


def names(text: str, keyword: str) -> str:
    return rf"regexp_matches(lower({text}), '(^|\W)' || regexp_escape({keyword}) || '(\W|$)')"


def _apply_modifier(kind: str, boost: int) -> str:
    return f"""CASE {kind} WHEN 'booster' THEN v + sign(v) * {boost} WHEN 'dampener' THEN v - sign(v) * {boost}
        WHEN 'negator' THEN v * -74 // 100 ELSE v END"""


def token_values(relation: str) -> str:
    """Return SQL for each scored ``word`` and its adjusted valence ``v`` per distinct text, keyed by ``text_key``."""
    return f"""(
    WITH lists AS (
        SELECT md5(text) AS text_key, list_filter({tokens("text")}, lambda w: length(w) > 1) AS words
        FROM (SELECT DISTINCT text FROM {relation})),
    placed AS (
        SELECT text_key, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               list_position(words, 'but') AS contrast
        FROM lists),
    plain AS (
        SELECT text_key, word, CASE WHEN place < contrast THEN 1 WHEN place > contrast THEN 3 ELSE 2 END AS halves,
               (coalesce(valence, 0)::DECIMAL(12, 6) * 1000000)::HUGEINT * 1000000 AS v,
               lag(kind, 1) OVER w AS kind_1, lag(kind, 2) OVER w AS kind_2, lag(kind, 3) OVER w AS kind_3
        FROM placed LEFT JOIN lexicon USING (word) LEFT JOIN modifier_words USING (word)
        WINDOW w AS (PARTITION BY text_key ORDER BY place)),
    after_1 AS (SELECT * REPLACE ({_apply_modifier("kind_1", 293_000_000_000)} AS v) FROM plain),
    after_2 AS (SELECT * REPLACE ({_apply_modifier("kind_2", 278_350_000_000)} AS v) FROM after_1),
    after_3 AS (SELECT * REPLACE ({_apply_modifier("kind_3", 263_700_000_000)} AS v) FROM after_2)
    SELECT text_key, word, sign(v) * ((abs(v) * halves + 1000000) // 2000000) AS v FROM after_3)"""


def _rounded_proportion(weight_expr: str) -> str:
    return f"(2000 * sum({weight_expr}) + sum(abs(v) + 1000000)) // (2 * sum(abs(v) + 1000000)) / 1000"


PROPORTIONS = f"""
    {_rounded_proportion("if(v < 0, 1000000 - v, 0)")} AS neg,
    {_rounded_proportion("if(v = 0, 1000000, 0)")} AS neu,
    {_rounded_proportion("if(v > 0, 1000000 + v, 0)")} AS pos"""

LABEL = "CASE greatest(neg, neu, pos) WHEN neg THEN 'Negative' WHEN neu THEN 'Neutral' ELSE 'Positive' END"


def scored(relation: str) -> str:
    """Return SQL that adds the sentiment scores and label of each row's ``text``."""
    return f"""(
    SELECT *, CASE WHEN text IS NOT NULL THEN {LABEL} END AS sentiment
    FROM (
        SELECT r.*, coalesce(s.neg, 0) AS neg, coalesce(s.neu, 0) AS neu, coalesce(s.pos, 0) AS pos,
               coalesce(round(total / sqrt(total * total + 15), 4), 0) AS compound
        FROM {relation} r LEFT JOIN (
            SELECT text_key, {PROPORTIONS}, sum(v) / 1e6 AS total FROM {token_values(relation)} GROUP BY text_key
        ) s ON s.text_key = md5(r.text)))"""


def matches(relation: str) -> str:
    """Return SQL that joins each row to every (anchor, phrase) pair found in its ``text``."""
    return f"""(
    SELECT * FROM (SELECT *, lower(text) AS lowered FROM {relation})
    JOIN {PHRASES} ON contains(lowered, anchor) AND contains(lowered, phrase))"""


STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"
POSTS = f"(SELECT DISTINCT *, {VALID_TIMESTAMP_MS} AS ms FROM posts)"
ENGLISH_POSTS = f"(SELECT * FROM {POSTS} WHERE lang = 'en' AND text IS NOT NULL)"

PARSED_FEED = r"""(
    SELECT line_id, received_at, outcome,
           CASE WHEN outcome = 'post' THEN doc ->> '$.timestamp_ms' END AS timestamp_ms,
           CASE WHEN outcome = 'post' THEN doc ->> '$.text' END AS text,
           CASE WHEN outcome = 'post' AND json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc,
            CASE WHEN regexp_full_match(payload, '[ \t-\r]*') THEN 'blank'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                 WHEN json_type(doc, '$.text') = 'VARCHAR'
                      AND json_type(doc, '$.timestamp_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'post'
                 ELSE 'other' END AS outcome
        FROM feed_lines))"""

CRAWLED = f"""(
    SELECT * FROM {matches(PARSED_FEED)} WHERE anchor = 'acme' AND lang = 'en' AND {names("text", "'acme'")})"""

CHECKED_MESSAGES = f"""(
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc, doc ->> '$[0]' AS timestamp_ms,
        {VALID_TIMESTAMP_MS} AS posted_ms, doc ->> '$[1]' AS text,
        CASE WHEN json_array_length(doc) IS DISTINCT FROM 2 THEN 'not_a_pair' WHEN posted_ms IS NULL THEN 'bad_time'
             WHEN json_type(doc, '$[1]') != 'VARCHAR' THEN 'bad_text' END AS reason
    FROM messages)"""

VALID_MESSAGES = f"""(
    SELECT message_id, arrived_at, posted_ms, text, to_timestamp(posted_ms // 1000) AS status_time,
           {folded("text")} AS status
    FROM {CHECKED_MESSAGES} WHERE reason IS NULL)"""

SCORED_MESSAGES = scored(VALID_MESSAGES)
