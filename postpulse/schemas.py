"""Explicit schemas for all input and output tables, so that no job relies on schema inference."""

FEED_LINES = "line_id bigint, received_at timestamp, payload string"
QUEUE_ENTRIES = "entry_id bigint, queue_name string, payload binary"
MESSAGES = "message_id bigint, arrived_at timestamp, payload string"
REJECTS = f"{MESSAGES}, reason string"
POSTS = (
    "post_id bigint, timestamp_ms string, text string, lang string, "
    "author_id bigint, author_handle string, reply_to_id bigint, repost_of_id bigint"
)

STATUSES = (
    "process_time timestamp, status_time timestamp, status string, sentiment string"
)
HASHTAGS = "process_time timestamp, status_time timestamp, hashtag string"
TERMS = "process_time timestamp, status_time timestamp, term string"
SUMMARY = "process_time timestamp, status_count bigint"

LEXICON = "word string, valence double"
MODIFIER_WORDS = "word string, kind string"
STOP_WORDS = "word string"
IDIOMS = "phrase string, valence double"
TOPIC_PHRASES = "anchor string, phrase string"

RESULT_TABLES = {
    "statuses": STATUSES,
    "hashtags": HASHTAGS,
    "terms": TERMS,
    "summary": SUMMARY,
}

# Maps each result table to the name of its history table in the data directory.
STORED_TABLE_NAMES = {
    "statuses": "stored_statuses",
    "hashtags": "stored_hashtags",
    "terms": "stored_terms",
    "summary": "stored_batches",
}

INPUT_TABLES = {
    "feed_lines": FEED_LINES,
    "queue_entries": QUEUE_ENTRIES,
    "messages": MESSAGES,
    "posts": POSTS,
    "emphatic_posts": "post_id bigint, text string",
    "lexicon": LEXICON,
    "idioms": IDIOMS,
    "modifier_words": MODIFIER_WORDS,
    "stop_words": STOP_WORDS,
    "topic_phrases": TOPIC_PHRASES,
    **{STORED_TABLE_NAMES[name]: schema for name, schema in RESULT_TABLES.items()},
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse one of the flat DDL schemas above into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))
