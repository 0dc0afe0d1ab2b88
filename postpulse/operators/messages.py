"""Validation and decoding of the analyzer's input messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import payloads
from postpulse.functions.text import fold_case
from postpulse.functions.times import epoch_ms, event_time
from postpulse.operators.frames import with_computed

_DECODED_COLUMNS = ("posted_ms", "text", "status_time", "status")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate and decode each ``payload``, preserving all input rows and columns.

    Valid messages get the raw ``posted_ms`` and ``text``, plus ``status_time`` and ``status`` in storage format.
    Invalid messages get nulls in those columns and a ``reason``: 'not_a_pair', 'bad_time' or 'bad_text'.
    """
    payload = F.col("payload")
    parsed = with_computed(messages, _pair=payloads.parse_pair(payload))
    parsed = with_computed(
        parsed,
        _ms=F.when(
            ~payloads.starts_with_signed_number(payload), epoch_ms(F.get("_pair", 0))
        ),
        _has_text=payloads.ends_with_json_string(payload),
    )
    is_valid = F.expr("_ms IS NOT NULL AND _has_text")
    reason = F.expr("""
        CASE WHEN _pair IS NULL THEN 'not_a_pair' WHEN _ms IS NULL THEN 'bad_time'
             WHEN NOT _has_text THEN 'bad_text' END
    """)
    return parsed.select(
        *messages.columns,
        reason.alias("reason"),
        F.when(is_valid, F.col("_ms")).alias("posted_ms"),
        F.when(is_valid, F.get("_pair", 1)).alias("text"),
    ).withColumns(
        {"status_time": event_time(F.col("posted_ms")), "status": fold_case("text")}
    )


def split_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated messages into valid and rejected rows, so a malformed message never fails a batch."""
    return (
        validated.filter("reason IS NULL").drop("payload", "reason"),
        validated.filter("reason IS NOT NULL").drop(*_DECODED_COLUMNS),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return only the valid messages, decoded by ``validate_messages``."""
    valid, _ = split_invalid(validate_messages(messages))
    return valid


def validate_for_storage(messages: DataFrame) -> DataFrame:
    """Run ``validate_messages`` and keep one copy of each text: ``status`` if valid, otherwise ``payload``."""
    return validate_messages(messages).selectExpr(
        "* EXCEPT (payload, text, posted_ms)",
        "if(reason IS NULL, NULL, payload) AS payload",
    )
