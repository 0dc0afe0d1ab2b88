"""Wire formats: a post is a JSON object, and a message is the JSON pair ``[timestamp_ms, text]``.

Spark's JSON reader stops after the first value and ignores trailing content. To validate that a payload is
exactly one value, it is parsed as the first of two array elements. The second is a sentinel derived from the
payload's hash, which the reader reaches only if the payload has no trailing content.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Spark can read any JSON value as a string, but loses its original type and number formatting. To preserve both,
# string and number fields are first rewritten as the tagged string "v<number>:<string>", with one part empty.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UP_TO_SCALAR = rf'(?:[^":]++|"{_STRING_BODY}"|:(?!\s*+["\d-]))*+:\s*+'
_NEXT_SCALAR = rf'\G({_UP_TO_SCALAR})(?:({_NUMBER})|"({_STRING_BODY})")'


def _seal(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_pair(payload: Column) -> Column:
    """Parse a pair into two strings. Return null unless the payload is exactly one two-element JSON array."""
    with_sentinel = F.concat(
        F.lit("["), payload, F.lit(",["), _seal(payload), F.lit("]]")
    )
    parsed = F.array(
        F.from_json(with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS)
    )

    def is_valid(parts: Column) -> Column:
        return (
            (F.size(parts) == 2)
            & (F.get(F.get(parts, 1), 0) == _seal(payload))
            & (F.size(parts[0]) == 2)
        )

    return F.get(F.get(F.filter(parsed, is_valid), 0), 0)


def starts_with_signed_number(payload: Column) -> Column:
    """Check whether a raw pair starts with a signed number. Parsing would drop the sign of ``-0``."""
    return payload.rlike(r"\A\s*\[\s*-")


def ends_with_json_string(payload: Column) -> Column:
    """Check whether the last element of a well-formed JSON array is a string."""
    whitespace = F.lit(" \t\r\n")
    trimmed = F.rtrim(payload, whitespace)
    return trimmed.endswith('"]') | trimmed.rlike(r'"\s++\]\z')


def encode_pair(timestamp_ms: Column | str, text: Column | str) -> Column:
    """Serialize a post as a single-line, ASCII-only JSON message."""
    return F.to_json(
        F.array(timestamp_ms, text), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )


def parse_object(payload: Column, *fields: str) -> Column:
    """Parse the given top-level fields into a struct. Return null unless the payload is exactly one JSON object.

    Duplicate keys take the last value. Decode the fields with ``json_object``, ``json_string`` or ``json_integer``.
    """
    tagged = F.regexp_replace(payload, _NEXT_SCALAR, '$1"v$2:$3"')
    with_sentinel = F.concat(
        F.lit('{"line":['), tagged, F.lit(',{"_seal":'), _seal(payload), F.lit("}]}")
    )
    schema = f"line array<{_build_string_schema([*fields, '_seal'])}>, broken string"
    parsed = F.array(F.from_json(with_sentinel, schema, _STRICT_JSON_OPTIONS))

    def is_valid(record: Column) -> Column:
        elements = record["line"]
        return (
            record["broken"].isNull()
            & (F.size(elements) == 2)
            & (F.get(elements, 1)["_seal"] == _seal(payload))
        )

    return F.get(F.get(F.filter(parsed, is_valid), 0)["line"], 0)


def _build_string_schema(fields: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: string" for name in fields) + ">"


def json_object(value: Column, *fields: str) -> Column:
    """Parse the given fields of a nested JSON object, or return null if the value is not an object."""
    return F.when(
        value.startswith("{"),
        F.from_json(value, _build_string_schema(fields), _STRICT_JSON_OPTIONS),
    )


def json_string(value: Column) -> Column:
    """Extract the string from a tagged value, or return null if it is not a string."""
    return F.when(value.startswith("v:"), F.substr(value, F.lit(3)))


def json_integer(value: Column) -> Column:
    """Extract the original text of a tagged integer of any length, or return null if it is not an integer."""
    return F.nullif(F.regexp_extract(value, r"\Av(-?\d++):", 1), F.lit(""))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each truncated sequence and each other invalid byte with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))
