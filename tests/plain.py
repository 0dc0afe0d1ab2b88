"""Slow, pure-Python reference implementations for validating the Spark code. The word lists are synthetic."""

import json
import math
import re
import string
from fractions import Fraction

VALENCES = {
    "awful": -2.0,
    "bad": -2.5,
    "fine": 0.1,
    "good": 2.0,
    "happy": 2.5,
    "kind": 1.9,
    "love": 3.0,
    "meh": 0.0,
    "slow": -0.5,
    "super": 1.123457,
    "bomb": -2.2,
    ":(": -1.4,
}
MODIFIERS = {
    "very": "booster",
    "really": "booster",
    "so": "booster",
    "super": "booster",
    "slightly": "dampener",
    "not": "negator",
    "never": "negator",
}
STOP_WORDS = ("a", "the", "is", "not")

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Matches the mentions, other special characters and URLs that text cleaning removes.
_MARKUP_PATTERN = r"@[a-z0-9]+|[^a-z0-9 \t]|\w+://\S+"


def fold(text):
    return text.translate(_TO_LOWER)


def tokens(text):
    cleaned = re.sub(_MARKUP_PATTERN, " ", fold(text), flags=re.ASCII)
    return [token for token in cleaned.split() if token not in {"re", "rt"}]


def hashtags(text):
    return re.findall(r"(?<=#)\w+", fold(text), flags=re.ASCII)


def mentions(text):
    return set(re.findall(r"(?<!\w)@(\w+)", fold(text), flags=re.ASCII))


def _sign(value):
    return (value > 0) - (value < 0)


def _round_half_up(value, decimals):
    return _sign(value) * Fraction(
        math.floor(abs(value) * 10**decimals + Fraction(1, 2)), 10**decimals
    )


def _compute_valence(words, index):
    valence = Fraction(str(VALENCES.get(words[index], 0)))
    for word, weight in zip(
        reversed(words[max(index - 3, 0) : index]), ("1", "0.95", "0.9")
    ):
        delta = _sign(valence) * Fraction("0.293") * Fraction(weight)
        valence_by_modifier = {
            "booster": valence + delta,
            "dampener": valence - delta,
            "negator": valence * Fraction("-0.74"),
        }
        valence = valence_by_modifier.get(MODIFIERS.get(word), valence)
    if "but" in words:
        valence *= 1 + Fraction(_sign(index - words.index("but")), 2)
    return _round_half_up(valence, 6)


def scores(text):
    """Return ``(neg, neu, pos, compound, label)``, computed with exact arithmetic."""
    words = [token for token in tokens(text) if len(token) > 1]
    valences = [_compute_valence(words, index) for index in range(len(words))]
    polarity_totals = [
        sum(abs(valence) + 1 for valence in valences if _sign(valence) == sign)
        for sign in (-1, 0, 1)
    ]
    proportions = [
        float(_round_half_up(Fraction(total) / (sum(polarity_totals) or 1), 3))
        for total in polarity_totals
    ]
    compound = float(
        _round_half_up(Fraction(sum(valences) / math.sqrt(sum(valences) ** 2 + 15)), 4)
    )
    return (
        *proportions,
        compound,
        ("Negative", "Neutral", "Positive")[proportions.index(max(proportions))],
    )


class RawJsonInteger(str):
    """A JSON integer preserved as its source text."""


def _parse_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            payload, parse_int=RawJsonInteger, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None


def validate_message(payload):
    """Return ``(None, timestamp_ms, text)`` for a valid payload, otherwise ``(reject_reason, None, None)``."""
    pair = _parse_json(payload)
    if not isinstance(pair, list) or len(pair) != 2:
        return "not_a_pair", None, None
    if not isinstance(pair[0], str) or not re.fullmatch("[0-9]{1,13}", pair[0]):
        return "bad_time", None, None
    return (
        (None, int(pair[0]), pair[1])
        if type(pair[1]) is str
        else ("bad_text", None, None)
    )


def parse_line(payload):
    """Parse a feed line into ``(outcome, timestamp_ms, text, lang)``."""
    post = _parse_json(payload)
    if not isinstance(post, dict):
        return (
            "malformed" if payload.strip(string.whitespace) else "blank",
            None,
            None,
            None,
        )
    if type(post.get("text")) is not str or not isinstance(
        post.get("timestamp_ms"), str
    ):
        return "other", None, None, None
    return (
        "post",
        str(post["timestamp_ms"]),
        post["text"],
        post["lang"] if type(post.get("lang")) is str else None,
    )
