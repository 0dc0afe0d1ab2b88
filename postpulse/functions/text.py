"""Case folding, text cleaning and extraction of tokens, hashtags and mentions.

The patterns rely on the character classes ``\\w``, ``\\S`` and ``\\p{Alnum}`` being ASCII-only on the JVM.
"""

import itertools
import os.path
import re
import string
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reply and repost markers dropped during cleaning.
RETWEET_MARKERS = ("re", "rt")

_MENTION = r"@\p{Alnum}+"
_LINK = r"\p{Alnum}(?>\w*)://\S+"

# Match links only at the start of a word or after a mention, to keep the scan linear.
_MENTION_OR_LINK = rf"{_MENTION}(?:_++{_LINK})?|(?<!\w)_*+{_LINK}"

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted I and the Kelvin sign.
_CHARS_WITH_ASCII_LOWERCASE = (
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "\N{KELVIN SIGN}",
)


def _fold_by_character(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged, including accented capitals."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(_fold_by_character(text))


def _fold_for_extraction(text: Column | str) -> Column:
    """Apply a faster variant of ``fold_case``, for callers that only use the ASCII characters of the result."""
    has_dotted_i, has_kelvin = (
        F.contains(text, F.lit(char)) for char in _CHARS_WITH_ASCII_LOWERCASE
    )
    return F.when(has_dotted_i | has_kelvin, _fold_by_character(text)).otherwise(
        F.lower(text)
    )


def strip_markup(text: Column | str) -> Column:
    """Replace each mention, link and character other than an ASCII letter, digit, space or tab with a space."""
    # Replace mentions with "@" first, since a space would split any link that contains one.
    without_links = F.regexp_replace(
        F.regexp_replace(text, _MENTION, "@"), rf"(?<!\w)(_*+){_LINK}", "$1 "
    )
    return F.regexp_replace(without_links, r"[^\p{Alnum} \t]", " ")


def tokenize(text: Column | str) -> Column:
    """Split on whitespace. Empty text produces no tokens."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def clean_tokens(
    text: Column | str, drop: Sequence[str] = RETWEET_MARKERS, min_length: int = 1
) -> Column:
    """Return the tokens left after folding case, stripping markup and dropping markers and short tokens.

    Uses a single regex pass: the leading alternatives consume unwanted text, and the last one captures a token.
    Most texts contain no link and use a cheaper pattern that skips link matching.
    """
    marker_patterns = [rf"{re.escape(word)}(?!\p{{Alnum}})" for word in drop]
    lowercased = _fold_for_extraction(text)

    def extract_tokens(markup_pattern: str) -> Column:
        pattern = "|".join(
            [markup_pattern, *marker_patterns, rf"(\p{{Alnum}}{{{min_length},}}) ?"]
        )
        return F.regexp_extract_all(lowercased, F.lit(pattern), 1)

    has_link = F.contains(text, F.lit("://"))
    return F.array_remove(
        F.when(has_link, extract_tokens(_MENTION_OR_LINK)).otherwise(
            extract_tokens(_MENTION)
        ),
        "",
    )


def clean_text(text: Column | str, drop: Sequence[str] = RETWEET_MARKERS) -> Column:
    """Return the cleaned tokens joined by single spaces."""
    return F.array_join(clean_tokens(text, drop), " ")


def extract_hashtags(text: Column | str) -> Column:
    """Extract lowercased hashtags (word characters after a ``#``), preserving order and duplicates."""
    return F.regexp_extract_all(_fold_for_extraction(text), F.lit(r"#(\w+)"), 1)


def extract_distinct_hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, sorted in ascending order."""
    return F.sort_array(F.array_distinct(extract_hashtags(text)))


def extract_distinct_mentions(text: Column | str) -> Column:
    """Extract the distinct mentioned handles in lowercase, ignoring the ``@`` in email addresses."""
    return F.array_distinct(
        F.regexp_extract_all(_fold_for_extraction(text), F.lit(r"@(?<!\w@)(\w+)"), 1)
    )


def contains_keyword(lowercased: Column, keyword: Column) -> Column:
    """Check whether the text contains the literal keyword with no word character on either side."""
    escaped = F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(F.lit(r"(?<!\w)\Q"), escaped, F.lit(r"\E(?!\w)"))
    return lowercased.contains(keyword) & (F.regexp_instr(lowercased, pattern) > 0)


def _build_trie_regex(words: Collection[str]) -> str:
    """Build a regex that matches the longest of ``words`` at a position, with common prefixes factored out."""
    prefix = os.path.commonprefix(list(words))
    if len(words) == 1:
        return re.escape(prefix)
    # Descending order puts the empty suffix last, so longer words are tried first.
    suffixes = sorted((word.removeprefix(prefix) for word in words), reverse=True)
    branches = [
        _build_trie_regex(list(group))
        for _, group in itertools.groupby(suffixes, key=lambda suffix: suffix[:1])
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(branches)})"


def extract_longest_matches(text: Column | str, words: Collection[str]) -> Column:
    """Extract the longest match at each position in the text where one of ``words`` starts.

    Uses a single pass regardless of the number of words. A lookahead on the first few letters skips most positions.
    """
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(set(letters))))}]" for letters in zip(*words)
    )
    pattern = (
        f"(?={prefilter})(?=({_build_trie_regex(set(words))}))(?s:.?)"
        if words
        else "(?!)()"
    )
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def normalize_key(value: Column | str) -> Column:
    """Lowercase a stored label, hashtag or term for use as a grouping key. Whitespace is not trimmed."""
    return F.lower(value)
