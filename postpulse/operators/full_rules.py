"""Sentiment scoring with the full VADER rule set of Hutto and Gilbert (ICWSM 2014).

Extends the boosters, negators and contrast rule of ``scoring`` with idioms, two-word dampeners, contractions,
'least' and 'never so'. On raw text it also handles all-caps words, emoticons, and exclamation and question marks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import polarity
from postpulse.functions.polarity import BOOST, BOOST_WEIGHTS, MILLION, NEGATION_PERCENT
from postpulse.operators.frames import with_computed
from postpulse.operators.scoring import SCORES, with_scores
from postpulse.operators.words import Idioms, Lexicon

# VADER's published constants and word lists.
ALL_CAPS_BOOST = 0.733
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NEVER_SO_FACTORS = {2: 1.5, 3: 1.25}
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")

_NEGATION_FACTOR = f"{NEGATION_PERCENT / 100}D"

# The longest word of each phrase, used as a prefilter: only texts containing one are searched for the phrases.
_PHRASE_KEYS = [max(phrase.split(), key=len) for phrase in DAMPENING_PHRASES]

# An idiom is scored once: its first token takes the idiom's valence, and its other tokens' entries become null.
_ENTRIES_WITH_IDIOMS = """aggregate(_idioms, entries, (known, idiom) -> transform(known, (entry, i) -> CASE
    WHEN _places[i] < idiom.start OR _places[i] >= idiom.end THEN entry
    WHEN i = 0 OR _places[i - 1] < idiom.start
    THEN named_struct('valence', idiom.valence, 'push', int(NULL), 'percent', int(NULL)) END))"""


def _word(offset: int) -> str:
    """Build SQL for the lowercased token at ``offset`` from the token being scored."""
    return f"get(_words, i + {offset})"


def _phrase_sql(first_offset: int, last_offset: int) -> str:
    return (
        "concat("
        + ", ' ', ".join(
            _word(offset) for offset in range(first_offset, last_offset + 1)
        )
        + ")"
    )


def _is_all_caps_sql(token: str) -> str:
    return f"({token} != lower({token}) AND {token} = upper({token}))"


def _all_caps_boost_sql(offset: int) -> str:
    """Build SQL for the boost given to an all-caps token when the text is not entirely in caps."""
    return f"if({_is_all_caps_sql(f'get(_tokens, i + {offset})')} AND _mixed_case, {ALL_CAPS_BOOST}D, 0)"


def _modifier_rule_sql(distance: int) -> str:
    """Build SQL applying the modifier ``distance`` tokens back to valence ``v``. Sentiment words are not modifiers."""
    entry = f"get(entries, i - {distance})"
    boost = f"if({entry}.push != 0, {entry}.push * {BOOST}D + {_all_caps_boost_sql(-distance)}, 0)"
    factor = f"if({entry}.percent < 0 OR endswith({_word(-distance)}, 'n\\'t'), {_NEGATION_FACTOR}, 1)"
    if distance in NEVER_SO_FACTORS:
        has_intensifier = " OR ".join(
            f"{_word(-offset)} IN ('so', 'this')" for offset in range(1, distance)
        )
        factor = f"if({_word(-distance)} = 'never' AND ({has_intensifier}), {NEVER_SO_FACTORS[distance]}D, {factor})"
    return f"if({entry}.valence IS NULL, (v + sign(v) * {boost} * {BOOST_WEIGHTS[distance - 1]}D) * {factor}, v)"


def _rules() -> list[str]:
    """Return the rules in application order, each as a SQL expression that updates the valence ``v``."""
    is_dampened = " OR ".join(
        f"{_phrase_sql(last_offset - 1, last_offset)} IN {DAMPENING_PHRASES}"
        for last_offset in (-1, -2)
    )
    return [
        f"v + sign(v) * {_all_caps_boost_sql(0)}",
        *[_modifier_rule_sql(distance) for distance in (1, 2, 3)],
        f"if(_has_phrase AND ({is_dampened}), v - sign(v) * {BOOST}D, v)",
        f"if({_word(-1)} = 'least' AND coalesce({_word(-2)}, '') NOT IN ('at', 'very'), v * {_NEGATION_FACTOR}, v)",
        "v * CASE WHEN _contrast IN (0, i + 1) THEN 1 WHEN i < _contrast THEN 0.5D ELSE 1.5D END",
    ]


def _valences_sql() -> str:
    """Build SQL for each token's valence in millionths, after applying all rules."""
    rules = _rules()
    when_clauses = " ".join(
        f"WHEN {index} THEN {rule}" for index, rule in enumerate(rules, start=1)
    )
    is_neutral = f"entry.valence IS NULL OR entry.push != 0 OR _has_phrase AND {_phrase_sql(0, 1)} IN {DAMPENING_PHRASES}"
    return f"""transform(entries, (entry, i) -> if({is_neutral}, 0L, aggregate(
        sequence(1, {len(rules)}), entry.valence / {MILLION},
        (v, rule) -> CASE rule {when_clauses} END, v -> bigint(rint(v * {MILLION})))))"""


def _tokens(text_col: str) -> Column:
    """Tokenize the text, stripping punctuation around words and keeping emoticons intact."""
    word_pattern = r"[^\s\p{Punct}]\S*[^\s\p{Punct}]"
    token_pattern = (
        rf"(?:\p{{Punct}}++(?={word_pattern}))?+({word_pattern}|\S+)\p{{Punct}}* ?"
    )
    normalized = F.replace(
        F.replace(text_col, F.lit("’"), F.lit("'")),
        F.lit("\N{NO-BREAK SPACE}"),
        F.lit(" "),
    )
    return F.regexp_extract_all(normalized, F.lit(token_pattern), 1)


def _punctuation_emphasis(text_col: str) -> Column:
    """Compute the emphasis, in millionths, added by exclamation marks and repeated question marks."""
    exclamation_count = F.least(
        F.regexp_count(text_col, F.lit("!")), F.lit(MAX_EXCLAMATIONS)
    )
    question_count = F.regexp_count(text_col, F.lit(r"\?"))
    question_boost = (
        F.when(question_count > 3, MANY_QUESTIONS_BOOST)
        .when(question_count > 1, question_count * QUESTION_BOOST)
        .otherwise(0)
    )
    emphasis = F.rint(
        (exclamation_count * EXCLAMATION_BOOST + question_boost) * MILLION
    ).cast("long")
    return F.when(
        F.col(text_col).contains("!") | F.col(text_col).contains("?"), emphasis
    ).otherwise(0)


def score_with_full_rules(
    df: DataFrame, text_col: str, lexicon: Lexicon, idioms: Idioms
) -> DataFrame:
    """Add the same columns as ``score_sentiment``. The text is scored as is, so clean it first if needed."""
    scored = with_computed(
        df, _all=_tokens(text_col), _emphasis=_punctuation_emphasis(text_col)
    )
    # Single-character tokens can match as part of an idiom but are not scored on their own.
    scored = with_computed(
        scored,
        _lowered=F.expr("transform(_all, token -> lower(token))"),
        _places=F.expr(
            "array_compact(transform(_all, (token, i) -> if(length(token) > 1, i, NULL)))"
        ),
    )
    scored = with_computed(
        idioms.find(scored, "_lowered", "_idioms"),
        _tokens=F.expr("transform(_places, place -> _all[place])"),
        _words=F.expr("transform(_places, place -> _lowered[place])"),
    )
    scored = with_computed(
        scored,
        _mixed_case=F.expr(
            f"exists(_tokens, token -> NOT {_is_all_caps_sql('token')})"
        ),
        _contrast=F.array_position("_words", polarity.CONTRAST_WORD),
        _has_phrase=F.arrays_overlap("_words", F.lit(_PHRASE_KEYS)),
    )
    masses_sql = f"transform(array({_ENTRIES_WITH_IDIOMS}), entries -> {polarity.sentiment_masses_sql(_valences_sql(), 'size(entries)')})[0]"
    scored = lexicon.look_up(scored, "_words", "_mass", masses_sql)
    scored = with_scores(
        scored,
        "_mass.neg + if(_mass.neg > _mass.pos, _emphasis, 0)",
        "_mass.neu",
        "_mass.pos + if(_mass.pos > _mass.neg, _emphasis, 0)",
        "_mass.balance + sign(_mass.balance) * _emphasis",
    )
    return scored.select(*df.columns, *SCORES, "sentiment")
