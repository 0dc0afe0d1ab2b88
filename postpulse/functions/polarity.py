"""Expressions for lexicon- and rule-based sentiment scoring, based on VADER (Hutto and Gilbert, ICWSM 2014).

Valences are fixed-point integers, so labels don't depend on floating-point error or summation order. Rules are
applied at a scale of 10^12, where three negations are still exact; the results are summed at a scale of 10^6.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 10**6
TRILLION = 10**12

# Published VADER constants.
BOOST = 0.293
BOOST_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_PERCENT = -74
CONTRAST_WORD = "but"
COMPOUND_ALPHA = 15

# Every token starts as one unit of neutral mass. These deltas apply for a nonzero valence ``_v``: the token instead
# adds its absolute valence plus one to the negative or positive mass. The balance is the raw sum of valences.
MASS_CHANGES = {
    "neg": f"if(_v < 0, {MILLION} - _v, 0)",
    "neu": f"if(_v != 0, -{MILLION}, 0)",
    "pos": f"if(_v > 0, {MILLION} + _v, 0)",
    "balance": "_v",
}


def get_boosts_by_distance() -> list[tuple[int, int]]:
    """Return ``(distance, boost)`` for each modifier lookback distance, with the boost scaled by 10^12."""
    return [
        (distance, round(BOOST * weight * TRILLION))
        for distance, weight in enumerate(BOOST_WEIGHTS, 1)
    ]


def apply_modifier_sql(modifier: str, boost: int | str) -> str:
    """Build SQL that applies a modifier (a struct of ``push`` and ``percent``) to the valence ``_v``."""
    boosted = f"_v + bigint(sign(_v)) * {modifier}.push * {boost}"
    return f"if({modifier}.push IS NULL, _v, ({boosted}) * {modifier}.percent div 100)"


def settled(index: str, contrast_pos: str) -> str:
    """Build SQL that rescales ``_v`` to 10^6, weighted by 0.5 before the first contrast word and 1.5 after it.

    The token ``index`` is 0-based. ``contrast_pos`` is 1-based, or 0 if there is no contrast word.
    """
    weight_x2 = f"CASE WHEN {contrast_pos} IN (0, {index} + 1) THEN 2 WHEN {index} < {contrast_pos} THEN 1 ELSE 3 END"
    return f"(_v * {weight_x2} + bigint(sign(_v)) * {MILLION}) div {2 * MILLION}"


def token_valences_sql(entries: str, contrast_pos: str) -> str:
    """Build SQL that maps the tokens' lexicon entries to valences adjusted for modifiers and contrast."""
    steps = ", ".join(
        f"struct({distance} AS distance, {boost} AS boost)"
        for distance, boost in get_boosts_by_distance()
    )
    return f"""transform({entries}, (entry, i) -> if(entry.valence IS NULL, 0L, aggregate(
        array({steps}), entry.valence * {MILLION},
        (_v, step) -> {apply_modifier_sql(f"get({entries}, i - step.distance)", "step.boost")},
        _v -> {settled("i", contrast_pos)})))"""


def sentiment_masses_sql(valences: str, n_tokens: str) -> str:
    """Build SQL that aggregates an array of adjusted valences into a struct of sentiment masses."""
    initial_masses = dict.fromkeys(MASS_CHANGES, "0L") | {
        "neu": f"{n_tokens} * {MILLION}L"
    }
    return f"""aggregate(
        array_remove({valences}, 0L),
        struct({", ".join(f"{value} AS {name}" for name, value in initial_masses.items())}),
        (mass, _v) -> struct({", ".join(f"mass.{name} + {delta} AS {name}" for name, delta in MASS_CHANGES.items())}))"""


def normalize_masses(neg: str, neu: str, pos: str) -> list[Column]:
    """Normalize three SQL mass expressions to proportions, rounded half up to three decimals (0 if the total is 0)."""
    total = f"greatest(({neg}) + ({neu}) + ({pos}), 1)"
    return [
        F.expr(f"((2000 * ({mass}) + {total}) div (2 * {total})) / 1e3")
        for mass in (neg, neu, pos)
    ]


def compound(valence_sum: str) -> Column:
    """Normalize a valence sum (a SQL expression, scaled by 10^6) to [-1, 1], rounded to four decimals."""
    magnitude = f"abs({valence_sum}) / sqrt(double({valence_sum}) * ({valence_sum}) + {COMPOUND_ALPHA * TRILLION})"
    return F.expr(
        f"bigint(sign({valence_sum})) * floor(1e4 * {magnitude} + 0.5D) / 1e4"
    )
