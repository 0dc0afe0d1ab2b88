"""Built-in English word lists and loaders for word list files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.frames import literal_dataframe
from postpulse.operators.words import Idioms, Lexicon, StopWords
from postpulse.schemas import IDIOMS, LEXICON, MODIFIER_WORDS, STOP_WORDS

# The 153 common English stop words in alphabetical order, including contraction stems left by text cleaning.
ENGLISH_STOP_WORDS = tuple("""
    a about above after again against ain all am an and any are aren as at be because been before being below
    between both but by can couldn d did didn do does doesn doing don down during each few for from further had
    hadn has hasn have haven having he her here hers herself him himself his how i if in into is isn it its itself
    just ll m ma me mightn more most mustn my myself needn no nor not now o of off on once only or other our ours
    ourselves out over own re s same shan she should shouldn so some such t than that the their theirs them
    themselves then there these they this those through to too under until up ve very was wasn we were weren what
    when where which while who whom why will with won wouldn y you your yours yourself yourselves
    """.split())

# Common English words that strengthen, weaken or negate the sentiment word that follows.
BOOSTERS = tuple("""
    absolutely completely deeply especially extremely highly hugely incredibly really so super totally truly
    utterly very
    """.split())
DAMPENERS = (
    "almost",
    "barely",
    "hardly",
    "kinda",
    "mildly",
    "partly",
    "slightly",
    "somewhat",
    "sorta",
)
NEGATORS = (
    "cannot",
    "cant",
    "dont",
    "isnt",
    "neither",
    "never",
    "no",
    "nor",
    "not",
    "without",
    "wont",
)

# A hand-picked starter lexicon, grouped by valence. Suitable for experiments; production needs a full lexicon.
STARTER_VALENCES = {
    -3: "awful disaster disgusting dreadful furious hate horrible scam terrible worst",
    -2: "angry annoyed bad broken disappointed fail failed poor rude sad unfair useless worse wrong",
    -1: "boring confusing delay expensive late problem slow stuck",
    1: "calm easy fair fast fine fixed okay",
    2: "better enjoy friendly glad good happy helpful nice pleased reliable thanks win",
    3: "amazing awesome best brilliant excellent fantastic great love perfect wonderful",
}

# The idioms published with VADER (Hutto and Gilbert).
PUBLISHED_IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}


def build_english_idioms(spark: SparkSession) -> Idioms:
    return Idioms(literal_dataframe(spark, IDIOMS, PUBLISHED_IDIOMS.items()))


def build_english_stop_words(spark: SparkSession) -> StopWords:
    return StopWords(
        literal_dataframe(spark, STOP_WORDS, [(word,) for word in ENGLISH_STOP_WORDS])
    )


def build_english_modifiers(spark: SparkSession) -> DataFrame:
    """Return the built-in modifiers as a DataFrame with ``word`` and ``kind`` columns."""
    by_kind = {"booster": BOOSTERS, "dampener": DAMPENERS, "negator": NEGATORS}
    return literal_dataframe(
        spark,
        MODIFIER_WORDS,
        [(word, kind) for kind, words in by_kind.items() for word in words],
    )


def build_starter_lexicon(spark: SparkSession) -> Lexicon:
    valences = [
        (word, valence)
        for valence, words in STARTER_VALENCES.items()
        for word in words.split()
    ]
    return Lexicon(
        literal_dataframe(spark, LEXICON, valences), build_english_modifiers(spark)
    )


def read_lexicon(spark: SparkSession, path: str) -> Lexicon:
    """Read a lexicon from a TSV file whose first columns are word and valence, and add the built-in modifiers.

    Extra columns and lines without a numeric valence are ignored. Valences of duplicate words are averaged.
    """
    entries_df = spark.read.text(path).selectExpr(
        r"split_part(value, '\t', 1) AS word",
        r"try_cast(split_part(value, '\t', 2) AS double) AS valence",
    )
    valences_df = (
        entries_df.dropna().groupBy("word").agg(F.avg("valence").alias("valence"))
    )
    return Lexicon(valences_df, build_english_modifiers(spark))


def read_stop_words(spark: SparkSession, path: str) -> StopWords:
    """Read stop words from a file with one word per line, normalizing them to lowercase."""
    return StopWords(spark.read.text(path).selectExpr("lower(trim(value)) AS word"))
