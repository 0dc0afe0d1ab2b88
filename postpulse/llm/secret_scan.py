"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts *candidates*: assigned values, and long tokens that aren't plain words. A candidate's
features include its length, character class transitions, dictionary word ratio, document path and surrounding words.
A random forest trained on labelled findings predicts which candidates are secrets.

The fitted trees are compiled into a single SQL expression, so a scan is a projection that runs inside the JVM.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.5
MASK = "[SECRET]"
CONTEXT_CHARS = 48

# Maximum training sample size and random forest hyperparameters.
MAX_EXAMPLES, TREES, MAX_DEPTH = 100_000, 25, 10

LABELLED_FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

# A match is a candidate plus its leading assignment operator, if any. Every subpattern runs in linear time.
ASSIGNMENT = r"""[=:][ \t]{0,2}["']?"""
ASSIGNED_VALUE = ASSIGNMENT + r"""(?![/=:])[^\s"',;&]{6,}+"""
LONG_TOKEN = (
    r"(?<![\w+/-])(?![A-Z]?+[a-z]*+(?![\w+/-]))[\w+/-]{16,}+(?:={1,2}+(?![^\s.,;]))?"
)
CANDIDATE_PATTERN = f"{ASSIGNED_VALUE}|{LONG_TOKEN}"

# Words that are common in identifiers and placeholders, but not in randomly generated secrets.
DICTIONARY = (
    "access account add address admin api app application auth base bucket build cache change check class client "
    "code config connection content context create data database default delete demo document dummy element email "
    "enter env environ error event example factory fake field file format function get group handler header here "
    "host http image index info input insert item key length list load local log manager max message method model "
    "name new none null number object option output page pass password path placeholder private project property "
    "public query read redacted replace request response result sample secret server service session set setting "
    "size source state status store string system table test text the this time todo token type update url user "
    "value version view window with word write your"
).split()

# Context words and path components that make a candidate more or less likely to be a secret.
SECRET_WORDS = "apikey auth bearer credential key pass pwd secret token".split()
HARMLESS_WORDS = "checksum commit digest etag hash id integrity md5 revision sha sha1 sha256 uuid version".split()
PLACEHOLDER_WORDS = "dummy example fake placeholder sample".split()
EXAMPLE_PATHS = "demo doc docs example examples fixture fixtures mock readme sample samples spec test tests".split()
CONFIG_PATHS = "conf config credentials deploy env ini prod properties secrets settings toml yaml yml".split()

# Key prefixes used by well-known services.
ISSUER_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ ghs_ github_pat_ glpat- sk_live_ xoxb- xoxp-".split()
)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


def _rlike_sql(text_sql: str, pattern: str) -> str:
    return f"int({text_sql} RLIKE {_quote_literal(pattern)})"


def _has_word_sql(text_sql: str, words: list[str], suffix_pattern: str = "") -> str:
    return _rlike_sql(
        f"lower({text_sql})",
        f"(?<![a-z0-9]){_build_alternation(words)}(?![a-z0-9]){suffix_pattern}",
    )


def _match_ratio_sql(pattern: str, text_sql: str = "finding.value") -> str:
    return f"1 - length(regexp_replace({text_sql}, {_quote_literal(pattern)}, '')) / length({text_sql})"


# SQL expressions that compute each feature from a struct named "finding".
FEATURES = {
    "length": "length(finding.value)",
    "transitions": "regexp_count(finding.value, '[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+') / length(finding.value)",
    "repeats": _match_ratio_sql(r"(.)(?=\1)"),
    "digits": _match_ratio_sql("[0-9]+"),
    "capitals": _match_ratio_sql("[A-Z]+"),
    "signs": _match_ratio_sql("[^A-Za-z0-9]+"),
    "dictionary": _match_ratio_sql(
        _build_alternation(DICTIONARY), "lower(finding.value)"
    ),
    "issuer": _rlike_sql("finding.value", "^" + _build_alternation(ISSUER_PREFIXES)),
    "pretence_path": _has_word_sql("finding.path", EXAMPLE_PATHS),
    "settings_path": _has_word_sql("finding.path", CONFIG_PATHS),
    "assigned": _rlike_sql("finding.before", ASSIGNMENT + r"\z"),
    "secret_before": _rlike_sql(
        "lower(finding.before)",
        _build_alternation(SECRET_WORDS) + r"\w{0,12}(?: is)?\W{1,6}\z",
    ),
    "harmless_before": _has_word_sql("finding.before", HARMLESS_WORDS, r"\W{1,6}\z"),
    "pretence_nearby": _has_word_sql(
        "right(finding.before, 24) || ' ' || left(finding.after, 24)", PLACEHOLDER_WORDS
    ),
}
FEATURE_STRUCT = (
    "struct("
    + ", ".join(f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    + ")"
)


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``, without column name conflicts."""
    return f"transform(array({value}), {name} -> {body})[0]"


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over a struct named "features". Each votes 1 for a secret and 0 otherwise."""

    trees: tuple[str, ...]

    def score(self, finding_sql: str) -> str:
        """Build SQL for the fraction of trees that classify a finding as a secret."""
        score_sql = f"aggregate(array({', '.join(self.trees)}), 0, (votes, vote) -> votes + vote) / {len(self.trees)}"
        return _let_sql(
            "features", _let_sql("finding", finding_sql, FEATURE_STRUCT), score_sql
        )


def fit_forest(
    findings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on reviewed findings: the ``find_secret_candidates`` columns and an ``is_secret`` label.

    The training sample is the ``max_examples`` distinct findings with the lowest hashes. Findings without a value or
    label are dropped, a null context or path is treated as empty, and other columns are ignored. If there are no
    valid findings, the returned model classifies every candidate as a secret.
    """
    context_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "after", "path")
    ]
    valid_findings = findings.filter("value != '' AND is_secret IS NOT NULL").select(
        F.struct("value", *context_cols).alias("finding"),
        F.col("is_secret").cast("double").alias("label"),
    )
    sample = (
        valid_findings.distinct()
        .orderBy(F.xxhash64("finding", "label"))
        .limit(max_examples)
    )
    features = sample.selectExpr(f"inline(array({FEATURE_STRUCT}))", "label")
    examples = (
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(features)
        .persist()
    )
    try:
        if not examples.count():
            return SecretForest(("1",))
        estimator = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
        )
        model = estimator.fit(examples)
    finally:
        examples.unpersist()
    return SecretForest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree's debug string to SQL. Each split is followed by two branches, separated by an Else line."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features.{list(FEATURES)[int(feature_idx)]} <= {threshold}D, {left_sql}, {right_sql})"


def _split_findings_sql(text_sql: str, path_sql: str) -> str:
    """Build SQL that splits a text into ``findings``, each with its preceding ``gap``, and the trailing ``rest``."""
    finding_sql = f"""named_struct(
        'gap', gaps[place] || sign,
        'value', substring(found, length(sign) + 1),
        'before', right(gaps[place] || sign, {CONTEXT_CHARS}),
        'after', left(gaps[place + 1], {CONTEXT_CHARS}),
        'path', coalesce(string({path_sql}), '')
    )"""
    parse_sql = _let_sql(
        "sign",
        f"regexp_extract(found, {_quote_literal('^' + ASSIGNMENT)}, 0)",
        finding_sql,
    )
    result_sql = f"named_struct('findings', transform(matches, (found, place) -> {parse_sql}), 'rest', element_at(gaps, -1))"
    # Most texts have no matches, so skipping the split means they are scanned only once.
    gaps_sql = f"if(size(matches) = 0, array({text_sql}), split({text_sql}, {_quote_literal(CANDIDATE_PATTERN)}))"
    return _let_sql(
        "matches",
        f"regexp_extract_all({text_sql}, {_quote_literal(CANDIDATE_PATTERN)}, 0)",
        _let_sql("gaps", gaps_sql, result_sql),
    )


def _quote_column(name: str | None) -> str:
    return "NULL" if name is None else "`" + name.replace("`", "``") + "`"


def find_secret_candidates(
    docs: DataFrame, path_column: str | None = None
) -> DataFrame:
    """Return candidates in plaintext for review: ``doc_id``, ``start``, ``value``, ``before``, ``after``, ``path``.

    ``start`` is a zero-based character offset. Long texts are never truncated, null or empty texts have no
    candidates, and a null or missing path is treated as empty. Duplicate rows count once, and rows with a null
    ``doc_id`` are kept. Other columns are ignored.
    """
    texts = docs.selectExpr(
        "doc_id", "text", f"string({_quote_column(path_column)}) AS origin"
    )
    findings = texts.withColumn("version", F.xxhash64("text", "origin")).selectExpr(
        "doc_id",
        "version",
        f"posexplode({_split_findings_sql('text', 'origin')}.findings) AS (place, finding)",
    )
    doc_window = Window.partitionBy("doc_id", "version").orderBy("place")
    start = F.sum(F.col("gap") + F.length("value")).over(doc_window) - F.length("value")
    return (
        findings.select("doc_id", "version", "place", "finding.*")
        .withColumn("gap", F.length("gap"))
        .distinct()
        .select("doc_id", start.alias("start"), "value", "before", "after", "path")
    )


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one scored row per candidate: ``doc_id``, ``start``, ``length``, ``hint``, ``score``, ``is_secret``.

    Candidates come from ``find_secret_candidates``, and the threshold is inclusive. The hint is the first quarter of
    the value, capped at four characters so that the report doesn't leak secrets. Empty input gives an empty result.
    """
    return (
        find_secret_candidates(docs, path_column)
        .selectExpr(
            "doc_id",
            "start",
            "length(value) AS length",
            "left(value, int(least(length(value) div 4, 4))) AS hint",
            f"{forest.score('struct(value, before, after, path)')} AS score",
        )
        .withColumn("is_secret", F.col("score") >= threshold)
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns. Null text stays null."""
    segment_sql = f"each.gap || if({forest.score('each')} >= {threshold!r}D, {_quote_literal(mask)}, each.value)"
    redacted_sql = (
        f"array_join(transform(cut.findings, each -> {segment_sql}), '') || cut.rest"
    )
    doc_sql = (
        f"named_struct('text', text, 'path', string({_quote_column(path_column)}))"
    )
    return docs.withColumn(
        "text",
        F.expr(
            _let_sql(
                "doc",
                doc_sql,
                _let_sql(
                    "cut", _split_findings_sql("doc.text", "doc.path"), redacted_sql
                ),
            )
        ),
    )
