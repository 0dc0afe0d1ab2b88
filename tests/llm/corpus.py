"""Synthetic corpus helpers and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names used by the operators, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "id key size count score row kind length offset sequence_id removed doc cut each edits tree rule".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) pairs and add conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows).repartition(3)
    )


class TextGenerator(random.Random):
    """Random generator for synthetic text."""

    def word(self):
        return "".join(
            self.choice("bdfgklmnprstvé") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def words(self, count):
        return [self.word() for _ in range(count)]

    def text(self, count):
        return " ".join(self.words(count))

    def altered(self, text, n_edits):
        words = text.split(" ")
        for _ in range(n_edits):
            position = self.randrange(len(words))
            words[position : position + self.randint(0, 2)] = self.words(
                self.randint(1, 2)
            )
        return " ".join(words)


def folded(text):
    return (text or "").translate(_TO_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", folded(text))


def extract_shingles(text, width=5):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right, threshold_pct=75):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def find_connected_components(shingles_by_id, threshold_pct=75):
    """Map each ID to the minimum ID in its connected component by comparing all pairs."""
    components = {node_id: node_id for node_id in shingles_by_id}
    for left, right in combinations(shingles_by_id, 2):
        if components[left] != components[right] and is_similar(
            shingles_by_id[left], shingles_by_id[right], threshold_pct
        ):
            new_label, old_label = sorted((components[left], components[right]))
            components = {
                node_id: new_label if label == old_label else label
                for node_id, label in components.items()
            }
    return components
