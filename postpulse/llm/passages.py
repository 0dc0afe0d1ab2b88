"""Deduplicate passages within and across documents, keeping the first occurrence of each.

The unit of deduplication is the paragraph, which ends at a line feed. Paragraphs that collide in a MinHash LSH band
are verified by exact Jaccard similarity, and the matching pairs are clustered into connected components.

Paragraph matching misses a passage that is embedded in a longer paragraph or split across short lines. To catch
these, *anchors* are added as a second kind of unit: word windows that are selected by winnowing (Schleimer et al.,
SIGMOD 2003) and matched exactly. Every duplicate of at least ``sure_words`` words contains an anchor.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.core.documents import prepare_doc_texts, only, materialize_lookup
from postpulse.llm.core.hashing import RollingHash, mix64, split_words, window_starts
from postpulse.llm.core.linking import (
    BLOCK_WEIGHT,
    threshold_to_fraction,
    find_similar_components,
)
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.screening import KeySets, count_unshared_keys
from postpulse.llm.core.tasks import Columns, map_slices
from postpulse.operators.frames import lookup_join
from postpulse.sources.workspace import materialize, scratch_folder

LINE_FEED = ord("\n")
TEXT_BYTES_PER_KEY = 25

UNITS_SCHEMA = "doc_id bigint, start int, end int, id bigint, size bigint, shingles binary, bands array<bigint>"

# Concatenate the text between the removed spans. Bytes can be sliced in constant time, unlike characters.
REMAINING_TEXT_SQL = """
    array_join(
        zip_with(
            array_prepend(removed.end, 0),
            array_append(removed.start, length(text)),
            (kept_from, kept_to) -> string(substring(text, kept_from + 1, kept_to - kept_from))
        ),
        ''
    )
"""


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of LSH bands and rows per band that achieve ``recall`` at the similarity threshold.

    Among the configurations within ``max_hashes``, choose the one with the most rows to minimize false positives.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class PassageRules:
    """Settings for duplicate passage detection. Words are split on whitespace, and ASCII letters are lowercased."""

    threshold: float = 0.75
    shingle_words: int = 5
    min_words: int = (
        32  # Shorter passages are never removed. This is also the anchor width.
    )
    sure_words: int | None = (
        50  # None disables anchors, so only whole paragraphs are removed.
    )
    recall: float = 0.995
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.shingle_words
            <= self.min_words
            <= (self.sure_words or math.inf)
        ):
            raise ValueError(
                "shingle_words, min_words and sure_words must be positive and must not descend"
            )


class _PassageUnits:
    """The paragraphs and anchors of a batch of texts, each identified by the batch-wide index of its first word."""

    def __init__(self, column: pa.Array, rules: PassageRules):
        self._rules = rules
        self._texts = Ragged.of_binary(column)
        self._words = split_words(column)
        self._running = RollingHash(self._words.hashes.values)
        line_breaks = np.searchsorted(
            self._words.starts, np.flatnonzero(self._texts.values == LINE_FEED)
        )
        bounds = np.sort(np.concatenate((line_breaks, self._words.hashes.offsets)))
        is_long = np.diff(bounds) >= rules.min_words
        self.paragraphs = self._by_text(bounds[:-1][is_long])
        self.paragraph_words = np.diff(bounds)[is_long]
        self.anchors = self._by_text(self._winnow() if rules.sure_words else bounds[:0])

    def _by_text(self, unit_starts: np.ndarray) -> Ragged:
        return Ragged(
            unit_starts, np.searchsorted(unit_starts, self._words.hashes.offsets)
        )

    def _winnow(self) -> np.ndarray:
        """Return the start of each window that has the minimum hash in some span of ``sure_words`` words."""
        width = self._rules.min_words
        starts = window_starts(self._words.hashes, width)
        span = self._rules.sure_words - width + 1
        hashes = self._running.of(starts.values, width)
        span_starts = window_starts(starts, span).values
        min_hashes = np.zeros(len(hashes) + span - 1, np.uint64)
        min_hashes[span_starts + span - 1] = _sliding_extreme(np.minimum, hashes, span)[
            span_starts
        ]
        return starts.values[_sliding_extreme(np.maximum, min_hashes, span) == hashes]

    @cached_property
    def shingles(self) -> Ragged:
        return self._running.shingles(
            self.paragraphs.values, self.paragraph_words, self._rules.shingle_words
        )

    def bands(self) -> Ragged:
        """Return one key per LSH band of each paragraph's MinHash signature."""
        n_bands, rows_per_band = tune_bands(
            self._rules.threshold, self._rules.recall, self._rules.max_hashes
        )
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)
        hashes = self.shingles.values.astype(np.uint32)
        offsets = self.shingles.offsets[:-1]
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = mix64(keys ^ signatures[:, row::rows_per_band])
        return Ragged.of_lengths(keys.ravel(), np.full(len(offsets), n_bands))

    def keys(self) -> Ragged:
        """Return the blocking keys of each text: its paragraph band keys, followed by its anchor hashes."""
        bands = self.bands()
        anchor_hashes = self.anchors.holding(
            self._running.of(self.anchors.values, self._rules.min_words)
        )
        return Ragged(bands.values, bands.offsets[self.paragraphs.offsets]).followed_by(
            anchor_hashes
        )

    def describe(self, doc_ids: np.ndarray) -> Columns:
        """Return one row per unit. Spans include trailing whitespace, and anchors have no shingles or bands."""
        anchor_zeros = np.zeros(len(self.anchors.values), np.int64)
        unit_starts = np.concatenate((self.paragraphs.values, self.anchors.values))
        lengths = np.concatenate(
            (self.paragraph_words, anchor_zeros + self._rules.min_words)
        )
        doc_idx = np.concatenate((self.paragraphs.owners(), self.anchors.owners()))
        word_offsets = np.append(self._words.starts, len(self._texts.values))
        doc_offsets = self._texts.offsets
        shingle_sets, bands = (
            Ragged.of_lengths(rows.values, np.concatenate((rows.lengths, anchor_zeros)))
            for rows in (self.shingles.distinct(), self.bands())
        )
        return {
            "doc_id": doc_ids[doc_idx],
            "start": word_offsets[unit_starts] - doc_offsets[doc_idx],
            "end": np.minimum(
                word_offsets[unit_starts + lengths], doc_offsets[doc_idx + 1]
            )
            - doc_offsets[doc_idx],
            "id": self._running.of(unit_starts, lengths).view(np.int64),
            "size": shingle_sets.lengths,
            "shingles": shingle_sets.to_binary(),
            "bands": bands.to_keys(),
        }


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum by repeatedly doubling the covered width."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_passage_key_sets(rules: PassageRules, batch: pa.RecordBatch) -> KeySets:
    """Build the key sets for screening. A document can contain a duplicate only if at least one key is shared."""
    keys = _PassageUnits(batch["text"], rules).keys()
    return KeySets(batch["doc_id"].to_numpy(), 0, keys, keys.lengths - 1)


def _extract_units(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    return _PassageUnits(batch["text"], rules).describe(batch["doc_id"].to_numpy())


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text`` and the spans that were removed.

    ``removed`` lists the ``start`` and ``end`` of each span as UTF-8 byte offsets into the original text, and
    ``removed_bytes`` is their total length. ``has_repeats`` is also true for documents that contain the retained
    occurrence, which is the earliest one in the document with the lowest id. A duplicate that isn't aligned to
    paragraph boundaries can leave up to ``sure_words - min_words`` words at either end.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, and for
    duplicate ids the row whose text sorts last is used. Other columns are ignored. Empty input gives an empty result.
    """
    texts = prepare_doc_texts(docs)
    total_bytes = texts.select(F.sum(F.length("text"))).first()[0] or 0
    with scratch_folder(docs.sparkSession) as scratch:
        screened = count_unshared_keys(
            texts,
            partial(_build_passage_key_sets, rules),
            total_bytes // TEXT_BYTES_PER_KEY,
        )
        candidates = only(
            texts,
            materialize_lookup(screened.filter("excess <= 0"), scratch / "colliding"),
        )
        units = materialize(
            map_slices(candidates, partial(_extract_units, rules), UNITS_SCHEMA),
            scratch / "units",
        )

        # Identical paragraphs share an id, so each is banded and verified only once.
        paragraphs = units.filter("size > 0").dropDuplicates(["id"])
        band_keys = paragraphs.selectExpr(
            "explode(bands) AS key", "id", "true AS indexed", "true AS probes"
        )
        components = find_similar_components(
            paragraphs, band_keys, threshold_to_fraction(rules.threshold), block_weight
        )
        span_cols = ("doc_id", "start", "end")
        clustered = (
            lookup_join(units.filter("size > 0"), components, "id", "left")
            .selectExpr(*span_cols, "coalesce(component, id) AS id")
            .union(units.filter("size = 0").select(*span_cols, "id"))
        )
        removed_spans = materialize_lookup(
            _find_spans_to_remove(clustered), weight=F.size("removed") + 1
        )
    return (
        texts.join(removed_spans, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "text",
            "removed IS NOT NULL AS has_repeats",
            "coalesce(removed, array()) AS removed",
        )
        .selectExpr(
            "doc_id",
            "has_repeats",
            "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_bytes",
            "removed",
            f"{REMAINING_TEXT_SQL} AS text",
        )
    )


def _find_spans_to_remove(units: DataFrame) -> DataFrame:
    """Return the merged spans to remove from each document with duplicates, keeping the first unit per ``id``."""
    position = F.struct("doc_id", "start")
    duplicates = (
        units.groupBy("id")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter("first != last")
    )
    # The retained occurrence becomes an empty span, which flags its document without removing any text.
    spans = lookup_join(units, duplicates, "id").withColumn(
        "end",
        F.when(position == F.col("first"), F.col("start")).otherwise(F.col("end")),
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_empty_span = F.when(F.col("start") < F.col("end"), F.struct("start", "end"))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("cut", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(non_empty_span)).alias("removed"))
    )
