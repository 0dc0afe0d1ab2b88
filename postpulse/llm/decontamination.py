"""Detect benchmark items in documents with greedy string tiling (Wise, 1993), even if their parts are reordered.

A *seed* is an n-gram of ``min_match`` words, used as the join key between documents and items. For each pair with
enough shared seeds, the longest common span of unmarked words is repeatedly found with Karp-Rabin rolling hashes
and marked as a *tile*. An item's *coverage* is the fraction of its words covered by tiles.

Only words within a shared seed can be tiled, so each document is reduced to an excerpt of them before any shuffle.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.documents import prepare_doc_texts, without, materialize_lookup
from postpulse.llm.core.hashing import (
    PUNCTUATION_FOLD_TABLE,
    RollingHash,
    split_words,
    window_starts,
)
from postpulse.llm.core.key_filter import KeyFilter
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import Columns, map_slices, text_bytes
from postpulse.operators.frames import lookup_join, repartition_for_explode
from postpulse.sources.workspace import materialize, materialize_with_metrics

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed that occurs more often than this in the benchmark is too common to identify an item.
COMMON_SEED_USES = 8

# Sentinel for words omitted from an excerpt, which prevents tiles from spanning them.
GAP = 0

ITEMS_SCHEMA = "item_id bigint, item_words int, words binary, seeds array<bigint>"
EXCERPTS_SCHEMA = "doc_id bigint, excerpt binary, positions binary, seeds array<bigint>"
TILINGS_SCHEMA = (
    "doc_id bigint, item_id bigint, item_words int, tiled_words int, "
    "tiles array<struct<item_word: int, doc_word: int, n_words: int>>"
)


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    n_words: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair whose ``coverage`` is at least ``min_coverage``.

    Rows also contain ``doc_id``, ``item_id``, the counts ``item_words`` and ``tiled_words``, and the ``tiles`` with
    their starting word index on each side. Words are split on whitespace and ASCII punctuation, and ASCII letters
    are lowercased. Ties between equally long matches go to the earliest in the item, then in the document.

    Texts are never truncated. A null text, or one with fewer than ``min_match`` words, matches nothing. Documents
    with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Duplicate items
    count once, and an item without an id is reported with a null ``item_id``. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    distinct_items = benchmark.select(
        F.col("item_id").cast("bigint"), text_bytes()
    ).distinct()
    items, metrics = materialize_with_metrics(
        map_slices(
            distinct_items, partial(_extract_item_seeds, min_match), ITEMS_SCHEMA
        ).withColumn("item", F.monotonically_increasing_id()),
        n_seeds=F.sum(F.size("seeds")),
    )
    item_seeds = items.selectExpr(
        "item", "item_words", "posexplode(seeds) AS (place, key)"
    )
    seed_filter = KeyFilter(item_seeds, metrics["n_seeds"] or 0)
    excerpts = materialize(
        map_slices(
            prepare_doc_texts(docs),
            partial(_extract_excerpts, min_match, seed_filter),
            EXCERPTS_SCHEMA,
        )
    )
    candidates = _find_candidate_pairs(
        excerpts,
        _drop_common_seeds(item_seeds, min_coverage, min_match),
        min_coverage,
        min_match,
    )
    pairs = candidates.join(items.drop("seeds"), "item").join(
        excerpts.drop("seeds"), "doc_id"
    )
    return (
        map_slices(
            repartition_for_explode(pairs, "doc_id", "item"),
            partial(_tile_pairs, min_match),
            TILINGS_SCHEMA,
            "excerpt",
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "tiled_words / item_words AS coverage",
            "item_words",
            "tiled_words",
            "tiles",
        )
        .filter(F.col("coverage") >= min_coverage)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Drop the rows whose ``doc_id`` is reported by ``find_contamination``, preserving all columns."""
    matches = find_contamination(docs, benchmark, min_coverage, min_match)
    return without(docs, materialize_lookup(matches.select("doc_id").distinct()))


def _drop_common_seeds(
    item_seeds: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Drop frequent seeds, such as those from a shared prompt, and count the words they cover in ``granted``.

    As join keys, they would pair every document containing them with all of their items. An item keeps its
    frequent seeds only if they alone could reach ``min_coverage``.
    """
    seed_flags = item_seeds.groupBy("key").agg(
        F.expr(f"count(*) > {COMMON_SEED_USES} AS is_common")
    )
    flagged_seeds = lookup_join(item_seeds, seed_flags, "key")
    common_word_counts = (
        flagged_seeds.filter("is_common")
        .selectExpr(
            "item",
            "item_words",
            f"explode(sequence(place, place + {min_match - 1})) AS word",
        )
        .groupBy("item", "item_words")
        .agg(F.count_distinct("word").alias("granted"))
        .filter(F.col("granted") / F.col("item_words") < min_coverage)
    )
    return flagged_seeds.join(
        common_word_counts, ["item", "item_words"], "left"
    ).filter("granted IS NULL OR NOT is_common")


def _find_candidate_pairs(
    excerpts: DataFrame, item_seeds: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return the pairs that could reach ``min_coverage``, using excerpt length and shared seeds as upper bounds."""
    return (
        excerpts.selectExpr(
            "doc_id", "length(excerpt) div 8 AS excerpt_words", "explode(seeds) AS key"
        )
        .join(item_seeds, "key")
        .filter(F.expr("excerpt_words / item_words") >= min_coverage)
        .groupBy("doc_id", "item", "item_words", "granted")
        .count()
        .filter(
            F.expr(f"(coalesce(granted, 0) + count * {min_match}) / item_words")
            >= min_coverage
        )
        .select("doc_id", "item")
    )


def _extract_words_and_seeds(
    column: pa.Array, min_match: int
) -> tuple[Ragged, np.ndarray, Ragged]:
    words = split_words(column, PUNCTUATION_FOLD_TABLE).hashes
    starts = window_starts(words, min_match)
    return (
        words,
        starts.values,
        starts.holding(RollingHash(words.values).of(starts.values, min_match)),
    )


def _extract_item_seeds(min_match: int, batch: pa.RecordBatch) -> Columns:
    words, _, seeds = _extract_words_and_seeds(batch["text"], min_match)
    return {
        "item_id": batch["item_id"],
        "item_words": words.lengths,
        "words": words.to_binary(),
        "seeds": seeds.to_keys(),
    }


def _extract_excerpts(
    min_match: int, is_seed: KeyFilter, batch: pa.RecordBatch
) -> Columns:
    words, starts, seeds = _extract_words_and_seeds(batch["text"], min_match)
    is_hit = is_seed.may_hold(seeds.values)
    hit_starts = starts[is_hit]
    seeds = seeds.keep(is_hit)
    is_covered = np.zeros(len(words.values), bool)
    is_covered[(hit_starts[:, None] + np.arange(min_match)).ravel()] = True
    indices = words.holding(np.arange(len(is_covered))).keep(
        is_covered | np.roll(is_covered, 1)
    )
    excerpts = indices.holding(
        np.where(is_covered[indices.values], words.values[indices.values], GAP)
    )
    positions = indices.holding(
        (indices.values - indices.spread(words.offsets[:-1])).astype("<i4")
    )
    matched_rows = np.flatnonzero(seeds.lengths)
    return {
        "doc_id": batch["doc_id"].take(matched_rows),
        "excerpt": excerpts.take(matched_rows).to_binary(),
        "positions": positions.take(matched_rows).to_binary(),
        "seeds": seeds.take(matched_rows).distinct().to_keys(),
    }


def _tile_pairs(min_match: int, batch: pa.RecordBatch) -> Columns:
    items = Ragged.of_binary(batch["words"], np.uint64)
    excerpts = Ragged.of_binary(batch["excerpt"], np.uint64)
    positions = Ragged.of_binary(batch["positions"], "<i4")
    tilings = [
        [
            tile._replace(doc_word=positions[i][tile.doc_word])
            for tile in sorted(greedy_tiles(items[i], excerpts[i], min_match))
        ]
        for i in range(batch.num_rows)
    ]
    tile_columns = {
        "tiled_words": [sum(tile.n_words for tile in tiles) for tiles in tilings],
        "tiles": tilings,
    }
    return {
        name: batch[name] for name in ("doc_id", "item_id", "item_words")
    } | tile_columns


class _TiledSequence:
    """A word sequence that tracks which positions are covered by tiles."""

    def __init__(self, words: np.ndarray):
        self._running = RollingHash(words)
        self._is_marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and hashes of all unmarked windows of the given length."""
        cumulative_marked = np.append(0, self._is_marked.cumsum())
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return starts.tolist(), self._running.of(starts, length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is still unmarked. An overlapping tile of equal length must cover an endpoint."""
        return not (self._is_marked[start] or self._is_marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self._is_marked[start : start + length] = True


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Return non-overlapping common spans of at least ``min_match`` words, selected longest first."""
    item = _TiledSequence(item_words)
    doc = _TiledSequence(doc_words)
    tiles = []

    def has_no_match(length: int) -> bool:
        return set(item.free_windows(length)[1]).isdisjoint(doc.free_windows(length)[1])

    max_length = n_unmarked = min(len(item_words), len(doc_words))
    while max_length >= min_match:
        length = max_length
        if has_no_match(max_length):
            # Any substring of a match also matches, so binary search finds the longest match length.
            length = (
                min_match
                - 1
                + bisect_left(range(min_match, max_length), True, key=has_no_match)
            )
        if length < min_match:
            break
        doc_starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(*doc.free_windows(length)):
            doc_starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(*item.free_windows(length)):
            while doc_starts_by_hash[window_hash] and item.is_free(start, length):
                if doc.is_free(
                    doc_start := doc_starts_by_hash[window_hash].popleft(), length
                ):
                    item.mark(start, length)
                    doc.mark(doc_start, length)
                    tiles.append(Tile(start, doc_start, length))
                    n_unmarked -= length
        max_length = min(length - 1, n_unmarked)
    return tiles
