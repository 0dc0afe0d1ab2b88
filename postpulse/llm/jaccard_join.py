"""Exact self-join of documents on the Jaccard similarity of their word shingles, using the pigeonhole principle.

This follows Deng, Li, Wen and Feng (VLDB 2015). Similar sets differ in at most H shingles, where H depends on
their sizes. Each size *band* partitions the shingle universe into its own number of *segments*. A segment on which
two sets differ accounts for at least one of the H differences, or two if no single deletion makes them match.

Each set is therefore indexed in its band by its *part* (subset) in each segment, and by every one-shingle deletion
of that part. To find smaller similar sets, it allocates H + 1 *units* across segments: one unit probes for an equal
part, and two probe for a part within one deletion. Any similar set must match at least one probe. Units go to the
segments with the shortest posting lists, which avoids boilerplate. All candidates are verified exactly.

Most documents have H + 1 segments shared with no other document, so they have no candidates. A cheap first pass
prunes them, and signature rows are generated only for the remaining documents.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.documents import (
    prepare_doc_texts,
    deduplicate_by_id,
    only,
    without,
    materialize_lookup,
)
from postpulse.llm.core.hashing import GOLDEN_RATIO_64, mix64, shingle_sets
from postpulse.llm.core.key_filter import KeyFilter
from postpulse.llm.core.linking import (
    BLOCK_WEIGHT,
    count_links,
    threshold_to_fraction,
    find_similar_components,
)
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.screening import KeySets, count_unshared_keys
from postpulse.llm.core.tasks import Columns, map_slices
from postpulse.operators.frames import lookup_join
from postpulse.sources.folders import Folder
from postpulse.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Multiplier on the number of segments a band's largest sets need, so allocation can choose the cheaper ones.
SEGMENT_SURPLUS = Fraction(3, 2)

# Posting lists up to this length have negligible cost, so their lengths aren't looked up.
MAX_SHORT_LIST_LENGTH = 3


def jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document is represented by its set of ``width``-word shingles, with ASCII letters lowercased. A shorter text
    yields one shingle, and texts are never truncated. Two documents are linked if their similarity is at least
    ``threshold``. The comparison uses integer arithmetic, so pairs exactly at the threshold are linked.

    A text that is null or has no words has an empty set and no links. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the greatest text. Other columns are ignored. Empty input gives an empty result.
    """
    min_similarity = threshold_to_fraction(threshold)
    with scratch_folder(docs.sparkSession) as scratch:
        return materialize(
            _run_jaccard_join(docs, min_similarity, width, block_weight, scratch)
            .documents()
            .drop("id")
        )


def jaccard_links(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the output of ``jaccard_components`` plus ``n_links``, the number of documents linked to each one.

    Identical sets are counted without comparison. The distinct sets in a component are compared pairwise in blocks,
    so a large cluster of near-duplicates takes quadratic time. Pairs are never materialized as rows.
    """
    min_similarity = threshold_to_fraction(threshold)
    with scratch_folder(docs.sparkSession) as scratch:
        result = _run_jaccard_join(docs, min_similarity, width, block_weight, scratch)
        copy_counts = result.classes.groupBy("id").agg(F.count("*").alias("copies"))
        cross_set_links = count_links(
            result.sets.join(copy_counts, "id"),
            result.groups,
            min_similarity,
            block_weight,
        )
        link_counts = copy_counts.join(cross_set_links, "id", "left").selectExpr(
            "id", "copies - 1 + coalesce(n_links, 0) AS n_links"
        )
        return materialize(
            lookup_join(result.documents(), link_counts, "id").drop("id")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per component, preserving all columns and any rows with a null id."""
    duplicate_ids = (
        jaccard_components(docs, threshold, width)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return without(deduplicate_by_id(docs), materialize_lookup(duplicate_ids))


class _JaccardJoinResult(NamedTuple):
    classes: DataFrame  # Each ``doc_id`` with its ``n_shingles`` and the ``id`` of its shingle set.
    sets: DataFrame  # The distinct shingle sets that may have a match.
    groups: DataFrame  # The connected ``component`` of each set that has a match.

    def documents(self) -> DataFrame:
        return lookup_join(self.classes, self.groups, "id", "left").selectExpr(
            "id", "doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )


def _run_jaccard_join(
    docs: DataFrame, threshold: Fraction, width: int, block_weight: int, scratch: Folder
) -> _JaccardJoinResult:
    texts = prepare_doc_texts(docs)
    summary_schema = "doc_id bigint, n_shingles bigint, fingerprint binary"
    summaries, metrics = materialize_with_metrics(
        map_slices(texts, partial(_fingerprint_docs, width), summary_schema),
        scratch / "summaries",
        total=F.sum("n_shingles"),
    )
    # Deduplicate identical sets before the join, using the smallest doc_id as the canonical id.
    canonical_ids = summaries.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original")
    )
    doc_set_ids = materialize(
        lookup_join(summaries, canonical_ids, "fingerprint").selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, original) AS id"
        ),
        scratch / "classes",
    )
    distinct_texts = without(
        texts,
        materialize_lookup(
            doc_set_ids.where("doc_id != id").select("doc_id"), scratch / "copies"
        ),
    )
    candidates = count_unshared_keys(
        distinct_texts,
        partial(_build_segment_key_sets, width, threshold),
        metrics["total"] or 0,
    ).where("excess <= 0")
    sets = map_slices(
        only(texts, materialize_lookup(candidates, scratch / "hopeful")),
        partial(_serialize_shingle_sets, width),
        "id bigint, size bigint, shingles binary",
    )
    sets = materialize(sets, scratch / "sets")
    return _JaccardJoinResult(
        doc_set_ids,
        sets,
        find_similar_components(
            sets,
            _build_bucket_entries(sets, threshold, scratch),
            threshold,
            block_weight,
        ),
    )


def _fingerprint_docs(width: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    hash_pairs = np.stack(
        (sets.sums(), sets.holding(mix64(sets.values)).sums()), axis=1
    )
    fingerprints = Ragged.of_lengths(
        hash_pairs.ravel(), np.full(len(sets), 2)
    ).to_binary()
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.lengths,
        "fingerprint": fingerprints,
    }


def _serialize_shingle_sets(width: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {"id": batch["doc_id"], "size": sets.lengths, "shingles": sets.to_binary()}


def _multiply_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return values * factor.numerator // factor.denominator


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


@dataclass(frozen=True)
class Segmented:
    """Sets split into segments. A set has one *view* per band that may contain a similar set of at most its size."""

    views: Ragged  # The band of each view, per set. The set's own band is last.
    sums: Ragged  # One hash per segment, per view. Hashes are additive, so subtracting a shingle deletes it.
    members: Ragged  # The shingles in each segment.
    distances: (
        np.ndarray
    )  # Per view, the maximum number of shingles by which a smaller similar set can differ.

    @classmethod
    def of(cls, sets: Ragged, threshold: Fraction) -> "Segmented":
        """Split sets into segments by hash range. Each set's shingles must be sorted in ascending order."""
        min_bands = _get_size_band(-_multiply_floor(-sets.lengths, threshold))
        views = Ragged.of_ranges(
            min_bands,
            np.where(sets.lengths > 0, _get_size_band(sets.lengths) - min_bands + 1, 0),
        )
        shingles = sets.take(views.owners())
        max_sizes = (1 << views.values) - 1
        n_segments = (
            _multiply_floor(max_sizes, SEGMENT_SURPLUS * (1 - threshold) / threshold)
            + 1
        )
        segment_ids = Ragged.of_ranges(views.values << 40, n_segments)
        segment_indices = (
            (shingles.values >> 32) * shingles.spread(n_segments.astype(np.uint64))
            >> 32
        ).view(np.int64)
        segment_sizes = np.bincount(
            segment_indices + shingles.spread(segment_ids.offsets[:-1]),
            minlength=len(segment_ids.values),
        )
        members = Ragged.of_lengths(shingles.values, segment_sizes)
        prefix_sums = np.zeros(len(members.values) + 1, np.uint64)
        np.cumsum(members.values, out=prefix_sums[1:])
        sums = segment_ids.holding(
            mix64(segment_ids.values.view(np.uint64))
            + np.diff(prefix_sums[members.offsets])
        )
        combined_sizes = shingles.lengths + np.minimum(shingles.lengths, max_sizes)
        return cls(
            views,
            sums,
            members,
            _multiply_floor(combined_sizes, (1 - threshold) / (1 + threshold)),
        )

    def is_own_view(self) -> np.ndarray:
        return self.views.positions() == self.views.spread(self.views.lengths - 1)

    def parts(self) -> Ragged:
        """Return each set's part keys, one per segment of each view."""
        return Ragged(mix64(self.sums.values), self.sums.offsets[self.views.offsets])

    def deletions(self) -> Ragged:
        """Return each set's keys for all one-shingle deletions of its parts."""
        keys = mix64(self.members.spread(self.sums.values) - self.members.values)
        return Ragged(keys, self.members.offsets[self.sums.offsets[self.views.offsets]])

    def index_keys(self) -> Ragged:
        in_own_band = self.sums.spread(self.is_own_view())
        return (
            self.parts()
            .keep(in_own_band)
            .followed_by(
                _to_deletion_keys(
                    self.deletions().keep(self.members.spread(in_own_band))
                )
            )
        )

    def probe_keys(self, units: np.ndarray) -> Ragged:
        """Return the keys each set probes, given the units allocated to each of its segments."""
        parts, has_two_units = self.parts(), units == 2
        superset_keys = _to_deletion_keys(parts.keep(has_two_units))
        subset_keys = self.deletions().keep(self.members.spread(has_two_units))
        return parts.keep(units > 0).followed_by(superset_keys).followed_by(subset_keys)

    def allocate(
        self, list_lengths: pd.Series, costed_units: np.ndarray | int = 2
    ) -> np.ndarray:
        """Allocate each view's units to segments, cheapest first. Cost is the number of index entries matched.

        ``list_lengths`` covers the first ``costed_units`` units of each segment. Other units are a last resort.
        """

        def get_list_lengths(keys: Ragged) -> np.ndarray:
            return list_lengths.reindex(
                keys.values.view(np.int64), fill_value=0
            ).to_numpy()

        parts = self.parts()
        first_cost = np.where(costed_units > 0, get_list_lengths(parts), np.inf)
        second_cost = (
            get_list_lengths(_to_deletion_keys(parts))
            + self.members.holding(get_list_lengths(self.deletions())).sums()
        )
        # The second unit never costs less than the first and the sort is stable, so it is never selected alone.
        second_cost = np.where(
            costed_units > 1, np.maximum(first_cost, second_cost) + 1, np.inf
        )
        costs = Ragged(
            np.stack((first_cost, second_cost), axis=1).ravel(), 2 * self.sums.offsets
        )
        cheapest = np.lexsort((costs.values, costs.owners()))[
            costs.positions() <= costs.spread(self.distances)
        ]
        return np.bincount(cheapest // 2, minlength=len(first_cost))


def _to_deletion_keys(keys: Ragged) -> Ragged:
    """Map keys into the deletion index's key space, which is separate from that of whole parts."""
    return keys.holding(keys.values ^ GOLDEN_RATIO_64)


def _build_segment_key_sets(
    width: int, threshold: Fraction, batch: pa.RecordBatch
) -> KeySets:
    """Build segment keys for pruning. A view with more unshared segments than allowed differences has no match."""
    sets = shingle_sets(batch["text"], width)
    segmented = Segmented.of(sets, threshold)
    keys = segmented.sums.keep(segmented.members.lengths > 0)
    distances_to_larger = segmented.views.spread(
        _multiply_floor(sets.lengths, (1 - threshold) / threshold)
    )
    doc_ids = segmented.views.spread(batch["doc_id"].to_numpy())
    hashed_keys = keys.holding(mix64(keys.values))
    return KeySets(
        doc_ids,
        segmented.views.values,
        hashed_keys,
        np.where(segmented.is_own_view(), distances_to_larger, segmented.distances),
    )


def _map_segmented(
    sets: DataFrame,
    threshold: Fraction,
    func: Callable[[Segmented, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    def process_slice(batch: pa.RecordBatch) -> Columns:
        return func(
            Segmented.of(Ragged.of_binary(batch["shingles"], np.uint64), threshold),
            batch,
        )

    return map_slices(sets, process_slice, schema, "shingles")


def _build_bucket_entries(
    sets: DataFrame, threshold: Fraction, scratch: Folder
) -> DataFrame:
    """Return entries for each set's probe keys and for those of its index keys that may be probed."""
    sets_with_probes, metrics = materialize_with_metrics(
        _with_probes(sets, threshold, scratch),
        scratch / "probes",
        n=F.sum(F.size("probes")),
    )
    probe_filter = KeyFilter(
        sets_with_probes.select(F.explode("probes").alias("key")), metrics["n"] or 0
    )
    schema = "key bigint, id bigint, indexed boolean, probes boolean"
    return materialize(
        _map_segmented(
            sets_with_probes,
            threshold,
            partial(_emit_bucket_entries, probe_filter),
            schema,
        ),
        scratch / "entries",
    )


def _with_probes(sets: DataFrame, threshold: Fraction, scratch: Folder) -> DataFrame:
    """Compute posting list lengths, join each set to the long lists it could probe, and allocate its probes."""
    list_lengths = (
        _map_segmented(sets, threshold, _index, "key bigint").groupBy("key").count()
    )
    list_lengths, metrics = materialize_with_metrics(
        list_lengths.where(f"count > {MAX_SHORT_LIST_LENGTH}"),
        scratch / "lists",
        n=F.count("*"),
    )
    long_list_filter = KeyFilter(list_lengths, metrics["n"])
    costs = (
        _map_segmented(
            sets,
            threshold,
            partial(_extract_costly_keys, long_list_filter),
            "id bigint, key bigint",
        )
        .join(list_lengths, "key")
        .groupBy("id")
        .agg(F.collect_list(F.struct("key", "count")).alias("lists"))
        .selectExpr("id", "lists.key AS list_keys", "lists.count AS list_lengths")
    )
    schema = "id bigint, shingles binary, probes array<bigint>"
    return _map_segmented(
        sets.join(costs, "id", "left"),
        threshold,
        partial(_allocate_probes, long_list_filter),
        schema,
    )


def _index(cut: Segmented, _: pa.RecordBatch) -> Columns:
    return {"key": cut.index_keys().values.view(np.int64)}


def _get_candidate_units(is_long: KeyFilter, cut: Segmented) -> np.ndarray:
    """Return the number of units to consider for each segment.

    Empty parts get none because they are too common. A second unit never helps if the first has a long posting list.
    """
    return np.where(
        cut.members.lengths > 0, 2 - is_long.may_hold(cut.parts().values), 0
    )


def _extract_costly_keys(
    is_long: KeyFilter, cut: Segmented, batch: pa.RecordBatch
) -> Columns:
    keys = cut.probe_keys(_get_candidate_units(is_long, cut))
    keys = keys.keep(is_long.may_hold(keys.values))
    return {
        "id": keys.spread(batch["id"].to_numpy()),
        "key": keys.values.view(np.int64),
    }


def _allocate_probes(
    is_long: KeyFilter, cut: Segmented, batch: pa.RecordBatch
) -> Columns:
    lengths = pd.Series(
        batch["list_lengths"].flatten().to_numpy(),
        batch["list_keys"].flatten().to_numpy(),
    )
    units = cut.allocate(
        lengths[~lengths.index.duplicated()], _get_candidate_units(is_long, cut)
    )
    return {
        "id": batch["id"],
        "shingles": batch["shingles"],
        "probes": cut.probe_keys(units).to_keys(),
    }


def _emit_bucket_entries(
    is_probed: KeyFilter, cut: Segmented, batch: pa.RecordBatch
) -> Columns:
    index_keys = cut.index_keys()
    probe_keys = Ragged.of_lists(batch["probes"])
    index_keys = index_keys.holding(index_keys.values.view(np.int64)).keep(
        is_probed.may_hold(index_keys.values)
    )
    # Add index keys twice and probe keys once, so the count encodes the role: 1 = probe, 2 = index, 3 = both.
    keys, counts = probe_keys.followed_by(index_keys).followed_by(index_keys).counted()
    ids = keys.spread(batch["id"].to_numpy())
    return {"key": keys.values, "id": ids, "indexed": counts > 1, "probes": counts != 2}
