"""Cluster similar sets into connected components from candidate buckets, without enumerating each bucket's pairs.

Buckets with the same minimum id are merged into a *pool*, so a set is shuffled only a few times however many buckets
it is in. Each pool is verified in blocks of bounded weight and emits only the links that merge separate components.

A multi-block pool takes two passes. The first assigns each member to two blocks, which is enough to connect a large
cluster of near-duplicates at linear cost. The second compares the *probe members* with all members, block by block.
Probe members are those left after excluding the largest component and any member with too many unshared shingles
to match, such as pages that only share a template. No link that would change a component is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.documents import materialize_lookup
from postpulse.llm.core.hashing import mix64
from postpulse.llm.core.ragged import Ragged, run_offsets
from postpulse.llm.core.screening import KeySets, count_unshared_keys
from postpulse.llm.core.tasks import Columns, map_groups
from postpulse.operators.frames import lookup_join
from postpulse.operators.graphs import connected_components
from postpulse.sources.folders import Folder
from postpulse.sources.workspace import materialize, scratch_folder

# A member's weight is its shingle count plus a fixed overhead, which bounds a block in both bytes and members.
BLOCK_WEIGHT = 1_000_000
MEMBER_WEIGHT = 400

# The side value for members that are compared with their whole tile rather than only the opposite side.
BOTH_SIDES = 0


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that rounding doesn't drop pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a threshold lies above 0 and at most at 1, unlike {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def find_similar_components(
    sets: DataFrame,
    bucket_entries: DataFrame,
    threshold: Fraction,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each linked ``id`` with its ``component``, the minimum id reachable through exact Jaccard matches.

    ``sets`` has one row per ``id``, with its ``size`` and its packed, distinct ``shingles``. ``bucket_entries`` assigns
    an ``id`` to a bucket ``key``. A bucket is used only if it has an ``indexed`` entry and a ``probes`` entry.
    """
    with scratch_folder(sets.sparkSession) as scratch:
        bucket_leaders = materialize(
            _assign_bucket_leaders(bucket_entries), scratch / "led"
        )
        members = materialize(_assign_pools(bucket_leaders, sets), scratch / "members")
        pool_sizes = members.groupBy("pool").agg(
            F.expr(f"ceil(sum(weight) / {block_weight}) AS blocks")
        )
        large_pools = materialize_lookup(
            pool_sizes.filter("blocks > 1"), scratch / "large"
        )
        links = _find_verified_links(
            _assign_initial_tiles(members.join(large_pools, "pool", "left")),
            sets,
            threshold,
        )
        components = connected_components(materialize(links, scratch / "links")).toDF(
            "id", "label"
        )
        n_blocks = large_pools.agg(F.sum("blocks")).first()[0]
        if not n_blocks:
            return components.toDF("id", "component")

        labelled = members.join(large_pools, "pool", "left_semi").join(
            components, "id", "left"
        )
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("label", "id")),
            scratch / "labelled",
        )
        missed_links = _find_missed_links(
            labelled, sets, n_blocks * block_weight, threshold, block_weight, scratch
        )
        missed_links = materialize(missed_links, scratch / "more")
        if missed_links.isEmpty():
            return components.toDF("id", "component")
        merged = connected_components(missed_links).toDF("label", "component")
    relabelled = lookup_join(components, merged, "label", "left").selectExpr(
        "id", "nvl(component, label) AS component"
    )
    return relabelled.union(merged).distinct()


def count_links(
    sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each ``id`` from ``find_similar_components`` with ``n_links``, the total ``copies`` of its similar sets.

    Links never cross components, so each component is compared block by block, with every pair in exactly one tile.
    """
    members = components.join(sets.select("id", "size"), "id").selectExpr(
        "component AS pool",
        "id",
        "id AS label",
        f"size + {MEMBER_WEIGHT}L AS weight",
        "true AS seeks",
    )
    tile_sets = _crossing_tiles(members, block_weight).join(
        sets.select("id", "copies", "shingles"), "id"
    )
    counts = map_groups(
        tile_sets,
        "tile",
        partial(_count_links_in_tiles, threshold),
        "id bigint, n_links bigint",
    )
    return counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _find_missed_links(
    members: DataFrame,
    sets: DataFrame,
    n_shingles: int,
    threshold: Fraction,
    block_weight: int,
    scratch: Folder,
) -> DataFrame:
    """Find links that the first pass may have missed. Each member's ``label`` identifies its current component."""
    labels = materialize_lookup(
        members.select("id", "label").distinct(), scratch / "labels"
    )
    sets = materialize(
        sets.select("id", "shingles").join(labels, "id"), scratch / "sets"
    )
    unshared_counts = count_unshared_keys(
        sets, _build_shingle_key_sets, n_shingles, "shingles"
    ).toDF("id", "own")
    marked_members = _mark_probe_members(
        materialize(members.join(unshared_counts, "id"), scratch / "own"), threshold
    )
    return _find_verified_links(
        _crossing_tiles(materialize(marked_members, scratch / "seekers"), block_weight),
        sets,
        threshold,
    )


def _assign_bucket_leaders(bucket_entries: DataFrame) -> DataFrame:
    """Pair each ``id`` with the ``leader`` (minimum id) of every bucket it shares with another id."""
    buckets = bucket_entries.groupBy("key").agg(
        F.expr("min(id) AS leader"),
        F.expr("min(id) < max(id) AND any(indexed) AND any(probes) AS is_shared"),
    )
    return (
        lookup_join(bucket_entries, buckets.filter("is_shared"), "key")
        .select("leader", "id")
        .distinct()
    )


def _assign_pools(bucket_leaders: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each bucket's members to the ``pool`` of their leader's own minimum leader, to avoid repeated work.

    Each member also stays in the pool of its maximum leader. That pool holds its smallest buckets, and therefore
    its closest matches, which a large pool might split across blocks.
    """
    leaders = bucket_leaders.groupBy("id").agg(
        F.min("leader").alias("pool"), F.max("leader").alias("home")
    )
    reassigned = lookup_join(
        bucket_leaders, leaders.selectExpr("id AS leader", "pool"), "leader"
    ).select("pool", "id")
    weights = sets.selectExpr("id", "size", f"size + {MEMBER_WEIGHT}L AS weight")
    return reassigned.union(leaders.select("home", "id")).join(weights, "id").distinct()


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member of a multi-block pool into up to two blocks. A pool with null ``blocks`` is a single tile."""
    blocks_sql = "array_distinct(array(pmod(xxhash64(id, 1), blocks), pmod(xxhash64(id, 2), blocks)))"
    return members.selectExpr(
        "pool", "id", f"explode({blocks_sql}) AS block"
    ).selectExpr(
        "xxhash64(pool, block) AS tile", "id", "id AS label", f"{BOTH_SIDES} AS side"
    )


def _build_shingle_key_sets(batch: pa.RecordBatch) -> KeySets:
    """Build key sets in which a shingle counts as unshared unless it occurs outside the member's component."""
    family = mix64(batch["label"].to_numpy().view(np.uint64)) >> 32
    return KeySets(
        batch["id"].to_numpy(),
        0,
        Ragged.of_binary(batch["shingles"], np.uint64),
        0,
        family,
    )


def _join_pool_aggregates(members: DataFrame, *aggregates: str) -> DataFrame:
    return lookup_join(
        members, members.groupBy("pool").agg(*map(F.expr, aggregates)), "pool"
    )


def _mark_probe_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Flag as few probe members (``seeks``) as needed for every missing link to have one as an endpoint.

    A member's unshared shingle count (``own``) gives an upper bound (``reach``) on the size of any set it can match,
    so the smaller set of a link has ``reach >= size``. A member outside the largest component (``strays``) that fails
    this test can only match smaller members. If those are in the largest component, only the side with the lower
    total weight needs to probe.
    """
    component_weights = members.groupBy("pool", "label").agg(
        F.expr("sum(weight) AS weight")
    )
    largest_components = component_weights.groupBy("pool").agg(
        F.expr("max(struct(weight, label)).label AS largest")
    )
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    members = lookup_join(members, largest_components, "pool").selectExpr(
        "*",
        "label != largest AS strays",
        f"(size - own) * {overlap_denom} div {overlap_num} - size AS reach",
    )
    members = _join_pool_aggregates(
        members,
        "min(size) FILTER (WHERE NOT strays) AS least_size",
        "max(if(strays AND reach < size, reach, 0)) AS most_reach",
    ).withColumn(
        "borders",
        F.expr("if(strays, reach BETWEEN least_size AND size - 1, size <= most_reach)"),
    )
    members = _join_pool_aggregates(
        members,
        "sum(if(borders, if(strays, weight, -weight), 0)) <= 0 AS strays_are_fewer",
    )
    return members.selectExpr(
        "pool",
        "id",
        "label",
        "weight",
        "strays AND reach >= size OR borders AND strays = strays_are_fewer AS seeks",
    )


def _crossing_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair each probe block with every block. Probe members fill the first blocks, and other members the rest."""
    with_block_counts = _join_pool_aggregates(
        members,
        f"ceil(sum(if(seeks, weight, 0)) / {block_weight}) AS seeking_blocks",
        f"ceil(sum(if(seeks, 0, weight)) / {block_weight}) AS other_blocks",
    )
    block_pairs = with_block_counts.filter("seeking_blocks > 0").selectExpr(
        "pool",
        "id",
        "label",
        "if(seeks, pmod(hash(id), seeking_blocks), seeking_blocks + pmod(hash(id), other_blocks)) AS block",
        "explode(sequence(0, seeking_blocks - 1 + if(seeks, other_blocks, 0))) AS partner",
    )
    return block_pairs.selectExpr(
        "xxhash64(pool, least(block, partner), greatest(block, partner)) AS tile",
        "id",
        "label",
        "int(sign(block - partner)) AS side",
    )


def _find_verified_links(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    tile_sets = tiles.join(sets.select("id", "shingles"), "id")
    return map_groups(
        tile_sets,
        "tile",
        partial(_verify_tiles, threshold),
        "source bigint, target bigint",
    )


class _Tile:
    """A group of sets to compare. Only shingles found in two or more sets are kept, encoded as small integers."""

    def __init__(self, sets: Ragged, sides: np.ndarray, threshold: Fraction):
        shared, self._repeats = _count_duplicate_values(sets.values)
        codes = np.searchsorted(shared, sets.values).astype(np.int32)
        self._common = sets.holding(codes).keep(
            np.pad(shared, (0, 1))[codes] == sets.values
        )
        self._sizes = sets.lengths
        self._sides = sides
        self._threshold = threshold
        self._is_waiting = np.ones(len(sets), bool)
        self._is_marked = np.zeros(len(shared) + 1, bool)

    def turns(self) -> Iterator[int]:
        """Visit sets with the highest mean shingle frequency first, as they match most and save most comparisons."""
        mean_frequency = (
            self._common.holding(self._repeats[self._common.values]).sums()
            / self._sizes
        )
        for member in np.argsort(-mean_frequency)[:-1]:
            self._is_waiting[member] = False
            yield member

    def similar_to(self, member: int, among: np.ndarray | bool = True) -> np.ndarray:
        """Return the indices of similar sets on the opposite side, skipping visited sets to avoid duplicate pairs."""
        shared = self._common
        numerator = self._threshold.numerator
        min_overlap = -(
            -numerator
            * (self._sizes + self._sizes[member])
            // (numerator + self._threshold.denominator)
        )
        candidates = np.flatnonzero(
            self._is_waiting
            & among
            & ((self._sides != self._sides[member]) | (self._sides == BOTH_SIDES))
            & (np.minimum(shared.lengths, shared.lengths[member]) >= min_overlap)
        )
        if not len(candidates):
            return candidates
        candidate_sets = shared.take(candidates)
        self._is_marked[shared[member]] = True
        overlaps = candidate_sets.holding(
            self._is_marked.take(candidate_sets.values)
        ).sums()
        self._is_marked[shared[member]] = False
        return candidates[overlaps >= min_overlap[candidates]]


def _count_duplicate_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicated values in ascending order, and their counts excluding the first occurrence."""
    values = np.sort(values)
    values = values[1:][values[1:] == values[:-1]]
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def _iter_tiles(
    threshold: Fraction, batch: pa.RecordBatch
) -> Iterator[tuple[slice, _Tile]]:
    sets = Ragged.of_binary(batch["shingles"], np.uint64)
    sides = batch["side"].to_numpy()
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
        yield slice(start, end), _Tile(
            sets.slice(start, end), sides[start:end], threshold
        )


def _verify_tiles(threshold: Fraction, batch: pa.RecordBatch) -> Columns:
    old_labels = batch["label"].to_numpy()
    new_labels = old_labels.copy()
    for rows, tile in _iter_tiles(threshold, batch):
        _merge_similar(tile, new_labels[rows])
    return {
        "source": old_labels[new_labels != old_labels],
        "target": new_labels[new_labels != old_labels],
    }


def _merge_similar(tile: _Tile, labels: np.ndarray) -> None:
    """Relabel similar sets in place with their minimum label. Sets that already share a label are not compared."""
    for member in tile.turns():
        matches = tile.similar_to(member, labels != labels[member])
        if len(matches):
            labels_to_merge = labels[np.append(matches, member)]
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )


def _count_links_in_tiles(threshold: Fraction, batch: pa.RecordBatch) -> Columns:
    all_copies = batch["copies"].to_numpy()
    all_counts = np.zeros(batch.num_rows, np.int64)
    for rows, tile in _iter_tiles(threshold, batch):
        copies = all_copies[rows]
        counts = all_counts[rows]
        for member in tile.turns():
            matches = tile.similar_to(member)
            counts[member] += copies[matches].sum()
            counts[matches] += copies[member]
    return {"id": batch["id"], "n_links": all_counts}
