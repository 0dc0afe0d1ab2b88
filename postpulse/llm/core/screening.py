"""Count the keys unique to each document when there are far too many keys to shuffle as individual rows.

Keys are truncated to four bytes and shuffled to shards in packed binary payloads. Truncation can make a unique key
look shared but never the reverse, so counts are never overestimated. A key that is frequent within a task is treated
as shared locally and sent only once, which avoids skew across shards.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.ragged import Ragged, run_offsets
from postpulse.llm.core.tasks import (
    Columns,
    map_batches,
    released_afterwards,
    iter_slices,
)

KEYS_PER_SHARD = 2_000_000
MIN_SHARDS = 64
MAX_CACHED_KEYS = 200_000

# A key is hot if it occurs more than this many times in one slice.
HOT_KEY_THRESHOLD = 8

# Header for one key set's run of keys in a payload. Its excess assumes that none of the keys the set sends is shared.
RUN_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("part", "<i1"),
        ("family", "<u4"),
        ("excess", "<i4"),
        ("n_keys", "<i4"),
    ]
)


class KeySets(NamedTuple):
    """Rows of well-mixed hash ``keys``, each with its ``allowed`` number of unshared keys.

    A document can have several key sets, identified by ``part``. Overlap between key sets with the same ``family``,
    a nonzero 32-bit group id, doesn't count as sharing.
    """

    doc_id: np.ndarray
    part: np.ndarray | int
    keys: Ragged
    allowed: np.ndarray | int
    family: np.ndarray | int = 0


def count_unshared_keys(
    df: DataFrame,
    claims_of: Callable[[pa.RecordBatch], KeySets],
    n_keys: int,
    by: str = "text",
) -> DataFrame:
    """Return each key set's ``doc_id`` and ``excess``, its unshared key count minus the allowed count.

    ``n_keys`` is the estimated total number of keys, and ``by`` names the column used to measure row size.
    """
    shards = max(n_keys // KEYS_PER_SHARD, MIN_SHARDS)
    payloads = map_batches(
        df,
        partial(_emit_sharded_keys, claims_of, shards, by),
        "shard bigint, runs binary, keys binary",
    )
    shared_counts = payloads.groupBy("shard").applyInArrow(
        _count_shared, "doc_id bigint, part byte, excess int, n bigint"
    )
    return (
        shared_counts.groupBy("doc_id", "part")
        .agg(F.expr("min(excess) - sum(n) AS excess"))
        .drop("part")
    )


def _find_hot_keys(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return pc.unique(
        sorted_keys[HOT_KEY_THRESHOLD:][
            sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
        ]
    ).to_numpy()


def _find_shared_keys(keys: np.ndarray, families: np.ndarray) -> pa.Array:
    """Return the truncated keys that occur more than once, ignoring duplicates within the same nonzero family."""
    pairs = np.stack((families, keys), axis=1)
    pairs.ravel().view("<u8").sort()
    families, keys = pairs.T
    return pc.unique(
        keys[1:][
            (keys[1:] == keys[:-1])
            & ((families[1:] != families[:-1]) | (families[1:] == 0))
        ]
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _emit_sharded_keys(
    claims_of: Callable[[pa.RecordBatch], KeySets],
    shards: int,
    by: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    cached_hot_keys = np.empty(0, np.uint64)
    for key_sets in map(claims_of, iter_slices(batches, by)):
        new_hot_keys = _find_hot_keys(key_sets.keys.values)
        new_hot_keys = new_hot_keys[~_is_in(new_hot_keys, cached_hot_keys)]
        cached_hot_keys = np.concatenate(
            (cached_hot_keys[:MAX_CACHED_KEYS], new_hot_keys)
        )
        cold_keys = key_sets.keys.keep(~_is_in(key_sets.keys.values, cached_hot_keys))

        # The extra final run belongs to no key set. It holds the hot keys so that other tasks' key sets can match them.
        runs = np.zeros(len(cold_keys) + 1, RUN_DTYPE)
        runs["doc_id"][:-1], runs["part"][:-1], runs["family"][:-1] = (
            key_sets.doc_id,
            key_sets.part,
            key_sets.family,
        )
        runs["excess"][:-1] = cold_keys.lengths - key_sets.allowed
        keys = Ragged.of_lengths(
            np.concatenate((cold_keys.values, new_hot_keys)),
            np.append(cold_keys.lengths, len(new_hot_keys)),
        )
        yield _pack_by_shard(runs, keys, shards)

        # Shards only report shared keys, so also send an empty run per key set to ensure it appears in the output.
        yield {
            "shard": [int(key_sets.doc_id.sum()) % shards],
            "runs": [runs[:-1].tobytes()],
            "keys": [b""],
        }


def _pack_by_shard(runs: np.ndarray, keys: Ragged, shards: int) -> Columns:
    shard_ids = ((keys.values >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    row_indices = keys.owners()[order]
    shard_bounds = run_offsets(shard_ids)
    run_bounds = run_offsets(shard_ids, row_indices)
    sharded_runs = runs.take(row_indices[run_bounds[:-1]])
    sharded_runs["n_keys"] = np.diff(run_bounds)
    return {
        "shard": shard_ids[shard_bounds[:-1]].astype(np.int64),
        "runs": Ragged(
            sharded_runs, np.searchsorted(run_bounds, shard_bounds)
        ).to_binary(),
        "keys": Ragged(keys.values.astype("<u4")[order], shard_bounds).to_binary(),
    }


def _count_shared(parcels: pa.Table) -> pa.Table:
    runs = Ragged.of_binary(parcels["runs"], RUN_DTYPE).values
    keys = Ragged.of_binary(parcels["keys"], "<u4").values
    with released_afterwards():
        is_shared = _is_in(
            keys, _find_shared_keys(keys, np.repeat(runs["family"], runs["n_keys"]))
        )
    shared_counts = Ragged.of_lengths(is_shared, runs["n_keys"]).sums()
    should_emit = ((shared_counts > 0) & (runs["excess"] > 0)) | (runs["n_keys"] == 0)
    return pa.table(
        {name: runs[name][should_emit] for name in ("doc_id", "part", "excess")}
        | {"n": shared_counts[should_emit]}
    )
