"""Models stored as lookup tables: count keys across the corpus, then score each text by summing its keys' values.

A table grows with the corpus and stays distributed. Only its most frequent keys, up to a fixed limit, are broadcast.
They serve nearly every lookup and keep all hot keys out of the join that handles the rest.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.ragged import Ragged, run_offsets
from postpulse.llm.core.tasks import Columns, map_batches, map_slices, iter_slices
from postpulse.operators.frames import union_all
from postpulse.sources.workspace import materialize, scratch_folder

BROADCAST_KEYS = 1_000_000
HELD_KEYS = 500_000

# Values are rounded to multiples of 1 / VALUE_GRID so that floating-point sums don't depend on summation order.
VALUE_GRID = float(1 << 34)

KeyExtractor = Callable[[pa.Array], Ragged]


def count_keys(texts: DataFrame, keys_of: KeyExtractor, **kinds: int) -> DataFrame:
    """Count the occurrences of each ``key`` in the ``text`` column, in total (``uses``) and per named ``kind``."""
    partial_counts = map_batches(
        texts.select("kind", "text"),
        partial(_count_partition_keys, keys_of),
        "key bigint, kind int, n bigint",
    )
    kind_aggs = [
        F.expr(f"sum(if(kind = {kind}, n, 0)) AS {name}")
        for name, kind in kinds.items()
    ]
    return partial_counts.groupBy("key").agg(F.expr("sum(n) AS uses"), *kind_aggs)


def _count_partition_keys(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pre-aggregate key counts within a partition, flushing large buffers to bound memory use."""
    buffers = defaultdict(list)
    for batch in iter_slices(batches):
        for kind in pc.unique(batch["kind"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["kind"], kind))
            keys, counts = np.unique(keys_of(texts).values, return_counts=True)
            buffers[kind].append({"key": keys.astype(np.int64), "n": counts})
            if (
                sum(len(partial_counts["key"]) for partial_counts in buffers[kind])
                > HELD_KEYS
            ):
                buffers[kind] = [_merge_counts(kind, buffers[kind])]
                if len(buffers[kind][0]["key"]) > HELD_KEYS * 3 // 4:
                    yield from buffers.pop(kind)
    yield from starmap(_merge_counts, buffers.items())


def _merge_counts(kind: int, tallies: list[Columns]) -> Columns:
    """Merge sorted runs of partial counts. A stable sort does this in less time and memory than a hash table."""
    keys, counts = (
        np.concatenate([partial_counts[name] for partial_counts in tallies])
        for name in ("key", "n")
    )
    order = np.argsort(keys, kind="stable")
    runs = Ragged(counts[order], run_offsets(keys[order]))
    return {
        "key": keys[order[runs.offsets[:-1]]],
        "kind": np.full(len(runs), kind, np.int32),
        "n": runs.sums(),
    }


class KeyTable(NamedTuple):
    """A lookup table. ``rows`` has ``key``, a ``uses`` count and one or more double columns, and is read three times."""

    keys_of: KeyExtractor
    rows: DataFrame

    @property
    def value_names(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("key", "uses")]


class _BroadcastPart(NamedTuple):
    keys_of: KeyExtractor
    keys: Broadcast
    values: Broadcast


def _split_by_frequency(
    table: KeyTable, max_broadcast_keys: int
) -> tuple[_BroadcastPart, DataFrame]:
    """Split a table into broadcast and rare rows at the lowest log-scale frequency cutoff that meets the limit."""
    rows = table.rows.withColumns(
        {
            name: F.rint(F.col(name) * VALUE_GRID) / VALUE_GRID
            for name in table.value_names
        }
    ).withColumn("uses", F.expr("floor(4 * log2(uses))"))
    remaining_capacity = max_broadcast_keys
    cutoff = -1
    for frequency_bucket, n_keys in sorted(
        rows.groupBy("uses").count().collect(), reverse=True
    ):
        remaining_capacity -= n_keys
        if remaining_capacity < 0:
            cutoff = frequency_bucket
            break
    frequent = rows.where(F.col("uses") > cutoff).drop("uses").toArrow()
    # A missing key gets index -1, which selects the appended zero.
    values = {
        name: np.append(frequent[name].to_numpy(), 0.0) for name in table.value_names
    }
    sc = rows.sparkSession.sparkContext
    part = _BroadcastPart(
        table.keys_of,
        sc.broadcast(pd.Index(frequent["key"].to_numpy())),
        sc.broadcast(values),
    )
    return part, rows.where(F.col("uses") <= cutoff)


def _sum_broadcast_values(
    parts: list[_BroadcastPart], batch: pa.RecordBatch
) -> Columns:
    columns = {name: batch[name] for name in batch.column_names}
    for table_index, part in enumerate(parts):
        keys = part.keys_of(batch["text"])
        indices = part.keys.value.get_indexer(keys.values.view(np.int64))
        columns |= {
            name: keys.holding(values[indices]).sums()
            for name, values in part.values.value.items()
        }
        columns[f"rare_{table_index}"] = keys.keep(indices < 0).to_keys()
    return columns


def sum_over_keys(
    texts: DataFrame,
    tables: Sequence[KeyTable],
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Replace each row's ``text`` with the sums of the table values for its keys. The result is materialized."""
    parts, rare_tables = zip(
        *[_split_by_frequency(table, max_broadcast_keys) for table in tables]
    )
    passthrough = texts.drop("text")
    value_names = [name for table in tables for name in table.value_names]
    fields = [f"{name} {dtype}" for name, dtype in passthrough.dtypes] + [
        f"{name} double" for name in value_names
    ]
    fields += [
        f"rare_{table_index} array<bigint>" for table_index in range(len(tables))
    ]
    with scratch_folder(texts.sparkSession) as scratch:
        partial_sums = map_slices(
            texts, partial(_sum_broadcast_values, parts), ", ".join(fields)
        )
        partial_sums = materialize(
            partial_sums.withColumn("row", F.monotonically_increasing_id()),
            scratch / "common",
        )
        rare_values = union_all(
            partial_sums.selectExpr("row", f"explode(rare_{table_index}) AS key").join(
                rare_table, "key"
            )
            for table_index, rare_table in enumerate(rare_tables)
        )
        rare_sums = rare_values.groupBy("row").agg(
            *[F.sum(name).alias(f"rare_{name}") for name in value_names]
        )
        total_exprs = [
            f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_names
        ]
        return materialize(
            partial_sums.join(rare_sums, "row", "left").selectExpr(
                *passthrough.columns, *total_exprs
            )
        )
