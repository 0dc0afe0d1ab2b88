"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity.

A single packing plan is computed from the corpus-wide histogram of piece lengths (see ``packing_plan``). Pieces of
the same length are then numbered, and each piece's number determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.core.encoding import Vocabulary
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import Columns, map_slices, text_bytes
from postpulse.llm.packing_plan import PackingPattern, plan_sequences
from postpulse.operators.frames import literal_dataframe
from postpulse.sources.workspace import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2

# Pieces of equal length are numbered in salt buckets (lanes) of about this size, to avoid skew on common lengths.
PIECES_PER_LANE = 250

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOTS_SCHEMA = "length bigint, first_number bigint, n_pieces bigint, first_sequence bigint, first_offset bigint, each bigint"


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` ids.

    Only a document's first piece can be shorter than ``capacity``. Each piece has a ``doc_id``, a ``piece`` index,
    a token ``start`` and ``length``, and its ``ids`` as little-endian unsigned integers of ``id_bytes`` bytes each.

    A null text is treated as empty and yields one piece containing only ``end_id``. All rows are processed, including
    duplicates and rows with a null id, and texts are never truncated. Other columns are ignored. Empty input gives an
    empty result.
    """
    if id_bytes not in (2, 4) or max(vocabulary.size - 1, end_id) >= 1 << 8 * id_bytes:
        raise ValueError(f"the ids cannot be stored in {id_bytes} bytes each")
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, not {capacity}")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    return map_slices(
        texts,
        partial(_cut, vocabulary, capacity, end_id, f"<u{id_bytes}"),
        PIECES_SCHEMA,
    )


def _cut(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_type: str,
    batch: pa.RecordBatch,
) -> Columns:
    ids = vocabulary.encoder().encode(batch["text"])
    terminated_ids = np.insert(
        ids.values.astype(id_type, copy=False), ids.offsets[1:], end_id
    )
    pieces = Ragged.of_ranges(0, ids.lengths // capacity + 1)
    ends = pieces.spread(ids.lengths % capacity + 1) + pieces.values * capacity
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": batch["doc_id"].take(pieces.owners()),
        "piece": pieces.values,
        "start": starts,
        "length": ends - starts,
        "ids": Ragged.of_lengths(terminated_ids, ends - starts).to_binary(),
    }


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, lane_pieces: int = PIECES_PER_LANE
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based with no gaps.

    Requires the columns ``doc_id``, ``piece`` and ``length``. All input columns are preserved, except that an
    existing ``sequence_id`` or ``offset`` is replaced. Ties in length are broken by a hash of ``doc_id`` and
    ``piece``, so the result doesn't depend on input order or partitioning. Empty input gives an empty result.
    """
    input_df = pieces.drop("sequence_id", "offset")
    pieces = materialize(input_df).select(
        "length",
        F.xxhash64("doc_id", "piece").alias("turn"),
        F.struct("*").alias("row"),
    )
    counts = dict(
        pieces.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    spark = pieces.sparkSession
    # Both tables are safe to broadcast because their size is bounded by the capacity.
    bucket_counts = literal_dataframe(
        spark,
        "length bigint, lanes bigint",
        [(n, counts[n] // lane_pieces + 1) for n in counts],
    )
    slots = literal_dataframe(
        spark, SLOTS_SCHEMA, _iter_slots(plan_sequences(counts, capacity))
    )
    salted_pieces = pieces.join(F.broadcast(bucket_counts), "length").withColumn(
        "lane", F.expr("pmod(turn, lanes)")
    )
    return (
        _number_pieces(salted_pieces)
        .join(F.broadcast(slots), "length")
        .withColumn("place", F.expr("number - first_number"))
        .filter("place >= 0 AND place < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place div each AS sequence_id",
            "first_offset + place % each * length AS offset",
        )
    )


def _number_pieces(salted_pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, adding each salt bucket's offset to the row number within it."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted_pieces.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("turn")
    )
    return salted_pieces.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", F.col("earlier") + row_number - 1
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``SLOTS_SCHEMA`` row per pattern and length, mapping a range of pieces to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, assigned_counts[
                length
            ], per_sequence * n_sequences, first_sequence, offset, per_sequence
            assigned_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, id_bytes: int = 4
) -> DataFrame:
    """Return the pieces from ``split_documents``, including token ids, assigned to sequences by ``place_pieces``."""
    return place_pieces(
        split_documents(docs, vocabulary, capacity, id_bytes=id_bytes), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, next) -> concat(joined, next.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
