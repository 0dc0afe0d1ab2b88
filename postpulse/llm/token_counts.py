"""Maintain exact token counts incrementally as documents are edited, without re-tokenizing the full text.

Each document has a segment tree. A leaf covers a few pre-tokens and stores their character and token counts, and
each internal node stores the sums of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those, and propagates the changes up the tree. The root holds the document's total count.
"""

from array import array
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.encoding import CachingEncoder, Vocabulary
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import Columns, map_slices, text_bytes
from postpulse.operators.frames import union_all
from postpulse.operators.ordering import assign_range_blocks, with_preceding_aggregates
from postpulse.sources.workspace import materialize, materialize_with_metrics

# A new leaf covers LEAF_CHUNKS chunks and is split when edits grow it past MAX_LEAF_CHUNKS.
LEAF_CHUNKS, MAX_LEAF_CHUNKS = 8, 32

# A leaf's start boundary depends on its first two characters, so an edit there also re-encodes the previous leaf.
BOUNDARY_CHARS = 2

EDITS_PER_PASS = 100_000

EDIT_FIELDS = ("edit_id", "start", "length", "replacement")
INDEX_SCHEMA = "doc_id bigint, text string, n_tokens bigint, tree binary"
EDITED_INDEX_SCHEMA = (
    f"{INDEX_SCHEMA}, tokens_before bigint, n_edits bigint, reencoded_chars bigint"
)


def index_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a token index of ``doc_id``, ``text``, ``n_tokens`` and ``tree``. Persist it to apply edits later.

    Null text is treated as empty and has no tokens; very long text gets a deeper tree. Every row is indexed, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns an empty result.
    """
    return map_slices(
        docs.select(F.col("doc_id").cast("bigint"), text_bytes()),
        partial(_index, vocabulary),
        INDEX_SCHEMA,
    )


def apply_edit_log(
    index: DataFrame,
    edit_log: DataFrame,
    vocabulary: Vocabulary,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Run ``apply_edits`` with a log of ``doc_id``, ``edit_id``, ``start``, ``length`` and ``replacement``.

    Each document's edits are ordered by ``edit_id``, nulls first, with ties broken by the other fields. The log is
    deduplicated, and rows with an unknown or null ``doc_id`` are ignored. Heavily edited documents are processed in
    multiple passes, so a task never holds more than ``edits_per_pass`` edits for one document.
    """
    distinct_edits = (
        edit_log.select("doc_id", *EDIT_FIELDS).dropna(subset="doc_id").distinct()
    )
    blocks = materialize(assign_range_blocks(distinct_edits, distinct_edits.columns))
    numbered = with_preceding_aggregates(
        blocks, EDIT_FIELDS, by=["doc_id"], sums={"earlier": F.lit(1)}
    )
    edit_batches, metrics = materialize_with_metrics(
        numbered.groupBy("doc_id", F.expr(f"earlier div {edits_per_pass} AS turn")).agg(
            F.sort_array(F.collect_list(F.struct(*EDIT_FIELDS))).alias("edits")
        ),
        last_turn=F.max("turn"),
    )

    def get_pass_edits(pass_index: int) -> DataFrame:
        return edit_batches.filter(F.col("turn") == pass_index)

    edited = apply_edits(
        index.drop("edits").join(get_pass_edits(0), "doc_id", "left"), vocabulary
    )
    finished = []
    for pass_index in range(1, (metrics["last_turn"] or 0) + 1):
        edited = materialize(edited)
        finished.append(edited.join(get_pass_edits(pass_index), "doc_id", "left_anti"))
        edited = map_slices(
            edited.join(get_pass_edits(pass_index), "doc_id"),
            partial(_apply_batch_edits, vocabulary),
            EDITED_INDEX_SCHEMA,
        )
    return union_all([*finished, edited])


def apply_edits(index: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the ``edits`` array to each indexed document and return the updated index.

    Each edit replaces ``length`` characters at ``start`` with ``replacement``. Offsets are zero-based and refer to the
    text after all preceding edits. Ranges are clamped to the text. A null length is treated as 0 and a null replacement
    as empty; null edits and edits with a null start are skipped. The result has the index columns plus
    ``tokens_before``, ``n_edits`` and ``reencoded_chars``. Other columns are ignored.
    """
    initial_state = index.selectExpr(
        "doc_id",
        "text",
        "tree",
        "edits",
        "n_tokens AS tokens_before",
        "0L AS n_edits",
        "0L AS reencoded_chars",
    )
    return map_slices(
        initial_state, partial(_apply_batch_edits, vocabulary), EDITED_INDEX_SCHEMA
    )


def build_trees(char_counts: Ragged, token_counts: Ragged) -> Ragged:
    """Build an array-backed segment tree for each row of leaf counts.

    Each row is padded to a power of two with empty leaves. Node 1 is the root, and node n has children 2n
    and 2n + 1. Its character count is stored at index 2n and its token count at 2n + 1.
    """
    widths = 1 << np.frexp(np.maximum(char_counts.lengths - 1, 0))[1].astype(np.int64)
    nodes = Ragged.of_ranges(0, 2 * widths)
    node_id = np.maximum(nodes.values, 1)
    level = np.frexp(node_id)[1].astype(np.int64) - 1
    span = nodes.spread(widths) >> level
    row_end = nodes.spread(char_counts.offsets[1:])
    first_leaf = np.minimum(
        nodes.spread(char_counts.offsets[:-1]) + (node_id - (1 << level)) * span,
        row_end,
    )
    prefix_sums = np.zeros((len(char_counts.values) + 1, 2), np.int64)
    np.cumsum(
        np.stack((char_counts.values, token_counts.values), axis=1),
        axis=0,
        out=prefix_sums[1:],
    )
    sums = prefix_sums.take(
        np.minimum(first_leaf + span, row_end), axis=0
    ) - prefix_sums.take(first_leaf, axis=0)
    return Ragged(sums.astype(np.intc).ravel(), 2 * nodes.offsets)


class TokenIndexedText:
    """A text and its segment tree, kept in sync across edits."""

    def __init__(self, text: str, tree: bytes, encoder: CachingEncoder):
        self.text = text
        self.nodes = array("i", tree)
        self._encoder = encoder

    @property
    def n_tokens(self) -> int:
        return self.nodes[3]

    def replace(self, start: int, length: int, replacement: str) -> int:
        """Apply one edit and return the number of re-encoded characters."""
        size = len(self.text)
        start, end = min(max(start, 0), size), min(max(start + max(length, 0), 0), size)
        first_leaf, region_start = self._leaf_at(start - BOUNDARY_CHARS)
        last_leaf, last_start = self._leaf_at(end - 1)
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.nodes[2 * last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        data = region.encode()
        n_slots = last_leaf - first_leaf + 1
        boundaries = self._encoder.cut_places(data)
        fits_in_place = len(boundaries) <= n_slots * MAX_LEAF_CHUNKS
        chunks_per_leaf = (
            -(-len(boundaries) // n_slots) if fits_in_place else LEAF_CHUNKS
        )
        parts = [
            data[lo:hi].decode()
            for lo, hi in pairwise([*boundaries[::chunks_per_leaf], len(data)])
        ]
        leaves = list(zip(map(len, parts), self._encoder.count(parts)))
        if fits_in_place:
            self._overwrite(first_leaf, leaves + [(0, 0)] * (n_slots - len(leaves)))
        else:
            self._regrow(first_leaf, last_leaf, leaves)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. Negative positions map to the first leaf."""
        nodes = self.nodes
        node = 1
        offset = 0
        first_leaf = len(self.nodes) // 4
        while node < first_leaf:
            node *= 2
            if position >= offset + nodes[2 * node]:
                offset += nodes[2 * node]
                node += 1
        return node, offset

    def _overwrite(self, first_leaf: int, leaves: list[tuple[int, int]]) -> None:
        nodes = self.nodes
        for node, (n_chars, n_tokens) in enumerate(leaves, first_leaf):
            char_delta = n_chars - nodes[2 * node]
            token_delta = n_tokens - nodes[2 * node + 1]
            while node:
                nodes[2 * node] += char_delta
                nodes[2 * node + 1] += token_delta
                node //= 2

    def _regrow(
        self, first_leaf: int, last_leaf: int, leaves: list[tuple[int, int]]
    ) -> None:
        """Rebuild the tree to fit additional leaves. Unaffected leaves keep their counts; only sums are recomputed."""
        old_nodes = np.array(self.nodes).reshape(-1, 2)
        all_leaves = np.concatenate(
            (
                old_nodes[len(old_nodes) // 2 : first_leaf],
                leaves,
                old_nodes[last_leaf + 1 :],
            )
        )
        char_counts, token_counts = (
            Ragged.of_lengths(counts, [len(counts)])
            for counts in all_leaves[all_leaves[:, 0] > 0].T
        )
        self.nodes = array("i", build_trees(char_counts, token_counts).values.tobytes())


def _index(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Columns:
    encoder = vocabulary.encoder()
    texts = Ragged.of_binary(batch["text"])
    chunks, offsets = encoder.chunks(texts)
    chunk_ids, token_ids = encoder.look_up(chunks)
    chunk_tokens = Ragged(token_ids.lengths[chunk_ids], offsets)
    leaves = chunk_tokens.holding(np.arange(len(chunks))).keep(
        chunk_tokens.positions() % LEAF_CHUNKS == 0
    )
    bounds = np.append(leaves.values, len(chunks))
    continuation_bytes = np.flatnonzero(texts.values >> 6 == 0b10)
    char_counts = np.diff(
        chunks.offsets[bounds]
        - np.searchsorted(continuation_bytes, chunks.offsets[bounds])
    )
    trees = build_trees(
        leaves.holding(char_counts),
        leaves.holding(Ragged(chunk_tokens.values, bounds).sums()),
    )
    return {
        "doc_id": batch["doc_id"],
        "text": batch["text"].cast(pa.string()),
        "n_tokens": chunk_tokens.sums(),
        "tree": trees.to_binary(),
    }


def _apply_batch_edits(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Columns:
    encoder = vocabulary.encoder()
    docs = [
        TokenIndexedText(*row, encoder)
        for row in zip(batch["text"].to_pylist(), batch["tree"].to_pylist())
    ]
    reencoded_lengths = [
        [
            doc.replace(edit["start"], edit["length"] or 0, edit["replacement"] or "")
            for edit in edits.as_py() or []
            if edit and edit["start"] is not None
        ]
        for doc, edits in zip(docs, batch["edits"])
    ]
    return {
        "doc_id": batch["doc_id"],
        "text": [doc.text for doc in docs],
        "n_tokens": [doc.n_tokens for doc in docs],
        "tree": [doc.nodes.tobytes() for doc in docs],
        "tokens_before": batch["tokens_before"],
        "n_edits": batch["n_edits"].to_numpy() + list(map(len, reencoded_lengths)),
        "reencoded_chars": batch["reencoded_chars"].to_numpy()
        + list(map(sum, reencoded_lengths)),
    }
