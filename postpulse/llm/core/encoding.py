"""Byte-level BPE encoding with a cache, so that each distinct word is tokenized once.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across their boundaries. A whitespace
character followed by a visible character always starts a new pre-token, regardless of context. Texts are split into
*chunks* at these boundaries, so a chunk maps to the same token ids in every text.
"""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postpulse.llm.core.ragged import Ragged
from postpulse.sources.folders import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

REMEMBERED_CHUNKS = 400_000
REMEMBERED_CHUNK_BYTES = 64
DECAY_FACTOR = 0.99
CHUNKS_PER_CALL = 256

# A chunk starts at a space or line feed followed by a visible byte. The UTF-8 lead bytes C2 and E1 to E3 don't
# count as visible, because non-ASCII whitespace characters start with them.
CHUNK_DELIMITERS = b" \n"
VISIBLE_BYTES = frozenset(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}


def _check_chunks_are_independent(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_standard_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if not is_standard_split or alters_text or alters_tokens or consumes_whitespace:
        raise ValueError(
            "only byte-level BPE tokenizers with the standard split and no normalizer are supported"
        )


class CachingEncoder:
    """A tokenizer with a bounded cache of token ids per chunk."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(added_tokens.get(token_id, token))
        # An added token terminates the preceding text, so never split at whitespace directly before one.
        visible_bytes = bytes(
            sorted(VISIBLE_BYTES - {content[0] for content in added_tokens.values()})
        )
        self._is_visible = np.isin(np.arange(256), list(visible_bytes))
        self._cut = re.compile(
            b"[%s](?=[%s])" % (CHUNK_DELIMITERS, re.escape(visible_bytes))
        )
        self._known = self._known_ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.float32)

    def cut_places(self, text: bytes) -> list[int]:
        """Return the start offset of each chunk in a single text."""
        return [0, *(match.start() for match in self._cut.finditer(text, 1))]

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text. Intended for a few short texts."""
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def chunks(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split texts into chunks. Return the chunks as rows of bytes, and each text's offset into those rows."""
        is_boundary = self._is_cut(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(texts.values, boundaries), np.searchsorted(
            boundaries, texts.offsets
        )

    def look_up(self, chunks: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a row index for each chunk and the token id table it refers to, encoding any cache misses."""
        dict_encoded = chunks.to_binary().dictionary_encode()
        # Build the hash table on the smaller side. Cached chunks absent from this batch map to the extra last slot.
        table_rows = np.full(len(dict_encoded.dictionary) + 1, -1)
        table_rows[
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known))
        cache_misses = np.flatnonzero(table_rows[:-1] < 0)
        table_rows[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_chunks = dict_encoded.dictionary.take(cache_misses)
        row_indices = table_rows[dict_encoded.indices.to_numpy()]
        token_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_chunks(Ragged.of_binary(new_chunks)).to_binary(),
            ]
        )
        self._remember(
            pa.concat_arrays([self._known, new_chunks]), token_ids, row_indices
        )
        return row_indices, Ragged.of_binary(token_ids, "<u4")

    def _remember(
        self, chunks: pa.Array, token_ids: pa.Array, accessed_rows: np.ndarray
    ) -> None:
        """Cache the most frequently used short chunks. Counts decay, so the cache adapts to the corpus."""
        counts = np.bincount(accessed_rows, minlength=len(chunks)).astype(np.float32)
        counts[: len(self._uses)] += DECAY_FACTOR * self._uses
        counts[pc.binary_length(chunks).to_numpy() > REMEMBERED_CHUNK_BYTES] = 0
        cutoff = (
            np.partition(counts, -REMEMBERED_CHUNKS)[-REMEMBERED_CHUNKS]
            if len(counts) > REMEMBERED_CHUNKS
            else 0
        )
        keep_mask = counts > cutoff
        self._known, self._known_ids, self._uses = (
            chunks.filter(keep_mask),
            token_ids.filter(keep_mask),
            counts[keep_mask],
        )

    def encode(self, column: pa.Array) -> Ragged:
        """Return each text's token ids, identical to the tokenizer's output with ``add_special_tokens=False``."""
        chunks, offsets = self.chunks(Ragged.of_binary(column))
        row_indices, token_ids = self.look_up(chunks)
        return Ragged(row_indices, offsets).expand(token_ids)

    def _encode_chunks(self, chunks: Ragged) -> Ragged:
        """Return each chunk's token ids. Chunks that start at a boundary are concatenated to save tokenizer calls."""
        starts = chunks.offsets[:-1]
        is_text_start = ~self._is_cut(chunks)[starts]
        is_text_start[::CHUNKS_PER_CALL] = True
        texts = (
            Ragged(chunks.values, np.append(starts[is_text_start], len(chunks.values)))
            .to_binary()
            .cast(pa.string())
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts.to_pylist()
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        # Tokens cover the bytes exactly, so every chunk end coincides with a cumulative token length.
        offsets = np.searchsorted(
            self._token_bytes[token_ids].cumsum(), chunks.offsets, side="right"
        )
        return Ragged(token_ids, offsets)

    def _is_cut(self, texts: Ragged) -> np.ndarray:
        """Return a mask of chunk boundaries: delimiters followed by a visible byte in the same text."""
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        delimiter_positions = np.flatnonzero(
            np.logical_or.reduce(
                [data[:-1] == delimiter for delimiter in CHUNK_DELIMITERS]
            )
        )
        is_boundary[delimiter_positions] = self._is_visible[
            data[delimiter_positions + 1]
        ]
        is_boundary[texts.offsets - 1] = False
        return is_boundary


@lru_cache(maxsize=1)
def _encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


class Vocabulary:
    """A ``tokenizers`` JSON file, read once and broadcast so that only the driver needs access to it.

    ``path`` is a local path or a URI that Spark can read. It defaults to the 50k vocabulary in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ValueError(
                    f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_TOKENIZER_FILE}"
                )
            path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_TOKENIZER_FILE}"
        definition = (
            Folder(spark, path).read_text()
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        config = json.loads(definition)
        _check_chunks_are_independent(config)
        added_ids = [token["id"] for token in config["added_tokens"]]
        self.size = max([*config["model"]["vocab"].values(), *added_ids]) + 1
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> CachingEncoder:
        """Return the per-process encoder, which is reused across tasks."""
        return _encoder(self._definition.value)
