"""Encode the words, shingles and byte n-grams of a batch of texts as 64-bit integers.

Words and shingles are compared by hash only. Two distinct values collide with a probability of 1 in 2**64.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postpulse.llm.core.ragged import Ragged

SPACE = ord(" ")

# Neither byte occurs in UTF-8, so they are safe to use as start-of-text padding and the end-of-text marker.
BEGIN, END = b"\xfe", b"\xff"

# Words up to this length are hashed in vectorized eight-byte steps. Longer words are hashed individually.
SHORT_WORD_BYTES = 48

# 2**64 divided by the golden ratio. It is odd, and therefore invertible modulo 2**64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# The mask at index n keeps the n lowest bytes of an integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_fold_table(separators: str) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_FOLD_TABLE = _build_fold_table(string.whitespace)
PUNCTUATION_FOLD_TABLE = _build_fold_table(string.whitespace + string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class TokenizedBatch(NamedTuple):
    """The word hashes of each text, with word offsets into the normalized bytes (``folded``) of the whole batch."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    folded: bytes


def split_words(
    column: pa.Array, fold_table: bytes = WHITESPACE_FOLD_TABLE
) -> TokenizedBatch:
    texts = Ragged.of_binary(column)
    folded = texts.values.tobytes().translate(fold_table)
    in_word = np.frombuffer(folded, np.uint8) != SPACE
    is_boundary = np.ones(len(folded) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    hashes = Ragged(
        _hash_spans(folded, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
    )
    return TokenizedBatch(hashes, starts, ends, folded)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)
    hashes = mix64(
        (windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


class RollingHash:
    """Rabin-Karp rolling hash. After one pass over a sequence, any span can be hashed in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), GOLDEN_RATIO_64, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values), pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def shingles(self, starts: np.ndarray, lengths: np.ndarray, width: int) -> Ragged:
        """Hash each span's sliding windows in order. A non-empty span shorter than ``width`` yields one shingle."""
        shingle_starts = Ragged.of_ranges(
            starts, np.maximum(lengths - width + 1, lengths > 0)
        )
        return shingle_starts.holding(
            self.of(
                shingle_starts.values, shingle_starts.spread(np.minimum(lengths, width))
            )
        )


def window_starts(rows: Ragged, width: int) -> Ragged:
    """Return the start offsets, into the flat values, of all windows of size ``width`` that fit within one row."""
    return Ragged.of_ranges(rows.offsets[:-1], np.maximum(rows.lengths - width + 1, 0))


def shingle_sets(column: pa.Array, width: int) -> Ragged:
    """Return the distinct word shingle hashes of each text, in ascending order."""
    word_hashes = split_words(column).hashes
    return (
        RollingHash(word_hashes.values)
        .shingles(word_hashes.offsets[:-1], word_hashes.lengths, width)
        .distinct()
    )


def byte_grams(column: pa.Array, order: int) -> Ragged:
    """Pack each byte of the lowercased texts, and each end-of-text marker, with the ``order`` preceding bytes.

    The current byte is the most significant and the earliest is the least, so dropping low bytes from an
    n-gram shortens its context. N-grams are not hashed, and ``order`` must be at most six.
    """
    padded = Ragged.of_binary(
        pc.binary_join_element_wise(BEGIN * order, column.cast(pa.binary()), END, b"")
    )
    is_complete = np.ones(len(padded.values), bool)
    is_complete[(padded.offsets[1:, None] - np.arange(1, order + 1)).ravel()] = False
    ngrams = sliding_uint64(padded.values.tobytes().lower()) & LOW_BYTE_MASKS[order + 1]
    return Ragged.of_lengths(ngrams[is_complete], padded.lengths - order)
