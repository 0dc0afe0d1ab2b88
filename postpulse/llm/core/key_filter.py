"""A bounded-size Bloom filter for pre-filtering one side of a join before the shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.tasks import released_afterwards

# The filter takes 0.5 MB to 32 MB, with at least 16 bits per key until it reaches the maximum size.
MIN_WORDS = 1 << 16
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 4

# A key's three lowest 6-bit fields each select a bit, and its higher bits select the word.
BIT_SHIFTS, WORD_SHIFT = (0, 6, 12), 18


def _to_bit_array(words_df: DataFrame, n_words: int) -> np.ndarray:
    words = np.zeros(n_words, np.int64)
    for batch in words_df.toArrow().to_batches():
        words[batch["word"].to_numpy()] = batch["bits"].to_numpy()
    return words.view(np.uint64)


class KeyFilter:
    """A Bloom filter over well-mixed ``key`` hashes. No false negatives; false positives increase as it fills."""

    def __init__(self, keys: DataFrame, n_keys: int):
        n_words = min(
            max(1 << (n_keys // KEYS_PER_WORD).bit_length(), MIN_WORDS), MAX_WORDS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in BIT_SHIFTS
        )
        word_index = F.expr(f"int((key >> {WORD_SHIFT}) & {n_words - 1}) AS word")
        with released_afterwards():
            words_df = keys.groupBy(word_index).agg(
                F.expr(f"bit_or({bitmask_sql}) AS bits")
            )
            self._words = keys.sparkSession.sparkContext.broadcast(
                _to_bit_array(words_df, n_words)
            )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self._words.value
        selected_words = words[((keys >> WORD_SHIFT) & (len(words) - 1)).view(np.int64)]
        all_bits_set = np.ones(len(keys), np.uint64)
        for shift in BIT_SHIFTS:
            all_bits_set &= selected_words >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)
