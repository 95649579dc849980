"""Word splitting and sliding-window hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import lengths_to_bounds, utf8_bytes

# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_FINISH = np.uint64(0x94D049BB133111EB)


class Words:
    """Texts split on ASCII whitespace into a flat, dictionary-encoded array of words.

    ``codes`` are indices into ``distinct``, and text ``i`` spans ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        self.distinct = encoded.dictionary
        self.codes = codes[is_word]
        self.bounds = lengths_to_bounds(is_word)[
            lengths_to_bounds(parts.value_lengths().to_numpy())
        ]
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        distinct_hashes = map(xxhash.xxh3_64_intdigest, utf8_bytes(self.distinct))
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(text_values, self.counts)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the positions that start a ``width``-word window within one text."""
        return np.arange(width, len(self.codes) + width) <= self.per_word(
            self.bounds[1:]
        )

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the ``width`` words at each position. Only valid where ``starts_window`` is true."""
        hashes = self.hashes + np.uint64(seed)
        hashed_width = 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            hashes = combine_hashes(hashes, np.roll(hashes, -step))
            hashed_width += step
        return hashes


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = left * _SPREAD
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FINISH
    mixed ^= mixed >> np.uint64(29)
    return mixed
