"""Split batches of text into flat word arrays and compute rolling n-gram hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import to_binary_array, raw_bytes

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITESPACE = b"\t\n\v\f\r "
WHITESPACE_AND_PUNCTUATION = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Any odd base is invertible modulo 2**64, so an n-gram hash can be computed from two prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:stops[i]]`` and belongs to text ``owners[i]``. Text ``t`` begins at
    byte ``text_offsets[t]`` and contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ):
        data, self.text_offsets = raw_bytes(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if fold_case else data
        )
        is_word_byte = ~bytes_isin(self.data, separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def lengths(self) -> np.ndarray:
        """Each word's length in code points."""
        return pc.utf8_length(self.vocabulary.view(pa.large_string())).to_numpy()[
            self.codes
        ]

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's 64-bit hash, which depends only on its bytes."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]

    def ngram_hashes(
        self, positions: np.ndarray, length: int | np.ndarray
    ) -> np.ndarray:
        """Return the polynomial hash of the ``length`` words starting at each position, in O(1) per n-gram."""
        prefix_sums, inverse_powers = self._rolling
        return (
            prefix_sums[positions + length] - prefix_sums[positions]
        ) * inverse_powers[positions]

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        """Convert batch-level word positions to zero-based positions within each text."""
        return positions - self.offsets[self.owners[positions]]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        bounds = np.zeros(2 * len(self) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.stops
        gaps_and_words = to_binary_array(self.data, bounds)
        return gaps_and_words.take(np.arange(1, len(bounds), 2)).dictionary_encode()

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers
