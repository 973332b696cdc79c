"""Vectorized byte-pair merges over words split at forced boundaries.

A merge can only produce a token in the vocabulary. If two bytes are never adjacent in any token,
no merge can join them, so a word can be split between them before merging. The fragments are
encoded independently and their tokens concatenated. Fragments are shorter than words and repeat more
often, so there are fewer distinct ones to merge and they take fewer steps.
"""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import to_binary_array, raw_bytes, run_starts

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 0x100)
)
# This byte never occurs in UTF-8, so it is a safe placeholder word for an added token.
PLACEHOLDER = b"\xff"
ID_BYTES = 4
# Each vectorized step scans the whole fragment, so fragments that need more steps are finished individually.
_JOINT_STEPS = 40


def token_to_bytes(token: str) -> bytes:
    """Convert a string in the byte-level vocabulary alphabet to raw bytes."""
    return token.translate(CODEPOINT_TO_BYTE).encode("latin-1")


class MergeTable:
    """The vocabulary and merge rules of a byte-level BPE model, as defined in its .json file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(CODEPOINT_TO_BYTE, key=CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocab.get(char, -1) for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab.get(char + word_suffix, -1) for char in alphabet], np.int32
        )

        token_bytes, offsets = raw_bytes(
            pa.array(
                [token_to_bytes(token.removesuffix(word_suffix)) for token in vocab]
            )
        )
        right_positions = np.delete(np.arange(len(token_bytes) + 1), offsets)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[
            token_bytes[right_positions - 1], token_bytes[right_positions]
        ] = True

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left_ids, right_ids, self._merged = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        last_merge_rank = np.full(max(vocab.values()) + 1, -1)
        last_merge_rank[self._merged] = ranks = np.arange(len(left_ids))
        # If no merge can enable an earlier one, all occurrences of a fragment's best pair can be merged in one step.
        self._is_ordered = bool(
            (
                np.maximum(last_merge_rank[left_ids], last_merge_rank[right_ids])
                < ranks
            ).all()
        )

    def boundaries(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the fragment offsets: word boundaries, plus every position between bytes that no token joins."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, words: pa.ListArray, added_ids: list[int]) -> pa.Array:
        """Encode each word list as token ids packed into bytes. ``added_ids`` holds the placeholders' ids, in order."""
        data, word_offsets = raw_bytes(words.flatten())
        symbols = self._inner_ids[data]
        last_positions = word_offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        symbols[data == ord(PLACEHOLDER)] = added_ids
        fragment_offsets = self.boundaries(data, word_offsets)
        fragments = to_binary_array(
            symbols.view(np.uint8), fragment_offsets * ID_BYTES
        ).dictionary_encode()
        packed, offsets = raw_bytes(
            self._merge(fragments.dictionary).take(fragments.indices)
        )
        return to_binary_array(
            packed,
            offsets[
                np.searchsorted(
                    fragment_offsets, word_offsets[words.offsets.to_numpy()]
                )
            ],
        )

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Repeatedly merge the lowest-rank pair in every unfinished fragment, from left to right."""
        packed, offsets = raw_bytes(fragments)
        symbols = packed.view(np.int32).astype(np.int64)
        offsets = offsets // ID_BYTES
        positions = np.arange(len(symbols))
        fragment_ids = np.repeat(np.arange(len(fragments)), np.diff(offsets))
        tokens = np.full(len(symbols), -1, np.int32)
        no_rank = len(self._pairs)
        for _ in range(_JOINT_STEPS):
            if not len(positions):
                break
            starts = np.flatnonzero(run_starts(fragment_ids))
            ranks = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[ranks < 0] = ranks[starts - 1] = no_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks < no_rank
            tokens[positions[~is_active]] = symbols[~is_active]
            pair_starts = np.flatnonzero((ranks == min_ranks) & is_active)
            pair_starts = (
                _select_non_overlapping(pair_starts)
                if self._is_ordered
                else pair_starts[run_starts(fragment_ids[pair_starts])]
            )
            symbols[pair_starts], is_active[pair_starts + 1] = (
                self._merged[ranks[pair_starts]],
                False,
            )
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            fragment_ids = fragment_ids[remaining]
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(fragment_ids)), len(fragment_ids)]
        ):
            tokens[positions[start:stop]] = self._merge_one(
                symbols[start:stop].tolist()
            )
        token_positions = np.flatnonzero(tokens >= 0)
        return to_binary_array(
            tokens[token_positions].view(np.uint8),
            np.searchsorted(token_positions, offsets) * ID_BYTES,
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a long fragment using a min-heap of its pairs. Symbols removed by a merge are set to -1."""
        ids, ranks = [*symbols, -1], self._ranks
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if ranks.get((ids[pos], ids[right])) == rank:
                ids[pos], ids[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (pair := (ids[left], ids[right])) in ranks:
                        heapq.heappush(heap, (ranks[pair], left))
        return ids[:-1]

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 1 << 32): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }


def _select_non_overlapping(pair_starts: np.ndarray) -> np.ndarray:
    """Select every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
    first_in_run = np.maximum.accumulate(
        pair_starts * (np.diff(pair_starts, prepend=-2) > 1)
    )
    return pair_starts[(pair_starts - first_in_run) % 2 == 0]
