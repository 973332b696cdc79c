"""Task-level steps for finding repeated passages with a sparse suffix array.

Each window of a text selects its minimiser: the position whose leading n-gram, the seed, has the lowest
hash (Roberts et al., 2004). Equal windows select the same offset, and adjacent windows usually share a
minimiser. With 50-word windows, only about one suffix in eighteen is sampled and no duplicate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    merge_spans,
    raw_bytes,
    run_starts,
    to_struct_array,
)
from tallyhouse.llm.tasks import Columns
from tallyhouse.llm.words import Words

SEEDS_SCHEMA = "seeds array<struct<seed: long, position: int>>, runs array<struct<start: int, stop: int, is_copy: boolean>>"
SUFFIXES_SCHEMA = """suffixes array<struct<
    bucket: long, is_split: boolean, position: int, least_lead: int, most_lead: int, suffix: binary, lead: binary
>>"""
MATCHES_SCHEMA = "order long, variant long, start int, stop int, is_copy boolean, seed long, window long"


@dataclass(frozen=True)
class WindowShape:
    """Window dimensions in words. The lead is the number of words before the seed, at most ``longest_lead``."""

    words: int

    @property
    def seed_words(self) -> int:
        return max(self.words // 3, 1)

    @property
    def longest_lead(self) -> int:
        return self.words - self.seed_words


def find_seeds(texts: pa.Array, windows: WindowShape) -> Columns:
    """Return the seeds of the sampled suffixes, and the ``runs`` in which each suffix matches the previous one."""
    words = Words(texts)
    positions, min_lead, max_lead = _find_minimisers(words, windows)
    starts, lengths, periods = (
        positions - max_lead,
        windows.words + max_lead - min_lead,
        np.diff(positions, prepend=0),
    )
    periods[
        run_starts(words.owners[positions]) | (periods > words.within_text(starts))
    ] = 0
    is_repeat = (periods > 0) & (
        words.ngram_hashes(starts, lengths)
        == words.ngram_hashes(starts - periods, lengths)
    )
    copies, originals = (
        merge_spans(pos[is_repeat], (pos + lengths)[is_repeat])
        for pos in (starts, starts - periods)
    )
    starts, stops = map(np.concatenate, zip(copies, originals))
    sort_order = np.argsort(starts)
    local_starts = words.within_text(starts)
    runs = to_struct_array(
        start=local_starts,
        stop=local_starts + stops - starts,
        is_copy=np.arange(len(starts)) < len(copies[0]),
    )

    positions = positions[~is_repeat]
    hashes = words.ngram_hashes(positions, windows.seed_words).view(np.int64)
    return dict(
        seeds=to_list_array(
            words.owners[positions],
            len(texts),
            to_struct_array(seed=hashes, position=words.within_text(positions)),
        ),
        runs=to_list_array(
            words.owners[starts[sort_order]], len(texts), runs.take(sort_order)
        ),
    )


def read_suffixes(texts: pa.Array, wanted: pa.Array, windows: WindowShape) -> Columns:
    """Extract the suffix and reversed left context at each ``wanted`` position, truncated to the extent of its windows."""
    words, entries = Words(texts), wanted.flatten()
    text_indices = pc.list_parent_indices(wanted).to_numpy()
    positions = words.offsets[text_indices] + entries.field("position").to_numpy()
    minimisers, *leads = _find_minimisers(words, windows)
    min_lead, max_lead = (
        lead[np.searchsorted(minimisers, positions)] for lead in leads
    )
    padded = np.pad((words.hashes >> 32).astype(np.uint32), windows.words)
    spans = np.lib.stride_tricks.sliding_window_view(padded, windows.words)

    def pack_rows(rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        rows = np.where(np.arange(rows.shape[1]) < lengths[:, None], rows, 0)
        return to_binary_array(
            rows.reshape(-1).view(np.uint8),
            np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize,
        )

    suffixes = to_struct_array(
        **{name: entries.field(name) for name in ("bucket", "is_split", "position")},
        least_lead=min_lead,
        most_lead=max_lead,
        suffix=pack_rows(spans[positions + windows.words], windows.words - min_lead),
        lead=pack_rows(spans[positions, : -windows.longest_lead - 1 : -1], max_lead),
    )
    return dict(suffixes=to_list_array(text_indices, len(texts), suffixes))


def match_suffixes(suffixes: pa.RecordBatch, windows: WindowShape) -> Columns:
    """Return the duplicate spans in sorted suffixes, plus unresolved windows that may also occur in other buckets.

    Only the unresolved windows have a ``window`` hash.
    """
    count = len(suffixes)
    position = np.asarray(suffixes["position"])
    is_split = np.asarray(suffixes["is_split"])
    after, before = (
        raw_bytes(suffixes[name])[0].view(np.uint32).reshape(count, -1)
        for name in ("suffix", "lead")
    )
    weights = np.random.default_rng(0).integers(0, 2**64, windows.words, np.uint64) | 1

    # One column per window of a suffix, indexed by the number of words before the seed.
    is_copy, is_original = (
        np.zeros((count, windows.longest_lead + 1), bool) for _ in range(2)
    )
    unresolved = []
    for lead, rows, group_ids in _group_equal_windows(suffixes, before, after):
        _, first_indices, occurrences = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        is_copy[np.delete(rows, first_indices), lead] = True
        is_original[rows[first_indices[occurrences > 1]], lead] = True
        rows = rows[first_indices][is_split[rows[first_indices]]]
        words = np.hstack([before[rows, :lead], after[rows, : windows.words - lead]])
        unresolved.append(
            (rows, np.full(len(rows), lead), words @ weights + np.uint64(lead))
        )

    rows, leads, hashes = map(np.concatenate, zip(*unresolved))
    copies = _find_true_runs(is_copy)
    originals = _find_true_runs(is_original)
    rows, min_lead, max_lead = map(
        np.concatenate, zip(copies, originals, (rows, leads, leads))
    )
    is_resolved = np.arange(len(rows)) < len(rows) - len(hashes)
    seeds = after[:, : windows.seed_words] @ weights[-windows.seed_words :]
    return dict(
        order=suffixes["order"].take(rows),
        variant=suffixes["variant"].take(rows),
        start=position[rows] - max_lead,
        stop=position[rows] - min_lead + windows.words,
        is_copy=np.arange(len(rows)) < len(copies[0]),
        seed=pa.array(seeds.view(np.int64)[rows], mask=is_resolved),
        window=pa.array(
            np.pad(hashes.view(np.int64), (is_resolved.sum(), 0)), mask=is_resolved
        ),
    )


def _find_minimisers(
    words: Words, windows: WindowShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimiser positions, with the minimum and maximum lead of the windows that select each one."""
    seed_positions = np.arange(max(len(words) - windows.seed_words + 1, 0))
    # Pack the position into the low 32 bits so that ties go to the leftmost seed.
    min_keys = words.ngram_hashes(
        seed_positions, windows.seed_words
    ) >> 32 << 32 | seed_positions.astype(np.uint64)
    width = 1
    while width <= windows.longest_lead:
        step = min(width, windows.longest_lead + 1 - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    starts = np.flatnonzero(words.remaining >= windows.words)
    minimisers = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
    is_first = run_starts(minimisers)
    positions = minimisers[is_first]
    return (
        positions,
        positions - starts[np.roll(is_first, -1)],
        positions - starts[is_first],
    )


def _group_equal_windows(
    suffixes: pa.RecordBatch, before: np.ndarray, after: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each lead, the rows with a window at that lead in corpus order, and group ids shared by equal windows.

    Suffixes with a long enough common prefix are adjacent in the suffix array. Those with enough common
    left context are adjacent when sorted by their preceding words. Equal windows match on both sides.
    """
    names = ("bucket", "order", "variant", "position", "least_lead", "most_lead")
    bucket, order, variant, position, min_lead, max_lead = (
        np.asarray(suffixes[name]) for name in names
    )
    left_order = pc.sort_indices(
        suffixes, [("bucket", "ascending"), ("lead", "ascending")]
    ).to_numpy()
    right_lcp = _common_prefix_lengths(after, bucket)
    left_lcp = _common_prefix_lengths(before[left_order], bucket[left_order])
    corpus_order = np.lexsort((position, variant, order))
    left_rank = np.argsort(left_order)
    for lead in range(before.shape[1] + 1):
        rows = corpus_order[((min_lead <= lead) & (lead <= max_lead))[corpus_order]]
        right_group = np.cumsum(right_lcp < after.shape[1] - lead)
        left_group = np.cumsum(left_lcp < lead)[left_rank]
        yield lead, rows, right_group[rows] * (len(suffixes) + 1) + left_group[rows]


def _common_prefix_lengths(rows: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or -1 at the start of a bucket."""
    mismatches = rows != np.roll(rows, 1, axis=0)
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.where(run_starts(bucket), -1, lcp)


def _find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each horizontal run of true values."""
    rows, edges = np.nonzero(np.diff(flags, axis=1, prepend=False, append=False))
    return rows[::2], edges[::2], edges[1::2] - 1
