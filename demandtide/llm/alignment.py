"""Banded alignment of hash sequences.

Similarity is the sequence identity of the best alignment: matches divided by alignment length,
including insertions and deletions. It equals Jaccard similarity when the shared elements appear
in the same order in both sequences. Reordering lowers it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

INITIAL_BAND_WIDTH = 32
PARITY_BITS_PER_ELEMENT = 8


def max_edit_distance(total_length: int | np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum insertions and deletions ``threshold`` allows for two sequences of this combined length."""
    return np.floor(total_length * (1 - threshold) / (1 + threshold) + 1e-9).astype(
        np.int64
    )


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether similarity reaches ``threshold``, widening the band until it covers all qualifying alignments."""
    short, long = sorted((left, right), key=len)
    total_length = len(short) + len(long)
    length_diff = len(long) - len(short)
    edit_budget = max_edit_distance(total_length, threshold)
    max_band = (edit_budget - length_diff) // 2
    band = INITIAL_BAND_WIDTH
    while max_band >= 0:
        if _is_similar_within_band(short, long, min(band, max_band), max_band):
            return True
        if band >= max_band:
            break
        band *= 8
    return False


def cluster_by_similarity(
    sequences: Sequence[np.ndarray],
    element_sets: Sequence[np.ndarray],
    n_probes: int,
    threshold: float,
) -> np.ndarray:
    """Assign cluster labels so that each of the first ``n_probes`` sequences shares a label with all its matches.

    ``element_sets`` holds each sequence's elements, with repeats distinguished by occurrence. Pairs are skipped
    if they are already in the same cluster or their symmetric difference exceeds the edit budget. Parity bitmaps
    act as a prefilter, since their Hamming distance is a lower bound on the size of the symmetric difference.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    labels = np.arange(len(sequences))
    n_bits = 64 * int(lengths.mean() * PARITY_BITS_PER_ELEMENT / 64 + 1)
    bitmaps = np.array(
        [_parity_signature(elements, n_bits) for elements in element_sets]
    )
    for probe in range(n_probes):
        candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
        edit_budgets = max_edit_distance(
            lengths[probe] + lengths[candidates], threshold
        )
        in_budget = (
            np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
                axis=1, dtype=np.int64
            )
            <= edit_budgets
        )
        for candidate, edit_budget in zip(
            candidates[in_budget], edit_budgets[in_budget]
        ):
            if (
                labels[candidate] != labels[probe]
                and len(
                    np.setxor1d(
                        element_sets[probe], element_sets[candidate], assume_unique=True
                    )
                )
                <= edit_budget
                and is_similar(sequences[probe], sequences[candidate], threshold)
            ):
                labels[labels == labels[candidate]] = labels[probe]
    return labels


def _parity_signature(elements: np.ndarray, n_bits: int) -> np.ndarray:
    counts = np.bincount(
        (elements % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(counts & 1).view(np.uint64)


def _is_similar_within_band(
    short: np.ndarray, long: np.ndarray, band: int, max_unmatched: int
) -> bool:
    """Check whether the banded longest common subsequence omits at most ``max_unmatched`` elements of ``short``.

    The search extends ``band`` diagonals beyond those through the start and end corners of the alignment matrix.
    """
    lcs = np.zeros(len(long) + 1, np.int32)
    stop_offset = len(long) - len(short) + band + 1
    for row, element in enumerate(short):
        start = max(row - band, 0)
        stop = min(row + stop_offset, len(long))
        cells = lcs[start + 1 : stop + 1]
        np.maximum.accumulate(
            np.maximum(cells, lcs[start:stop] + (long[start:stop] == element)),
            out=cells,
        )
        if row + 1 - lcs[stop] > max_unmatched:
            return False
    return True
