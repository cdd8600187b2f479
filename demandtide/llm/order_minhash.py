"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import xxhash

from demandtide.functions.draws import DEFAULT_SEED

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# SplitMix64 increment and multipliers.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_HASH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Build sketches from the ``minima`` smallest shingles under a random permutation, kept in text order.

    Texts with similarity s share a given sketch with probability of about s ** minima. With the defaults, a pair
    with similarity 0.8 has a false negative rate (no shared sketch) of about three in a million.
    """

    shingle_words: int = 5
    minima: int = 4
    n_sketches: int = 24
    seed: int = DEFAULT_SEED

    def shingles(self, text: str) -> np.ndarray:
        """Hash each word n-gram, ignoring case and ASCII punctuation. A text shorter than n words is one shingle."""
        words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        return _hash_rows(
            np.lib.stride_tricks.sliding_window_view(
                hashes, min(self.shingle_words, len(words))
            )
        )

    def sketches(self, shingles: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit hash per sketch, or an empty array if there are no shingles."""
        if not len(shingles):
            return np.empty(0, np.int64)
        labelled = occurrence_labelled(shingles)
        n_minima = min(self.minima, len(shingles))
        sketch_ids = np.arange(1, self.n_sketches + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the hashes.
        multipliers = _mix_bits(
            sketch_ids * _GOLDEN + np.uint64(self.seed)
        ) | np.uint64(1)
        batch_size = max(_HASH_BATCH_SIZE // len(shingles), 1)
        permuted = (
            np.outer(multipliers[start : start + batch_size], labelled)
            for start in range(0, len(multipliers), batch_size)
        )
        min_indices = [_bottom_k_indices(hashes, n_minima) for hashes in permuted]
        return _hash_rows(
            np.column_stack(
                [multipliers, shingles[np.sort(np.concatenate(min_indices))]]
            )
        ).view(np.int64)


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return _mix_bits(shingles + occurrence * _GOLDEN)


def _bottom_k_indices(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values. A few argmin scans are much faster than argpartition."""
    rows, indices = np.arange(len(hashes)), []
    for _ in range(k):
        indices.append(hashes.argmin(axis=1))
        hashes[rows, indices[-1]] = 2**64 - 1
    return np.transpose(indices)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = hashes * _GOLDEN + column
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST_MIXER
    values = (values ^ values >> np.uint64(27)) * _SECOND_MIXER
    return values ^ values >> np.uint64(31)
