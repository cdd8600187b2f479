"""Prefix filtering with several matches (Wang, Li and Feng, 2012).

All sets list their shingles in one order, the rarest first. If two sets must share ``overlap`` shingles to be
similar, the first of those lies in the *prefix* of both: all but their last ``overlap - 1`` shingles. Lengthen
both prefixes by one, and they hold the first two; and so on. Longer prefixes cost more postings to read, but
leave fewer candidates to verify.

Shingles that occur in one set only would head its list and match nothing, so the lists here leave them out.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import xxhash

from demandtide.llm.arrays import distinct, lengths_to_offsets, owners, concat_ranges

Numbers = TypeVar("Numbers")

# The odd base of the polynomial that joins the hashes of a shingle's words: 2**64 over the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Verifying one shingle of a candidate costs about this share of reading one posting.
VERIFICATION_COST = 0.5


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if ``percent`` of all their distinct shingles of ``shingle_words`` words are in both."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"a shingle needs a word, and the percentage must be from 1 to 100: {self}"
            )

    def shingles(self, text: str) -> np.ndarray:
        """The distinct 64-bit hashes of the runs of words, ascending, with A-Z as a-z. A shorter text is one run."""
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        n_runs = max(len(words) - self.shingle_words + 1, 1)
        runs = hashes[:n_runs]
        for shift in range(1, min(self.shingle_words, len(words))):
            runs = runs * _HASH_BASE + hashes[shift : shift + n_runs]
        return distinct(runs.view(np.int64))

    def least_overlap(self, size: int) -> int:
        """How many shingles a set of this size shares with every similar set."""
        return -(-self.percent * size // 100)

    def holds(
        self, overlaps: Numbers, size: Numbers | int, other_sizes: Numbers
    ) -> Numbers:
        """Whether sets of these sizes are similar, for arrays or for columns."""
        return 100 * overlaps >= self.percent * (size + other_sizes - overlaps)

    def adaptive_prefix(self, frequencies: np.ndarray, size: int) -> tuple[int, int]:
        """The length of a list's plain prefix, and the number of matches that makes probing with it cheapest.

        The shingles' ``frequencies`` tell how many postings each length would read. A candidate uses up one
        posting per match, which bounds how many are left to verify.
        """
        length = len(frequencies) - self.least_overlap(size) + 1
        n_postings = np.cumsum(frequencies - 1)[length - 1 :]
        n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
        return length, 1 + int(
            np.argmin(n_postings + n_candidates * len(frequencies) * VERIFICATION_COST)
        )


class PrefixIndex:
    """Some lists of shingles, end to end, and the postings of those among them that are ``indexed``.

    A shingle's postings are sorted by their *level*, the fewest matches whose prefix reaches them, so that one
    index serves probes with any number of matches.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        lengths: np.ndarray,
        prefixes: np.ndarray,
        indexed: np.ndarray,
    ) -> None:
        self._hashes, self._shingles = np.unique(shingles, return_inverse=True)
        self._starts = lengths_to_offsets(lengths)[:-1]
        self._lengths = lengths
        self._prefixes = prefixes
        self._n_levels = int(lengths.max()) + 1
        self._marks = np.zeros(len(self._hashes), bool)
        lists = owners(lengths)
        levels = np.maximum(concat_ranges(2 - prefixes, lengths), 1)
        keys = (self._shingles * self._n_levels + levels)[indexed[lists]]
        lists = lists[indexed[lists]]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._postings = lists[order]

    def candidates(self, probe: int, n_matches: int) -> tuple[np.ndarray, np.ndarray]:
        """The lists whose lengthened prefix has ``n_matches`` shingles of the probe's, and the first such of each."""
        prefix = self._list(probe)[: self._prefixes[probe] + n_matches - 1]
        starts = np.searchsorted(self._keys, prefix * self._n_levels)
        n_postings = (
            np.searchsorted(self._keys, prefix * self._n_levels + n_matches, "right")
            - starts
        )
        met = self._postings[concat_ranges(starts, n_postings)]
        first_match = np.full(len(self._lengths), len(prefix))
        np.minimum.at(first_match, met, owners(n_postings))
        found = np.flatnonzero(np.bincount(met) >= n_matches)
        return found, self._hashes[prefix[first_match[found]]]

    def overlaps(self, probe: int, others: np.ndarray) -> np.ndarray:
        """How many shingles the probe shares with each of the ``others``."""
        self._marks[self._list(probe)] = True
        is_shared = self._marks[
            self._shingles[concat_ranges(self._starts[others], self._lengths[others])]
        ]
        self._marks[self._list(probe)] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._lengths[others])[:-1], dtype=np.int64
        )

    def _list(self, number: int) -> np.ndarray:
        return self._shingles[
            self._starts[number] : self._starts[number] + self._lengths[number]
        ]
