"""MinHash signatures of word shingles (Broder, 1997) and an inverted-index join over a bounded set of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from slopewise.llm.support.spans import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    mix64,
    sums,
    window_hashes,
    word_hashes,
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A pair is compared if its signatures collide in at least ``min_collisions`` of the ``coordinates``.
    That count is chosen so that even a pair right at the threshold is missed with a probability below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be 1 to 100 percent"
            )
        if self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a miss rate of {self.miss_rate}"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum collisions for a candidate pair. The collision count is binomial, with p equal to the similarity."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, along with the bounds of each set.

        A text that has words, but fewer than ``shingle_words``, produces a single shingle.
        """
        words, bounds = word_hashes(texts)
        padding = self.shingle_words - 1
        n_words = np.diff(bounds)
        starts = bounds[:-1] + padding * np.arange(len(texts))
        padded_words = np.zeros(len(words) + padding * len(texts), np.uint64)
        padded_words[concat_ranges(starts, n_words)] = words
        counts = np.maximum(n_words - padding, n_words > 0)
        shingles = window_hashes(padded_words, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_new = shingles != np.roll(shingles, 1)
        is_new[bounds[:-1][counts > 0]] = True
        return shingles[is_new], lengths_to_bounds(sums(is_new, bounds))

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one signature per set: its minimum under each coordinate's permutation. Empty sets get all zeros."""
        non_empty = np.flatnonzero(np.diff(bounds))
        signatures = np.zeros((len(bounds) - 1, self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, factor in enumerate(
            mix64(np.arange(self.coordinates)) | np.uint64(1)
        ):
            np.multiply(shingles, factor, out=permuted)
            signatures[non_empty, coordinate] = np.minimum.reduceat(
                permuted, bounds[non_empty]
            )
        return signatures

    def merge_linked(
        self, texts: pa.Array, prefixes: pa.Array, groups: np.ndarray
    ) -> np.ndarray:
        """Merge the groups of near-duplicate texts under their smallest group id and return each text's group.

        ``prefixes`` holds each text's posting list keys. Its candidates are the earlier texts on those lists, excluding
        members of its own group. Collisions are counted over the full signatures, and candidates that reach the
        threshold are verified against the full shingle sets, most collisions first, until none remain in another group.
        """
        shingles, bounds = self.shingle_sets(texts)
        signatures = self.signatures(shingles, bounds)
        shingle_sets = _ShingleSets(shingles, bounds)
        min_collisions = self.min_collisions
        inverted_index = _PostingLists(prefixes)
        groups = groups.copy()
        for text_index in range(len(texts)):
            candidates = inverted_index.earlier_partners(text_index)
            candidates = candidates[groups[candidates] != groups[text_index]]
            collisions = (signatures[candidates] == signatures[text_index]).sum(axis=1)
            candidates = candidates[np.argsort(-collisions, kind="stable")][
                : (collisions >= min_collisions).sum()
            ]
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                groups_to_merge = groups[
                    [
                        text_index,
                        *batch[
                            shingle_sets.are_similar(text_index, batch, self.percent)
                        ],
                    ]
                ]
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
                candidates = candidates[groups[candidates] != groups[text_index]]
        return groups


class _PostingLists:
    """Inverted index from each posting list key to its text indices, in ascending order."""

    def __init__(self, prefixes: pa.Array) -> None:
        keys = prefixes.flatten().to_numpy()
        self.bounds = lengths_to_bounds(prefixes.value_lengths().to_numpy())
        order = np.argsort(keys, kind="stable")
        self.texts = parent_indices(self.bounds)[order]
        self.starts = np.searchsorted(keys[order], keys)
        self.n_earlier = np.argsort(order) - self.starts

    def earlier_partners(self, text_index: int) -> np.ndarray:
        prefix_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return np.flatnonzero(
            np.bincount(
                self.texts[
                    concat_ranges(
                        self.starts[prefix_slice], self.n_earlier[prefix_slice]
                    )
                ]
            )
        )


class _ShingleSets:
    """Shingle sets encoded as dense ids, so that one set can be intersected with many using a boolean mask."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray) -> None:
        distinct, self.members = np.unique(shingles, return_inverse=True)
        self.bounds = bounds
        self.sizes = np.diff(bounds)
        self.marked = np.zeros(len(distinct), bool)

    def are_similar(
        self, query_index: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        query_shingles = self.members[
            self.bounds[query_index] : self.bounds[query_index + 1]
        ]
        sizes = self.sizes[candidates]
        self.marked[query_shingles] = True
        intersection_sizes = sums(
            self.marked[self.members[concat_ranges(self.bounds[candidates], sizes)]],
            lengths_to_bounds(sizes),
        )
        self.marked[query_shingles] = False
        return 100 * intersection_sizes >= percent * (
            len(query_shingles) + sizes - intersection_sizes
        )
