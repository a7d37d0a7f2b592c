"""Shingle sets, min-max hash signatures, and exact set comparison within a single task.

Min-max hashing keeps both the minimum and the maximum of a set under each permutation. Each
matches between two sets with probability equal to their Jaccard similarity, so a signature needs
half as many permutations as MinHash and has slightly lower variance (Ji, Li, Yan, Tian and Zhang,
"Min-max hash for Jaccard similarity", 2013).
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash

from refillbook.llm.ragged import Ragged, fold_hash
from refillbook.llm.shingles import shingle_sets

# Use the longest LSH band in which sets at the threshold collide with at least this probability.
_BAND_AGREEMENT = 0.25
_MAX_BAND_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Texts are compared by their sets of ``width``-word shingles, with A-Z lowercased. A pair with
    a Jaccard similarity of exactly ``threshold`` is missed with probability ``miss``, and more
    similar pairs far less often.
    """

    width: int = 5
    threshold: float = 0.8
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss < 1:
            raise ValueError(f"no usable measure of similarity: {self}")

    @property
    def band_length(self) -> int:
        """The number of signature values in a band."""
        lengths = range(1, _MAX_BAND_SIZE + 1)
        return max(
            (n for n in lengths if self.threshold**n >= _BAND_AGREEMENT), default=1
        )

    @property
    def bands(self) -> int:
        """The number of bands, half holding minima and half maxima."""
        band_miss_prob = max(1 - self.threshold**self.band_length, self.miss)
        return 2 * ceil(log(self.miss) / log(band_miss_prob) / 2)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the 64-bit hashes of each text's distinct shingles, in ascending order."""
        return shingle_sets(texts, self.width)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute the signature of each non-empty set: its minima followed by its maxima."""
        num_perms = self.bands * self.band_length // 2
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_perms), dtype=np.uint32
        )
        values = sets.values.astype(np.uint32)
        starts = sets.starts[sets.sizes > 0]
        extrema = np.empty((2, num_perms, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for i in range(num_perms):
            np.multiply(values, multipliers[i] | 1, out=permuted)
            permuted += offsets[i]
            extrema[0, i] = np.minimum.reduceat(permuted, starts)
            extrema[1, i] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_perms, len(starts)).T

    def buckets(self, sets: Ragged) -> Ragged:
        """Hash each band of each set's signature to an LSH bucket. Empty sets have no buckets."""
        bands = self.signatures(sets).reshape(-1, self.bands, self.band_length)
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for i in range(self.band_length):
            keys = fold_hash(keys, bands[:, :, i])
        return Ragged(keys.ravel().view(np.int64), self.bands * (sets.sizes > 0))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest, and LSH buckets."""
        sets = self.shingle_sets(texts)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        columns = [
            sets.sizes,
            pa.array(digests, pa.binary()),
            self.buckets(sets).to_arrow(),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set and LSH buckets."""
        sets = self.shingle_sets(texts)
        signed_hashes = Ragged(sets.values.view(np.int64), sets.sizes)
        columns = [signed_hashes.to_arrow(), self.buckets(sets).to_arrow()]
        return pa.StructArray.from_arrays(columns, ["shingles", "buckets"])

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over near-duplicate documents that share a bucket.

        Every edge is verified on the full shingle sets from ``describe``. Documents that are
        already connected, by their ``component`` or by edges found here, are not compared, so ``n``
        documents produce fewer than ``n`` edges.
        """
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        component = block["component"].to_numpy().copy()
        buckets = Ragged.from_arrow(block["buckets"]).values.reshape(len(ids), -1)
        hashes = Ragged.from_arrow(block["shingles"])
        encoded = pa.array(hashes.values).dictionary_encode()
        sets = Ragged(encoded.indices.to_numpy(), hashes.sizes)
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        min_jaccard = Fraction(self.threshold).limit_denominator(1_000_000)

        edges = []
        for row in range(len(ids) - 1):
            candidates = (
                row
                + 1
                + np.flatnonzero((buckets[row + 1 :] == buckets[row]).any(axis=1))
            )
            candidates = candidates[component[candidates] != component[row]]
            if not len(candidates):
                continue
            candidate_sets = sets.take(candidates)
            in_current_set[sets[row]] = True
            intersection = candidate_sets.sums(in_current_set[candidate_sets.values])
            in_current_set[sets[row]] = False
            union = sets.sizes[row] + candidate_sets.sizes - intersection
            matches = candidates[
                intersection * min_jaccard.denominator >= union * min_jaccard.numerator
            ]
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, matched_components)] = component[row]
            edges += [
                (ids[row], target_id) for target_id in ids[matches[first_indices]]
            ]
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"source": sources, "target": targets})
