"""Ragged arrays backed by a flat NumPy array, with helpers for splitting and hashing text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_STEP_VALUES = 1 << 15


def expand_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of each span."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class Ragged:
    """A ragged array in which row ``i`` holds ``sizes[i]`` consecutive ``values``."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.sizes = sizes.astype(np.int64, copy=False)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow column of numeric lists without nulls."""
        return cls(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        offsets = np.append(self.starts, len(self.values)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(self.values))

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.starts[row] : self.starts[row] + self.sizes[row]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.sizes[indices]
        return Ragged(self.values[expand_spans(self.starts[indices], sizes)], sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. Its last axis has one entry per value; empty rows sum to zero."""
        dtype = np.int64 if terms.dtype.kind in "biu" else terms.dtype
        totals = np.zeros((*terms.shape[:-1], len(self)), dtype)
        non_empty = self.sizes > 0
        totals[..., non_empty] = np.add.reduceat(
            terms, self.starts[non_empty], axis=-1, dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the rows."""
        sizes = self.sums(mask)
        return Ragged(self.values[mask], sizes)

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows, is_first = self._ordered()
        return sorted_rows.where(is_first)

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows, is_first = self._ordered()
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def _ordered(self) -> tuple["Ragged", np.ndarray]:
        """Return a copy with each row sorted, and a mask of first occurrences within each row."""
        sorted_rows = Ragged(self.values.copy(), self.sizes)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.starts[self.sizes > 0]] = True
        return sorted_rows, is_first


class WordIndex(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, and each text as a row of indices into it."""

    distinct: pa.Array
    texts: Ragged


def split_words(texts: pa.Array) -> WordIndex:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    word_ids = Ragged(encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy())
    return WordIndex(
        encoded.dictionary, word_ids.where(pc.binary_length(words).to_numpy() > 0)
    )


def as_list(texts: pa.Array) -> list:
    """Convert a text array to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    hashes = map(xxhash.xxh3_64_intdigest, as_list(texts.cast(pa.large_binary())))
    return np.fromiter(hashes, np.uint64, len(texts))


def code_points(words: pa.Array) -> Ragged:
    """Return each word's code points, followed by a space."""
    joined = " ".join([*as_list(words), ""]).encode("utf-32-le")
    return Ragged(np.frombuffer(joined, "<u4"), pc.utf8_length(words).to_numpy() + 1)


def fold_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running 64-bit hash with one more value."""
    mixed = (hashes ^ values) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(hashes: Ragged, width: int) -> Ragged:
    """Hash each row's n-grams of size ``width``. A shorter non-empty row yields a single hash."""
    padded_sizes = hashes.sizes + width - 1

    def build_prefix_mask(sizes: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.tile([True, False], len(padded_sizes)),
            np.ravel([sizes, padded_sizes - sizes], "F"),
        )

    buffer = np.zeros(padded_sizes.sum() + width, np.uint64)
    buffer[:-width][build_prefix_mask(hashes.sizes)] = hashes.values
    for start in range(0, padded_sizes.sum(), _STEP_VALUES):
        end = min(start + _STEP_VALUES, len(buffer) - width)
        acc = np.uint64(0)
        for offset in range(width):
            acc = fold_hash(acc, buffer[start + offset : end + offset])
        buffer[start:end] = acc
    counts = np.maximum(hashes.sizes - width + 1, np.minimum(hashes.sizes, 1))
    return Ragged(buffer[:-width][build_prefix_mask(counts)], counts)
