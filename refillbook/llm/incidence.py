"""Task-local operations on the document-shingle incidence matrix.

A row is a distinct set of shingles, and a column is the 64-bit hash of a shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from refillbook.llm.components import union_roots
from refillbook.llm.ragged import Ragged
from refillbook.llm.shingles import shingle_sets
from refillbook.llm.tasks import Batches, iter_text_slices

# Sentinel owner for a column that occurs in multiple sets.
_SHARED_OWNER = 0
# Number of rows of a block multiplied at once, and the limit on values materialized per step.
_STRIP_ROWS = 512
_STEP_VALUES = 1 << 20
# Use dense multiplication for columns that contribute to more than 1 in this many output cells.
_DENSE_THRESHOLD = 256


def _pack_entries(blocks: np.ndarray, **entries: np.ndarray) -> pa.RecordBatch:
    """Pack entries for a shuffle into one row of lists per non-empty ``block``."""
    order = np.argsort(blocks, kind="stable")
    block_ids, sizes = np.unique(blocks, return_counts=True)
    list_arrays = {
        name: Ragged(values[order], sizes).to_arrow()
        for name, values in entries.items()
    }
    return pa.record_batch({"block": block_ids} | list_arrays)


def _unpack_entries(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    return np.array([batch[name].flatten() for name in names], np.int64)


def _resolve_column_owners(
    columns: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct columns with their sole owner or ``_SHARED_OWNER``, and the replaced owners."""
    order = np.argsort(columns)
    columns, owners = columns[order], owners[order]
    starts = np.flatnonzero(np.diff(columns, prepend=~columns[:1]))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    resolved_owners = np.where(min_owners == max_owners, min_owners, _SHARED_OWNER)
    is_replaced = owners != np.repeat(
        resolved_owners, np.diff(starts, append=len(owners))
    )
    return np.array([columns[starts], resolved_owners]), owners[is_replaced]


def find_sharers(key_blocks: int, batches: Batches) -> Batches:
    """Yield set ``keys`` and their ``counts`` of shared columns for one block of columns.

    Buffered entries are merged whenever they double, so a frequent column takes no extra memory. A
    set duplicated across batches may be counted once per batch, which only defers its pruning.
    """
    buffered = [np.empty((2, 0), np.int64)]
    shared_keys = []
    capacity_left = 2 * _STEP_VALUES
    for batch in chain(batches, [None]):
        if batch is not None:
            is_known_shared = batch["columns"].is_null()
            shared_keys += [*_unpack_entries(batch.filter(is_known_shared), "owners")]
            buffered.append(
                _unpack_entries(
                    batch.filter(pc.invert(is_known_shared)), "columns", "owners"
                )
            )
            capacity_left -= buffered[-1].shape[1] + len(shared_keys[-1])
        if batch is None or capacity_left < 0:
            merged, replaced_owners = _resolve_column_owners(*np.hstack(buffered))
            keys, counts = np.unique(
                np.concatenate([replaced_owners, *shared_keys]), return_counts=True
            )
            yield _pack_entries(keys % key_blocks, keys=keys, counts=counts)
            buffered = [merged]
            shared_keys = []
            capacity_left = max(merged.shape[1], _STEP_VALUES)


def sum_by_key(batches: Batches) -> Batches:
    """Sum each set's count of ``shared`` leading columns for one block of keys."""
    totals = np.empty((2, 0), np.int64)
    for batch in batches:
        keys, counts = np.hstack([totals, _unpack_entries(batch, "keys", "counts")])
        keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.array([keys, np.bincount(inverse, counts).astype(np.int64)])
    yield pa.record_batch({"key": totals[0], "shared": totals[1]})


def deal_columns(blocks: int, batches: Batches) -> Batches:
    """Count column frequencies per ``strip`` of rows and partition them by column ``block``."""
    for batch in batches:
        for strip in batch["strip"].unique():
            (entries,) = _unpack_entries(
                batch.filter(pc.equal(batch["strip"], strip)), "columns"
            )
            columns, counts = np.unique(entries, return_counts=True)
            packed = _pack_entries(
                columns % blocks, columns=columns, counts=counts.astype(np.int32)
            )
            yield packed.append_column("strip", pa.repeat(strip, len(packed)))


def count_columns(block: pa.Table) -> pa.Table:
    """Return each strip's shared columns in one block, with their total row counts."""
    columns, counts = (Ragged.from_arrow(block[name]) for name in ("columns", "counts"))
    codes = pa.array(columns.values).dictionary_encode().indices.to_numpy()
    # Counts are only used to order the columns, so clamping the largest ones is safe.
    totals = np.minimum(np.bincount(codes, counts.values), 2**31 - 1).astype(
        np.int32
    )[codes]
    list_arrays = {"columns": columns, "counts": Ragged(totals, columns.sizes)}
    shared = {
        name: values.where(totals > 1).to_arrow()
        for name, values in list_arrays.items()
    }
    return pa.table({"strip": block["strip"]} | shared)


def _build_postings(rows: Ragged, width: int) -> Ragged:
    """Build an inverted index from each of ``width`` columns to the rows that contain it."""
    row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), rows.sizes)
    return Ragged(
        row_indices[np.argsort(rows.values)], np.bincount(rows.values, minlength=width)
    )


def _to_dense(postings: Ragged, n_rows: int) -> np.ndarray:
    dense = np.zeros((len(postings), n_rows), np.float32)
    dense[np.repeat(np.arange(len(postings)), postings.sizes), postings.values] = 1
    return dense


def _steps(columns: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    """Split columns into chunks that cost about ``_STEP_VALUES`` each."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // _STEP_VALUES)) + 1
    return np.split(columns, split_points) if len(columns) else []


def compute_overlaps(
    left: Ragged, right: Ragged, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairwise overlaps of two row blocks over ``width`` columns, per strip of ``left``.

    Rare columns increment the count of each row pair that contains them. The few frequent columns,
    typical of a group of near-duplicates, use dense matrix multiplication.
    """
    right_postings = _build_postings(right, width)
    for start in range(0, len(left), _STRIP_ROWS):
        strip = np.arange(start, min(start + _STRIP_ROWS, len(left)))
        left_postings = _build_postings(left.take(strip), width)
        overlaps = np.zeros((len(strip), len(right)), np.int64)
        pair_counts = left_postings.sizes * right_postings.sizes
        is_frequent = pair_counts * _DENSE_THRESHOLD > overlaps.size
        rare = np.flatnonzero(~is_frequent & (pair_counts > 0))
        frequent = np.flatnonzero(is_frequent)
        for columns in _steps(rare, pair_counts[rare]):
            left_rows = left_postings.take(columns)
            right_rows = right_postings.take(np.repeat(columns, left_rows.sizes))
            flat_indices = (
                np.repeat(left_rows.values * np.int64(len(right)), right_rows.sizes)
                + right_rows.values
            )
            overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
                overlaps.shape
            )
        for columns in _steps(frequent, np.full(len(frequent), sum(overlaps.shape))):
            left_dense = _to_dense(left_postings.take(columns), len(strip)).T
            overlaps += (
                left_dense @ _to_dense(right_postings.take(columns), len(right))
            ).astype(np.int64)
        yield strip, overlaps


@dataclass(frozen=True)
class JaccardMeasure:
    """Links texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(f"no usable measure of similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so bounds can be computed with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _sets(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's shingle set and its 128-bit digest as two int64 values."""
        sets = shingle_sets(texts, self.width)
        digests = b"".join(
            xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))
        )
        return sets, np.frombuffer(digests, np.int64).reshape(-1, 2).T

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, ``leading`` column count and set digest halves."""
        sets, digests = self._sets(texts)
        fields = [sets.sizes, self._leading(sets).sizes, *digests]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "leading", "key", "check"]
        )

    def expand(self, strip_bytes: int, batches: Batches) -> Batches:
        """Replace ``text`` with its ``columns``, keeping rows whose set digest matches ``key``.

        Rows that are read together form a ``strip``, identified by its first ``row``.
        """
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], strip_bytes):
                sets, (keys, _) = self._sets(batch["text"][chunk])
                columns = Ragged(sets.values.view(np.int64), sets.sizes).to_arrow()
                rows = (
                    batch[chunk]
                    .select(["row", "documents"])
                    .append_column("columns", columns)
                )
                if rows := rows.filter(keys == batch["key"][chunk].to_numpy()):
                    yield rows.append_column(
                        "strip", pa.repeat(rows["row"][0], len(rows))
                    )

    def keep_shared(self, strip: pa.Table, answers: pa.Table) -> pa.Table:
        """Keep only a strip's shared ``columns``, rarest first, and drop rows with too few.

        Rows with the same size and the same shared columns get the same ``kind``.
        """
        sets = Ragged.from_arrow(strip["columns"])
        columns, counts = (
            pc.list_flatten(answers[name]) for name in ("columns", "counts")
        )
        counts = counts.take(pc.index_in(sets.values, columns)).fill_null(0).to_numpy()
        shared = sets.where(counts > 0)
        sort_keys = (
            np.repeat(np.arange(len(sets)) << 32, shared.sizes) | counts[counts > 0]
        )
        shared = Ragged(
            shared.values[np.argsort(sort_keys, kind="stable")], shared.sizes
        )
        signatures = [
            xxhash.xxh3_128_digest(shared[i], n)
            for i, n in enumerate(sets.sizes.tolist())
        ]
        fields = {
            "n_shingles": sets.sizes,
            "columns": shared.to_arrow(),
            "kind": signatures,
        }
        numerator, denominator = self.ratio.as_integer_ratio()
        rows = pa.table({name: strip[name] for name in ("row", "documents")} | fields)
        return rows.filter(denominator * shared.sizes >= numerator * sets.sizes)

    @property
    def leading_share(self) -> float:
        """Fraction of columns to sample, sized to exceed a linked set's limit on unshared ones."""
        return min(1.5 * (1 - self.threshold) + 0.01, 1.0)

    def _leading(self, sets: Ragged) -> Ragged:
        return sets.where(
            sets.values <= np.uint64(int(Fraction(self.leading_share) * (2**64 - 1)))
        )

    def deal_leading_columns(self, blocks: int, batches: Batches) -> Batches:
        """Partition each text batch's leading columns and their owners by column ``block``.

        A column already shared within the batch is emitted once. Its owners are emitted without the
        column and partitioned by their own keys, so a frequent column does not cause skew.
        """
        for (texts,) in (batch.columns for batch in batches):
            entries = []
            for chunk in iter_text_slices(texts):
                sets, (keys, _) = self._sets(texts[chunk])
                keys, unique_indices = np.unique(keys, return_index=True)
                leading = self._leading(sets).take(unique_indices)
                entries.append(
                    [leading.values.view(np.int64), np.repeat(keys, leading.sizes)]
                )
            (columns, owners), shared_keys = _resolve_column_owners(*np.hstack(entries))
            yield _pack_entries(columns % blocks, columns=columns, owners=owners)
            known_shared = _pack_entries(shared_keys % blocks, owners=shared_keys)
            yield known_shared.add_column(
                1, "columns", pa.nulls(len(known_shared), known_shared["owners"].type)
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Multiply a block by itself or another block and return aggregated links, not pairs.

        For each linked ``row``, ``links`` is the total ``documents`` of its matches in this tile.
        All rows connected within the tile get the same ``root``.
        """
        ids, sizes, doc_counts, blocks, is_diagonal = (
            tile[name].to_numpy()
            for name in ("row", "n_shingles", "documents", "block", "at_home")
        )
        hashes = Ragged.from_arrow(tile["columns"])
        encoded = pa.array(hashes.values).dictionary_encode()
        rows = Ragged(encoded.indices.to_numpy(), hashes.sizes)
        left = np.flatnonzero(blocks == blocks[0])
        right = left if is_diagonal[0] else np.flatnonzero(blocks != blocks[0])

        numerator, denominator = self.ratio.as_integer_ratio()
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for strip, overlaps in compute_overlaps(
            rows.take(left), rows.take(right), len(encoded.dictionary)
        ):
            strip_rows = left[strip]
            is_linked = (numerator + denominator) * overlaps >= numerator * (
                sizes[strip_rows, None] + sizes[right]
            )
            if is_diagonal[0]:
                is_linked &= strip_rows[:, None] < right
            link_counts[strip_rows] += is_linked @ doc_counts[right]
            link_counts[right] += doc_counts[strip_rows] @ is_linked
            left_indices, right_indices = np.nonzero(is_linked)
            roots = union_roots(
                roots, np.array([strip_rows[left_indices], right[right_indices]])
            )
        return pa.table({"row": ids, "root": ids[roots], "links": link_counts}).filter(
            link_counts > 0
        )
