"""Count words and characters in a single pass of a finite-state transducer over UTF-8 bytes.

Two lookup tables, indexed by state and byte, hold the next state and the output flags. The spans
between word-start and word-end flags are inserted into a hash table to count distinct words.
No text is decoded and no word is copied.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from refillbook.llm.ragged import Ragged, fold_hash, expand_spans

COUNT_COLUMNS = ("words", "distinct_words", "code_points", "capitals", "symbols")
WINDOW_BYTES = 1 << 18

# States: between words, or inside a word with 0 to 3 UTF-8 continuation bytes remaining.
_BETWEEN, _INSIDE, _STATES = 0, 1, 5
# Output flags, one bit each.
_WORD_START = 1
_WORD_END = 2
_CODE_POINT = 4
_CAPITAL = 8
_SYMBOL = 16

_WHITE_SPACE = b" \t\n\v\f\r"
_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)


def _step(state: int, byte: int, symbols: bytes) -> tuple[int, int]:
    """Return the next state and the output flags for one byte."""
    if state > _INSIDE and byte >> 6 == 0b10:
        return state - 1, 0
    flags = (
        _CODE_POINT | _CAPITAL * bytes([byte]).isupper() | _SYMBOL * (byte in symbols)
    )
    if byte in _WHITE_SPACE:
        return _BETWEEN, flags | _WORD_END * (state != _BETWEEN)
    continuation_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
    return _INSIDE + continuation_bytes, flags | _WORD_START * (state == _BETWEEN)


class SpanTable:
    """A linear-probing hash table of the distinct byte spans of each text in a buffer.

    Hash matches are confirmed by comparing bytes, so fewer ``hash_bits`` cause more collisions
    but never change the counts. The buffer must end with seven bytes of padding.
    """

    def __init__(self, data: np.ndarray, hash_bits: int = 32):
        self._limb_at = np.ndarray(len(data) - _LIMB_BYTES + 1, "<u8", data, strides=1)
        self._hash_shift = np.uint64(64 - hash_bits)
        self._slots = np.full(1, -1, np.int32)
        # One column per span: text index, start, length and hash.
        self._entries = np.empty((4, 0), np.uint32)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each distinct span belongs to."""
        return self._entries[0]

    def insert(
        self, texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Insert spans, skipping duplicates within the same text."""
        num_existing = self._entries.shape[1]
        new_entries = [texts, starts, lengths, self._hashes(texts, starts, lengths)]
        self._entries = np.hstack([self._entries, np.array(new_entries, np.uint32)])
        total = self._entries.shape[1]
        if 2 * total > len(self._slots):
            self._slots = np.full(2 << total.bit_length(), -1, np.int32)
            for offset in range(0, num_existing, WINDOW_BYTES):
                self._settle(
                    np.arange(offset, min(offset + WINDOW_BYTES, num_existing))
                )
        claimed_slots = self._settle(np.arange(num_existing, total))
        new_indices = num_existing + np.arange(len(claimed_slots))
        self._entries[:, new_indices] = self._entries[:, self._slots[claimed_slots]]
        self._entries = self._entries[:, : num_existing + len(claimed_slots)]
        self._slots[claimed_slots] = new_indices

    def _settle(self, pending: np.ndarray) -> np.ndarray:
        """Probe until each entry claims a slot or finds a duplicate; return the claimed slots."""
        slot_mask = len(self._slots) - 1
        slots = self._entries[3, pending].astype(np.int64) & slot_mask
        claimed_slots = [slots[:0]]
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            occupants = self._slots[slots]
            collided = occupants != pending
            claimed_slots.append(slots[~collided])
            collided[collided] = ~self._same(pending[collided], occupants[collided])
            pending = pending[collided]
            slots = (slots[collided] + 1) & slot_mask
        return np.concatenate(claimed_slots)

    def _same(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        texts, starts, lengths, hashes = self._entries
        equal = hashes[left] == hashes[right]
        equal &= (texts[left] == texts[right]) & (lengths[left] == lengths[right])
        lhs, rhs = (
            self._limbs(starts[idx[equal]], lengths[idx[equal]])
            for idx in (left, right)
        )
        equal[equal] = lhs.sums(lhs.values != rhs.values) == 0
        return equal

    def _limbs(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Pack the bytes of each span into 64-bit integers (limbs), zero-padding the last one."""
        sizes = (lengths.astype(np.int64) + _LIMB_BYTES - 1) // _LIMB_BYTES
        offsets = _LIMB_BYTES * expand_spans(np.zeros_like(sizes), sizes)
        masks = _LIMB_MASKS[
            np.minimum(np.repeat(lengths, sizes) - offsets, _LIMB_BYTES)
        ]
        return Ragged(self._limb_at[np.repeat(starts, sizes) + offsets] & masks, sizes)

    def _hashes(
        self, texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        limbs = self._limbs(starts, lengths)
        positions = expand_spans(np.ones_like(limbs.sizes), limbs.sizes).view(np.uint64)
        mixed = fold_hash(fold_hash(limbs.values, positions), positions).view(np.int64)
        text_seeds = fold_hash(texts.astype(np.uint64), np.uint64(0))
        return (
            fold_hash(limbs.sums(mixed).view(np.uint64), text_seeds) >> self._hash_shift
        )


class Transducer:
    """Counts words (split on ASCII whitespace), code points, A-Z and given ASCII ``symbols``."""

    def __init__(
        self, symbols: str, window_bytes: int = WINDOW_BYTES, hash_bits: int = 32
    ):
        symbol_bytes = symbols.encode("ascii")
        steps = [
            _step(state, byte, symbol_bytes)
            for state in range(_STATES)
            for byte in range(256)
        ]
        self._next, self._signals = (
            np.array(steps, np.uint8).T.reshape(2, _STATES, 256).copy()
        )
        self._needs_state = (self._next != self._next[_BETWEEN]).any(axis=0)
        self._window_bytes = window_bytes
        self._hash_bits = hash_bits

    def _run(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and the output flags of each window of bytes.

        Only a continuation byte's transition depends on the current state. All other bytes in a
        window are resolved in one vectorized lookup, and continuation bytes within three more.
        """
        state = _BETWEEN
        for offset in range(0, len(data), self._window_bytes):
            window = data[offset : offset + self._window_bytes]
            states = np.insert(self._next[_BETWEEN].take(window), 0, state)
            unresolved = np.flatnonzero(self._needs_state.take(window))
            for _ in range(_STATES - _INSIDE - 1):
                states[unresolved + 1] = self._next[
                    states[unresolved], window[unresolved]
                ]
            yield offset, self._signals.take(
                states[:-1].astype(np.uint16) << 8 | window
            )
            state = states[-1]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Compute ``COUNT_COLUMNS`` per text. Only distinct words are retained across windows."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        ends = np.cumsum(pc.binary_length(terminated).to_numpy(), dtype=np.int64)
        data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, ends.max(initial=0)
        )
        table = SpanTable(np.pad(data, (0, _LIMB_BYTES)), self._hash_bits)
        counts = {name: np.zeros(len(texts), np.int64) for name in COUNT_COLUMNS}
        flag_by_column = {
            "code_points": _CODE_POINT,
            "capitals": _CAPITAL,
            "symbols": _SYMBOL,
        }

        pending_start = np.empty(0, np.int64)
        for offset, flags in self._run(data):
            terminators = (
                ends[(offset < ends) & (ends <= offset + len(flags))] - offset - 1
            )
            flags[terminators] &= _WORD_END
            by_text = Ragged(
                flags, np.diff(np.clip(ends - offset, 0, len(flags)), prepend=0)
            )
            for name, flag in flag_by_column.items():
                counts[name] += by_text.sums(flags & flag > 0)

            starts = np.append(
                pending_start, offset + np.flatnonzero(flags & _WORD_START > 0)
            )
            stops = offset + np.flatnonzero(flags & _WORD_END > 0)
            starts, pending_start = np.split(starts, [len(stops)])
            word_counts = np.diff(np.searchsorted(stops, ends), prepend=0)
            counts["words"] += word_counts
            table.insert(
                np.repeat(np.arange(len(texts)), word_counts), starts, stops - starts
            )

        counts["distinct_words"] += np.bincount(table.texts, minlength=len(texts))
        return pa.StructArray.from_arrays(list(counts.values()), COUNT_COLUMNS)
