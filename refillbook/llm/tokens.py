"""Tokenize documents and split them into pieces that each fit in one training sequence."""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE

from refillbook.llm.ragged import Ragged, as_list, expand_spans, split_words
from refillbook.llm.tasks import (
    map_sections,
    prepare_text_tasks,
    sanitize_text,
    iter_text_slices,
)

TOKEN_TYPE = np.dtype("<u4")

_MAX_CACHED_TOKENS = 2_500_000
_WORDS_PER_CALL = 256


class _Tokens(NamedTuple):
    """Token ids for a span of text, with each token's character offset in the full text."""

    ids: np.ndarray
    places: np.ndarray

    def between(self, start: int, stop: int) -> "_Tokens":
        span = slice(*np.searchsorted(self.places, [start, stop]))
        return _Tokens(self.ids[span], self.places[span])


class TextEncoder:
    """Encodes each text as a whole, which is correct for any tokenizer.

    Tokenizing takes about 100 times the text's size in memory, so BPE encodes long texts in
    overlapping windows. A token sequence is the BPE encoding of its text if that holds for every
    adjacent pair of tokens, so windows that agree on their overlap can be merged there.
    """

    slice_bytes = 256 << 10
    window_chars = 1 << 15

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _window(self, text: str, start: int, stop: int) -> _Tokens:
        encoding = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        offsets = np.array([begin for begin, _ in encoding.offsets], np.int64)
        return _Tokens(np.array(encoding.ids, TOKEN_TYPE), start + offsets)

    def _by_windows(self, text: str, width: int) -> list[np.ndarray] | None:
        """Return the token ids in consecutive parts, or None if two windows can't be merged."""
        margin = max(width // 64, 16)
        parts, consumed, window = [], 0, self._window(text, 0, width)
        for stop in range(width, len(text), width):
            boundary = stop - 2 * margin
            # Start on a token boundary to keep windows aligned within runs of a repeated character.
            start = window.between(consumed, boundary - margin).places.max(
                initial=consumed
            )
            next_window = self._window(text, start, stop + width)
            left, right = (
                w.between(boundary, boundary + margin) for w in (window, next_window)
            )
            if not len(left.ids) or not all(map(np.array_equal, left, right)):
                return None
            parts.append(window.between(consumed, boundary).ids)
            consumed, window = boundary, next_window
        return [*parts, window.between(consumed, len(text) + 1).ids]

    def _in_parts(self, text: str) -> list[np.ndarray]:
        width = self.window_chars
        while width < len(text) and isinstance(self.tokenizer.model, BPE):
            if parts := self._by_windows(text, width):
                return parts
            width *= 4
        # Encode one text per call; a larger batch would make every task use all of the cores.
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_TYPE)]

    def _encode_each(self, texts: list[str]) -> Ragged:
        parts_by_text = [self._in_parts(text) for text in texts]
        sizes = np.array([sum(map(len, parts)) for parts in parts_by_text], np.int64)
        ids = [part for parts in parts_by_text for part in parts]
        return Ragged(np.concatenate([np.empty(0, TOKEN_TYPE), *ids]), sizes)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._encode_each(as_list(texts))


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, which is correct for tokenizers that drop whitespace.

    Caches the first words it sees, since frequent words show up early.
    """

    slice_bytes = 2 << 20

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._separator = self.tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode_each([])

    def _encode_words(self, words: list[str]) -> Ragged:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = [
            "\n".join([*words[i : i + _WORDS_PER_CALL], ""]) for i in batch_starts
        ]
        ids = self._encode_each(batches).values
        is_separator = ids == self._separator
        return Ragged(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return map_sections(self._encode_sections, texts, self.slice_bytes)

    def _encode_sections(self, sections: pa.Array) -> Ragged:
        if pc.binary_length(sections).to_numpy().max(initial=0) > self.slice_bytes:
            # Only a huge word makes a section this long, and it isn't worth caching.
            return self._encode_each(
                [text.replace("\n", " ") for text in as_list(sections)]
            )
        vocab, word_indices = split_words(sections)
        matches = pc.index_in(self._words, vocab).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocab), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = vocab.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        cached = self._ids
        new = self._encode_words(as_list(new_words))
        merged = Ragged(
            np.append(cached.values, new.values), np.append(cached.sizes, new.sizes)
        )
        if len(merged.values) <= _MAX_CACHED_TOKENS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), merged
        word_tokens = merged.take(cache_indices[word_indices.values])
        return Ragged(word_tokens.values, word_indices.sums(word_tokens.sizes))


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return this worker process's encoder, cached across tasks."""
    return (WordEncoder if by_word else TextEncoder)(definition)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Ragged, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, tokens.starts + tokens.sizes, eos_id)
    piece_counts = tokens.sizes // capacity + 1
    doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
    piece = expand_spans(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(tokens.sizes[doc_indices] + 1 - piece * capacity, capacity)
    offsets = np.append(0, np.cumsum(lengths)) * TOKEN_TYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(piece), buffers).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32). ``tokenizer_file`` is a definition for the
    ``tokenizers`` library and is only needed on the driver. ``by_word`` is several times faster,
    and produces the same ids for a tokenizer that drops whitespace.

    A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are encoded
    like any other, extra columns are ignored, and an empty input produces no rows.
    """
    prepare_text_tasks(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _get_encoder(definition.value, by_word)
            for part in iter_text_slices(batch["text"], encoder.slice_bytes):
                tokens = encoder.encode(batch["text"][part])
                yield _split_into_pieces(
                    batch["doc_id"][part], tokens, eos_id, capacity
                )

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
