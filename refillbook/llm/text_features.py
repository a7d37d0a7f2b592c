"""Extract text classifier features: hashed words, structural statistics and metadata."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from refillbook.llm.factorization import SparseRows
from refillbook.llm.ragged import (
    Ragged,
    WordIndex,
    code_points,
    hash_ngrams,
    expand_spans,
    split_words,
    hash_texts,
)
from refillbook.llm.tasks import sum_over_sections

# Statistics range from 0 to 1 and are encoded piecewise linearly, one feature per knot interval.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.55, 0.7, 0.85, 1])
_NUM_STATISTICS = 17
_STATISTIC_VALUE = 0.5
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 15
_METADATA_OFFSET = 1 + _NUM_STATISTICS * (len(_KNOTS) - 1)
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
FEATURE_COUNT = _WORD_OFFSET + _WORD_BUCKETS

_SENTENCE_ENDS = ".!?。！？"
_PROSE_MARKS = ".,;:'\"()-’、。"
_SMALL, _CAPITAL, _DIGIT, _PROSE_MARK, _SYMBOL, _SPACE = range(6)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if character in _PROSE_MARKS:
        return _PROSE_MARK
    return {"N": _DIGIT, "Z": _SPACE}.get(category[0], _SYMBOL)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(rows: Ragged) -> np.ndarray:
    return _safe_ratio(rows.sizes - rows.distinct().sizes, rows.sizes)


def _count_character_classes(words: pa.Array) -> np.ndarray:
    points = code_points(words)
    counts = np.bincount(points.values)
    class_lookup = np.zeros(len(counts), np.int8)
    class_lookup[counts > 0] = [
        _classify_character(chr(point)) for point in np.flatnonzero(counts)
    ]
    char_classes = class_lookup[points.values]
    return np.array(
        [points.sums(char_classes == char_class) for char_class in range(_SPACE)]
    )


def _spelling_counts(words: WordIndex) -> np.ndarray:
    """Count per text: all characters, four character classes, and words matching four checks."""
    vocab, texts = words
    lower, upper, *other_counts = sum_over_sections(
        _count_character_classes, vocab, whole_words=False
    )
    lengths = pc.utf8_length(vocab).to_numpy()
    last_chars = pc.utf8_slice_codeunits(vocab, -1)
    word_flags = [
        lower + upper == 0,
        (lower > 0) & (lengths <= 3),
        lengths > 15,
        np.array(pc.is_in(last_chars, pa.array(_SENTENCE_ENDS))),
    ]
    word_stats = [lengths, upper, *other_counts, *word_flags]
    return np.array([texts.sums(stat[texts.values]) for stat in word_stats])


def _extract_word_features(texts: pa.Array) -> tuple[Ragged, list[np.ndarray]]:
    """Return the lowercased word hashes and the spelling statistics of each text."""
    hashes = []

    def hash_and_count(sections: pa.Array) -> np.ndarray:
        words = split_words(sections)
        hashes.append(hash_texts(pc.utf8_lower(words.distinct))[words.texts.values])
        return np.vstack([words.texts.sizes, _spelling_counts(words)])

    num_words, num_chars, *counts = sum_over_sections(hash_and_count, texts)
    ratios = [*_safe_ratio(counts[:4], num_chars), *_safe_ratio(counts[4:], num_words)]
    return Ragged(np.concatenate(hashes), num_words), [
        _safe_ratio(num_chars, num_words) / 16,
        *ratios,
    ]


def _repetition_statistics(hashes: Ragged) -> list[np.ndarray]:
    bags, counts = hashes.tally()
    return [
        np.log1p(hashes.sizes) / 10,
        _safe_ratio(bags.sizes, hashes.sizes),
        _safe_ratio(np.sqrt(bags.sums(counts * (counts - 1))), hashes.sizes),
        *[_duplicate_ratio(hash_ngrams(hashes, n)) for n in (2, 6)],
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    line_ids = trimmed.dictionary_encode().indices
    lengths = pc.utf8_length(trimmed).to_numpy()
    lines = Ragged(line_ids.to_numpy(), raw_lines.value_lengths().to_numpy()).where(
        lengths > 0
    )
    lengths = lengths[lengths > 0]
    return [
        np.log1p(_safe_ratio(lines.sums(lengths), lines.sizes)) / 10,
        _safe_ratio(lines.sums(lengths < 30), lines.sizes),
        _duplicate_ratio(lines),
    ]


def _hstack_ragged(parts: list[Ragged], dtype: type) -> Ragged:
    sizes = sum(part.sizes for part in parts)
    stacked = Ragged(np.empty(sizes.sum(), dtype), sizes)
    offsets = 0
    for part in parts:
        stacked.values[expand_spans(stacked.starts + offsets, part.sizes)] = part.values
        offsets = offsets + part.sizes
    return stacked


def extract_text_features(texts: pa.Array, metadata: Ragged) -> SparseRows:
    """Build a sparse feature vector from each text and its row of hashed metadata values.

    Feature 0 is the bias term and is always 1. A word bucket's value is the square root of its
    relative frequency, which normalizes for text length.
    """
    hashes, spelling = _extract_word_features(texts)
    statistics = np.stack(
        [*spelling, *_repetition_statistics(hashes), *_line_statistics(texts)], 1
    )
    encoded = np.clip((statistics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    dense = np.insert(
        _STATISTIC_VALUE * encoded.reshape(len(texts), _METADATA_OFFSET - 1), 0, 1, 1
    )
    dense_rows, dense_cols = np.nonzero(dense)
    bags, counts = Ragged(
        (hashes.values % _WORD_BUCKETS).astype(np.int32), hashes.sizes
    ).tally()

    sizes = [np.count_nonzero(dense, axis=1), metadata.sizes, bags.sizes]
    indices = [
        dense_cols,
        _METADATA_OFFSET + metadata.values % _METADATA_BUCKETS,
        _WORD_OFFSET + bags.values,
    ]
    values = [
        dense[dense_rows, dense_cols],
        np.full(len(metadata.values), _STATISTIC_VALUE),
        np.sqrt(counts / np.repeat(hashes.sizes, bags.sizes)),
    ]
    return SparseRows(
        _hstack_ragged(list(map(Ragged, indices, sizes)), np.int32),
        _hstack_ragged(list(map(Ragged, values, sizes)), np.float32),
    )
