"""Convert texts to sets of hashed word n-grams (shingles)."""

import pyarrow as pa
import pyarrow.compute as pc

from refillbook.llm.ragged import Ragged, hash_ngrams, split_words, hash_texts
from refillbook.llm.tasks import map_sections


def _hash_words(texts: pa.Array) -> Ragged:
    vocabulary, word_ids = split_words(pc.ascii_lower(texts))
    return Ragged(hash_texts(vocabulary)[word_ids.values], word_ids.sizes)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing."""
    return hash_ngrams(map_sections(_hash_words, texts), width).distinct()
