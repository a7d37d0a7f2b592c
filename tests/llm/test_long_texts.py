"""Tests that processing long texts in sections gives identical results with bounded memory."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from refillbook.llm import tasks
from refillbook.llm.language import LanguageModel, predict_languages
from refillbook.llm.minmax import SimilarityConfig
from refillbook.llm.queries import TOKENIZER_FILE
from refillbook.llm.ragged import Ragged
from refillbook.llm.shingles import shingle_sets
from refillbook.llm.text_features import extract_text_features
from refillbook.llm.tokens import TextEncoder, WordEncoder
from tests.llm.corpus import junk, prose, words_of


def features(texts):
    return extract_text_features(
        texts, Ragged(np.zeros(len(texts), np.int64), np.ones(len(texts)))
    )


def languages(texts):
    sizes = np.array([2, 2])
    model = LanguageModel(
        ["a", "b"], Ragged(np.arange(4), sizes), Ragged(np.ones(4), sizes)
    )
    return predict_languages(model, texts, 2.0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é\n😀", max_size=60), min_size=1),
    st.integers(8, 20),
    st.booleans(),
)
def test_sections_concatenate_to_original_text(texts, section_bytes, whole_words):
    sections, counts = tasks.split_into_sections(
        pa.array(["skipped", *texts])[1:], section_bytes, whole_words
    )
    sections_by_text = Ragged(
        np.array(pc.ascii_lower(sections).to_pylist(), object), counts
    )
    for i, text in enumerate(texts):
        assert "".join(sections_by_text[i]) == text
        if whole_words:
            assert sum(map(words_of, sections_by_text[i]), []) == words_of(text)
        else:
            assert all(
                len(section.encode()) <= section_bytes
                for section in sections_by_text[i]
            )


def test_results_are_independent_of_section_boundaries(monkeypatch, tokenizer_dir):
    texts = pa.array(
        [prose(1, 300, "east") + "\n" + junk(1, 200), "", "x" * 500 + " y!"]
    )
    tokenizer_json = (tokenizer_dir / TOKENIZER_FILE).read_text()
    expected = features(texts)
    monkeypatch.setattr(tasks, "SLICE_BYTES", 64)
    monkeypatch.setattr(WordEncoder, "slice_bytes", 64)
    assert [part.to_arrow() for part in features(texts)] == [
        part.to_arrow() for part in expected
    ]
    word_encoded, text_encoded = (
        encoder_cls(tokenizer_json).encode(texts)
        for encoder_cls in (WordEncoder, TextEncoder)
    )
    assert word_encoded.to_arrow() == text_encoded.to_arrow()


@pytest.fixture(
    scope="module",
    params=[
        (WordEncoder, TOKENIZER_FILE),
        (TextEncoder, TOKENIZER_FILE),
        (TextEncoder, "byte_bpe_50k.json"),
    ],
    ids=["by word", "word ends", "bytes"],
)
def encoders(request, tokenizer_dir):
    """Return a small-window encoder and a reference function that encodes a text in one call."""
    encoder_cls, filename = request.param
    tokenizer_json = (tokenizer_dir / filename).read_text()
    encoder = encoder_cls(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder.window_chars, encoder.slice_bytes = 128, 1024
    return (
        encoder,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


FRAGMENTS = [*"aet7=!' \n薬。😀İΣ\u0301\u3000", "ing", "'ll", "ha", "<|endoftext|>"]
FRAGMENT_RUNS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 150])
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(FRAGMENT_RUNS, min_size=20, max_size=120))
def test_windowed_encoding_matches_full_text_encoding(encoders, runs):
    encoder, reference_encode = encoders
    text = "".join(fragment * repeats for fragment, repeats in runs)
    token_ids = encoder.encode(pa.array([text, "", text[::-1]])).to_arrow()
    assert token_ids.to_pylist() == [
        reference_encode(text),
        [],
        reference_encode(text[::-1]),
    ]


@pytest.mark.parametrize("alphabet", ["a", "abcdefgh", "薬局で待つ。", "aZ09+/"])
def test_oversized_words_are_split_before_tokenizing(encoders, monkeypatch, alphabet):
    encoder, reference_encode = encoders
    text = "".join(np.random.default_rng(0).choice(list(alphabet), 50_000)) + "\nend"
    tokenizer = Mock(wraps=encoder.tokenizer, model=encoder.tokenizer.model)
    monkeypatch.setattr(encoder, "tokenizer", tokenizer)
    assert encoder.encode(pa.array([text])).values.tolist() == reference_encode(text)
    tokenizer.encode_batch_fast.assert_not_called()
    assert max(len(call.args[0]) for call in tokenizer.encode.call_args_list) < 1000


def test_shingles_span_section_boundaries():
    words = [f"w{number}" for number in range(400_000)]
    shingles = shingle_sets(pa.array([" ".join(words), "\t\t".join(words)]), 5)
    assert (
        shingles.sizes.tolist() == [len(words) - 4] * 2
        and (shingles[0] == shingles[1]).all()
    )


@pytest.mark.parametrize("word_length", [7, 20 << 20])
@pytest.mark.parametrize("kernel", [languages, features, SimilarityConfig().sketch])
def test_peak_memory_is_bounded_for_20_mb_text(kernel, word_length):
    letters = np.random.default_rng(0).integers(ord("a"), ord("i"), 20 << 20, np.uint8)
    letters[::word_length] = ord(" ")
    texts = pa.array([letters.tobytes()], pa.string())
    tracemalloc.start()
    try:
        kernel(texts)
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
