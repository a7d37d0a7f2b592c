"""Identify the languages in each document, and their shares, with a mixture of n-gram models.

Each word is assumed to come from a single language. Expectation-maximisation (EM) estimates the
mixture weights (shares) that maximise a document's likelihood, and a language is added to the
document's set only if it improves that likelihood by more than a penalty (based on Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents", 2014).
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillbook.llm.ragged import HASH_MULTIPLIER, Ragged, code_points, split_words
from refillbook.llm.tasks import (
    SLICE_BYTES,
    prepare_text_tasks,
    sanitize_text,
    make_text_udf,
    split_into_sections,
    iter_text_slices,
)

UNDETERMINED = "und"
# Longer texts are split into sections of this size, each with its own language set.
SECTION_BYTES = 128 << 10
# Convergence tolerance: the largest allowed gap between a fitted log-likelihood and its maximum.
TOLERANCE = 1e-3

Fit = tuple[np.ndarray, np.ndarray]

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_OPEN_COUNTERS = 32
_MIN_SHARE = 1e-12
# Smoothing: the assumed fraction of n-grams, and of whole words, borrowed from other languages.
_BORROWED_NGRAMS = 0.01
_BORROWED_WORDS = 0.02
# Some scripts have no spaces, so longer runs of letters count as one word per this many bytes.
_WORD_BYTES = 16
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Hashed character n-grams and their log-odds for each language.

    The odds are relative to a language that lacks the n-gram, so unseen n-grams need no storage.
    """

    languages: list[str]
    ngrams: Ragged
    log_odds: Ragged


class _WordNgrams(NamedTuple):
    """Letter and end-of-word positions, with the n-grams of each order that end at them.

    ``weight`` is each word's effective word count, or 0 if it has no letters.
    """

    places: Ragged
    ngrams: list[np.ndarray]
    weight: np.ndarray


def _hash_word_ngrams(words: pa.Array) -> _WordNgrams:
    """Hash each word's lowercased n-grams. Anything but a letter or mark is a word boundary."""
    points = code_points(words)
    point_counts = np.bincount(points.values)
    lowered = np.zeros(len(point_counts), np.uint64)
    letter_bytes = np.zeros(len(point_counts), np.int8)
    for point in np.flatnonzero(point_counts):
        category = unicodedata.category(chr(point))[0]
        lowered[point] = ord(chr(point).lower()[0]) if category in "LM" else 0
        letter_bytes[point] = len(chr(point).encode()) if category == "L" else 0

    symbols = lowered[points.values]
    in_word = np.roll(symbols, 1) > 0
    is_ngram_end = in_word | (symbols > 0)
    ngrams, hashes = [], np.zeros_like(symbols)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = (
            np.roll(hashes, 1) * in_word + symbols * _MAX_NGRAM_ORDER + (order + 1)
        ) * HASH_MULTIPLIER
        ngrams.append(
            (hashes[is_ngram_end] >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp)
        )
    word_bytes = points.sums(letter_bytes[points.values])
    return _WordNgrams(
        points.where(is_ngram_end),
        ngrams,
        np.maximum(word_bytes > 0, word_bytes / _WORD_BYTES),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, flushing the least recently used counter if too many are open."""
    counters: dict[str, np.ndarray] = {}

    def flush_counter(language: str) -> pa.RecordBatch:
        counts = counters.pop(language)
        buckets = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(buckets))
        return pa.record_batch(
            {"lang": labels, "ngram": buckets, "uses": counts[buckets]}
        )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            counts = (
                counters.pop(language)
                if language in counters
                else np.zeros(_NUM_BUCKETS)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            sections, _ = split_into_sections(texts, SECTION_BYTES)
            for text_slice in iter_text_slices(sections):
                words = split_words(sections[text_slice])
                word_ngrams = _hash_word_ngrams(words.distinct)
                word_counts = np.bincount(
                    words.texts.values, minlength=len(words.distinct)
                )
                weights = np.repeat(word_counts.astype(float), word_ngrams.places.sizes)
                for ngrams in word_ngrams.ngrams:
                    counts += np.bincount(ngrams, weights, _NUM_BUCKETS)
            counters[language] = counts
            if len(counters) > _MAX_OPEN_COUNTERS:
                yield flush_counter(next(iter(counters)))
    yield from map(flush_counter, list(counters))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a character n-gram model on ``text`` labelled by ``lang``, for any number of labels.

    Rows with a null language or no letters contribute nothing, and duplicate rows are counted each
    time. The model uses eight bytes per n-gram seen in a language, so at most two megabytes per
    language regardless of corpus size. Empty input returns a model with no languages.
    """
    prepare_text_tasks(docs.sparkSession)
    counts_table = (
        docs.filter(F.col("lang").isNotNull())
        .select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(_count_ngrams, "lang string, ngram int, uses double")
        .groupBy("lang", "ngram")
        .agg(F.sum("uses").cast("float").alias("uses"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("ngram", "uses")).alias("seen"))
        .select("lang", "seen.ngram", "seen.uses")
        .toArrow()
        .sort_by("lang")
    )
    ngrams, counts = (
        Ragged.from_arrow(counts_table[name]) for name in ("ngram", "uses")
    )
    probs = counts.values / np.repeat(
        counts.sums(counts.values.astype(float)), counts.sizes
    )
    background = (
        _BORROWED_NGRAMS
        * np.bincount(ngrams.values, probs)[ngrams.values]
        / max(len(counts), 1)
    )
    log_odds = np.log1p((1 - _BORROWED_NGRAMS) * probs / background).astype(np.float32)
    return LanguageModel(
        counts_table["lang"].to_pylist(), ngrams, Ragged(log_odds, counts.sizes)
    )


def _word_likelihoods(model: LanguageModel, word_ngrams: _WordNgrams) -> np.ndarray:
    """Return a (language, word) matrix of likelihoods, up to a factor common to all languages."""
    log_likelihoods = np.empty((len(model.languages), len(word_ngrams.weight)))
    lookup = np.zeros(_NUM_BUCKETS, np.float32)
    for language in range(len(log_likelihoods)):
        lookup[model.ngrams[language]] = model.log_odds[language]
        position_scores = sum(lookup[ngrams] for ngrams in word_ngrams.ngrams)
        # The sum counts each character once per n-gram order, so divide by the number of orders.
        log_likelihoods[language] = (
            word_ngrams.places.sums(position_scores) / _MAX_NGRAM_ORDER
        )
        lookup[model.ngrams[language]] = 0
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return (1 - _BORROWED_WORDS) * likelihoods + _BORROWED_WORDS * likelihoods.mean(
        axis=0
    )


def _expectation_step(
    likelihoods: np.ndarray, uses: Ragged, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihoods under ``shares`` and the EM update factors for those shares."""
    mixture = np.einsum("lw,lw->w", np.repeat(shares, uses.sizes, axis=1), likelihoods)
    factors = uses.sums(likelihoods * (uses.values / mixture)) / uses.sums(uses.values)
    return uses.sums(uses.values * np.log(mixture)), factors * (shares > 0)


def fit_mixture_weights(
    likelihoods: np.ndarray,
    uses: Ragged,
    start: np.ndarray,
    threshold: np.ndarray | float = -np.inf,
) -> Fit:
    """Run EM on a batch of documents and return their shares and log-likelihoods.

    ``uses`` holds one row of word counts per document, and ``likelihoods`` has one column per
    count. Languages with an initial share of zero in ``start`` stay excluded.

    The log of a step's largest update factor bounds the remaining average gain per word. A document
    stops iterating once its possible gain is below ``TOLERANCE`` or can't lift its log-likelihood
    above ``threshold``. EM converges slowly between similar languages, so the step size grows for
    as long as the likelihood improves.
    """
    shares = start / start.sum(axis=0)
    log_lik, factors = _expectation_step(likelihoods, uses, shares)
    num_words = uses.sums(uses.values)
    step_size = np.ones(len(uses))
    rows = np.arange(len(uses))
    while True:
        max_gain = num_words * np.log(factors.max(axis=0))
        is_active = ((max_gain > TOLERANCE) & (log_lik + max_gain > threshold))[rows]
        if not is_active.any():
            return shares, log_lik
        if not is_active.all():
            likelihoods = likelihoods.compress(np.repeat(is_active, uses.sizes), axis=1)
            uses, rows = uses.take(is_active), rows[is_active]
        updated = (
            shares[:, rows]
            * (factors[:, rows] / factors[:, rows].max(axis=0)) ** step_size[rows]
        )
        next_shares = np.maximum(
            updated / updated.sum(axis=0), _MIN_SHARE * (start[:, rows] > 0)
        )
        next_log_lik, next_factors = _expectation_step(likelihoods, uses, next_shares)
        accepted = (next_log_lik > log_lik[rows]) | (step_size[rows] == 1)
        for current, proposed in (
            (shares, next_shares),
            (log_lik, next_log_lik),
            (factors, next_factors),
        ):
            current[..., rows[accepted]] = proposed[..., accepted]
        step_size[rows] = np.where(
            accepted, 2 * step_size[rows], np.maximum(step_size[rows] / 4, 1)
        )


class _LanguageSetSearch:
    """Track each document's best set so far: ``shares`` and penalised log-likelihood ``value``."""

    def __init__(self, likelihoods: np.ndarray, uses: Ragged, penalty: float):
        self.likelihoods, self.uses = likelihoods, uses
        self.cost = penalty * np.log1p(uses.sums(uses.values))
        single_log_lik = uses.sums(uses.values * np.log(likelihoods))
        self.languages = np.arange(len(single_log_lik))[:, None]
        self.shares = 1.0 * (self.languages == single_log_lik.argmax(axis=0))
        self.value = single_log_lik.max(axis=0)

    def fit(
        self, doc_mask: np.ndarray, lang_sets: np.ndarray, set_size: np.ndarray | int
    ) -> Fit:
        """Fit the selected documents' sets while ``set_size`` languages could beat the best set."""
        shares = np.zeros(lang_sets.shape)
        log_lik = np.full(len(doc_mask), -np.inf)
        if doc_mask.any():
            lang_mask = lang_sets[:, doc_mask].any(axis=1)
            cells = np.ix_(lang_mask, doc_mask)
            word_mask = np.repeat(doc_mask, self.uses.sizes)
            shares[cells], log_lik[doc_mask] = fit_mixture_weights(
                self.likelihoods[lang_mask].compress(word_mask, axis=1),
                self.uses.take(doc_mask),
                1.0 * lang_sets[cells],
                (self.value + (set_size - 1) * self.cost)[doc_mask],
            )
        return shares, log_lik

    def attempt(
        self, doc_mask: np.ndarray, lang_sets: np.ndarray, spare: int = 0
    ) -> Fit:
        """Fit candidate sets, which may later drop ``spare`` languages, and keep improvements."""
        set_size = lang_sets.sum(axis=0)
        shares, log_lik = self.fit(doc_mask, lang_sets, set_size - spare)
        score = log_lik - (set_size - 1) * self.cost
        is_better = score > self.value + TOLERANCE
        self.shares[:, is_better], self.value[is_better] = (
            shares[:, is_better],
            score[is_better],
        )
        return shares, log_lik

    def reconsider(self, doc_mask: np.ndarray, language: int) -> None:
        """Try removing a language, adding it, or swapping it for the one it displaces most."""
        prev_shares = self.shares.copy()
        lang_mask = self.languages == language
        lang_sets = prev_shares > 0
        has_language = prev_shares[language] > 0
        prev_log_lik = self.value + (lang_sets.sum(axis=0) - 1) * self.cost
        self.attempt(
            doc_mask & has_language & (lang_sets.sum(axis=0) > 1),
            lang_sets & ~lang_mask,
        )
        shares, log_lik = self.attempt(
            doc_mask & ~has_language, lang_sets | lang_mask, spare=1
        )
        share_ratios = np.divide(
            shares, prev_shares, out=np.full(lang_sets.shape, np.inf), where=lang_sets
        )
        self.attempt(
            log_lik > prev_log_lik,
            lang_mask | lang_sets & (self.languages != share_ratios.argmin(axis=0)),
        )


def select_mixtures(
    likelihoods: np.ndarray, uses: Ragged, penalty: float
) -> np.ndarray:
    """Return (language, document) shares for the sets with the best penalised likelihood.

    Fitting all languages gives an upper bound for any set, which leaves most documents with their
    best single language. For the rest, sets grow in descending order of the shares from that fit,
    then a local search changes one language at a time until nothing improves.
    """
    search = _LanguageSetSearch(likelihoods, uses, penalty)
    all_docs = np.ones(len(uses), bool)
    all_shares, upper_bound = search.fit(
        all_docs, np.ones(search.shares.shape, bool), 2
    )
    rank = np.argsort(np.argsort(-all_shares, axis=0, kind="stable"), axis=0)
    is_active = upper_bound - search.cost > search.value
    for set_size in range(2, len(likelihoods) + 1):
        can_improve = upper_bound - (set_size - 1) * search.cost > search.value
        if not can_improve.any():
            break
        search.attempt(can_improve, rank < set_size)
    while is_active.any():
        prev_score = search.value.copy()
        for language in range(len(likelihoods)):
            search.reconsider(is_active, language)
        is_active = search.value > prev_score
    return search.shares


def _count_words_by_language(
    model: LanguageModel, sections: pa.Array, penalty: float
) -> np.ndarray:
    """Return a (section, language) matrix of estimated word counts."""
    words = split_words(sections)
    word_ngrams = _hash_word_ngrams(words.distinct)
    word_ids, counts = words.texts.where(
        word_ngrams.weight[words.texts.values] > 0
    ).tally()
    has_words = word_ids.sizes > 0
    lang_counts = np.zeros((len(sections), len(model.languages)))
    word_counts = Ragged(
        counts * word_ngrams.weight[word_ids.values], word_ids.sizes[has_words]
    )
    likelihoods = _word_likelihoods(model, word_ngrams).take(word_ids.values, axis=1)
    lang_counts[has_words] = (
        select_mixtures(likelihoods, word_counts, penalty)
        * word_counts.sums(word_counts.values)
    ).T
    return lang_counts


def predict_languages(
    model: LanguageModel, texts: pa.Array, penalty: float
) -> pa.Array:
    """Compute each text's ``lang_pred``, ``score`` and ``languages``, section by section."""
    labels = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.zeros((len(texts), len(labels)))
    sections, sections_per_text = split_into_sections(texts, SECTION_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), sections_per_text)
    for text_slice in iter_text_slices(
        sections, SLICE_BYTES * 4 // max(len(model.languages), 4)
    ):
        if model.languages:
            lang_counts = _count_words_by_language(model, sections[text_slice], penalty)
            np.add.at(word_counts[:, :-1], text_indices[text_slice], lang_counts)
    num_words = word_counts.sum(axis=1)
    shares = word_counts / np.maximum(num_words, _MIN_SHARE)[:, None]
    score = (
        (num_words > 0)
        * (word_counts.max(axis=1) + 1 / max(len(model.languages), 1))
        / (num_words + 1)
    )

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), sorted_shares[is_present]], ["lang", "share"]
    )
    offsets = np.append(0, np.cumsum(is_present.sum(axis=1))).astype(np.int32)
    lang_pred = labels.take(np.where(is_present[:, 0], order[:, 0], len(labels) - 1))
    return pa.StructArray.from_arrays(
        [lang_pred, score, pa.ListArray.from_arrays(offsets, entries)],
        ["lang_pred", "score", "languages"],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns based on ``text``, without a shuffle.

    ``languages`` lists the detected languages with their shares of the words, sorted by descending
    share and then by name. ``lang_pred`` is the top language, and ``score`` is its share smoothed
    with one language-neutral word, so very short texts score lower. Each additional language must
    raise the log-likelihood by ``penalty`` times the log of the word count.

    Null texts and texts with no letters get ``und``, score 0 and no languages, as do all texts if
    the model is empty. Long texts are processed section by section, without truncation.
    Duplicate rows are preserved, existing columns with these names are overwritten, and empty input
    returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: predict_languages(broadcast_model.value, texts, penalty),
        _RESULT_SCHEMA,
    )
    prediction = predict_udf("text")
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "languages")}
    )
