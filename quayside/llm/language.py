"""Language identification by error-correcting output codes.

Each language has a codeword, and each bit of the code has a binary naive Bayes classifier on the
byte n-grams of words. A text gets the language whose codeword lies nearest to the classifiers'
margins. Decoding is loss-weighted (Escalera, Pujol and Radeva, TPAMI 2010): a bit counts for a
language as much as its classifier was right on that language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    get_string_buffers,
    segment_sums,
    sum_over_chunks,
    apply_text_udf,
    sanitize_text,
)
from quayside.llm.words import EncodedWords, split_words
from quayside.workspace import scratch_table

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 256
MIN_SCORE = 0.1

_SLOT_BITS = 17
_MAX_NGRAM_LENGTH = 4
_MAX_CODEWORD_BITS = 31
_SMOOTHING = 1e-6
_SPACE = 0x20
# Knuth's constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    """The ``languages``, their ``codewords`` of 1 and -1, and the classifiers of the bits.

    ``gram_weights`` has each bit's weight for each n-gram slot, and ``loss_weights`` each
    language's weight for each bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    gram_weights: np.ndarray
    loss_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The mean weight of each text's n-grams, by bit: near 1 or -1 for a typical text."""
        words = split_words(texts)
        slots, offsets = _ngram_slots(words)
        by_word = [
            segment_sums(weights[slots].sum(0), offsets)
            for weights in self.gram_weights
        ]
        n_grams = words.total(segment_sums(np.count_nonzero(slots, 0), offsets))
        return (
            np.column_stack([words.total(sums) for sums in by_word])
            / n_grams.clip(1)[:, None]
        )

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's number, and by what share it is nearer than the second nearest."""
        as_one, as_minus_one = (
            self.loss_weights * (self.codewords == bit) for bit in (1, -1)
        )
        margins = margins.clip(-2, 2)
        losses = np.exp(-margins) @ as_one.T + np.exp(margins) @ as_minus_one.T
        nearest = np.sort(np.column_stack([losses, np.full(len(losses), np.inf)]))
        return losses.argmin(1), 1 - nearest[:, 0] / nearest[:, 1]


def fit_language_model(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``texts_per_language`` texts of each language.

    Texts are chosen by their hash, and equal ones count once. Rows without a language or a letter
    are ignored. Raises ValueError beyond ``MAX_LANGUAGES``, which bounds the model's size.
    """
    with scratch_table(_sample_per_language(labelled, texts_per_language)) as sample:
        return _fit(sample)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``, replacing any columns of those names.

    Only the text is read, all of it. The score runs from 0, where two codewords are equally near
    and the first language in order is named, towards 1. Below ``min_score`` a text is ambiguous.
    A text that is null or has no letter is ``und`` with a score of 0, as is every text if the model
    has learned no language. Rows are independent, so repeated rows get the same answer and an
    empty table gives no rows.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Iterable[tuple[str, float]]:
        number, score = (
            model.decode(model.margins(texts)) if model.languages else (-1, 0.0)
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return zip(names[np.where(has_letter, number, -1)], has_letter * score)

    found = apply_text_udf(predict, "struct<lang_pred string, score double>")
    # Through a generator, or the prediction would be made again for every filter on it.
    predicted = docs.drop("lang_pred", "score").select("*", F.inline(F.array(found)))
    return predicted.withColumn("ambiguous", F.col("score") < min_score)


def _fit(sample: DataFrame) -> LanguageModel:
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    codewords = _build_codewords(len(languages))
    no_weights = np.zeros((codewords.shape[1], 1 << _SLOT_BITS), np.float32)
    model = LanguageModel(languages, codewords, no_weights, np.ones(codewords.shape))
    if len(languages) < 2:
        return model
    sample = sample.withColumn(
        "label", F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    )

    def count_grams(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        for label in pc.unique(chunk["label"]).to_pylist():
            words = split_words(chunk["text"].filter(pc.equal(chunk["label"], label)))
            slots, offsets = _ngram_slots(words)
            times = np.repeat(np.bincount(words.codes), np.diff(offsets))
            counts[label] += np.bincount(
                slots.ravel(), np.tile(times, len(slots)), counts.shape[1]
            )

    counts = sum_over_chunks(
        sample, count_grams, (len(languages), 1 << _SLOT_BITS), np.float32
    )
    model = model._replace(gram_weights=_fit_bit_classifiers(counts, codewords))

    def count_hits(hits: np.ndarray, chunk: pa.RecordBatch) -> None:
        labels = chunk["label"].to_numpy()
        np.add.at(hits, labels, model.margins(chunk["text"]) * codewords[labels] > 0)

    hits = sum_over_chunks(sample, count_hits, codewords.shape) + 1
    return model._replace(loss_weights=hits / hits.sum(1, keepdims=True))


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    rows = labelled.select(F.col("lang").cast("string"), sanitize_text())
    rows = rows.filter(F.col("lang") != UNDETERMINED)
    sizes = rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    strides = [
        F.lit(x) for lang, size in sizes for x in (lang, -(-size // texts_per_language))
    ]
    stride = F.create_map(*strides).cast("map<string, bigint>")[F.col("lang")]
    chosen = rows.filter(
        (F.xxhash64("text") % stride == 0) & F.col("text").rlike(r"\p{L}")
    )
    return chosen.distinct()


def _build_codewords(n_languages: int) -> np.ndarray:
    """An exhaustive code for a few languages, and columns of a Hadamard code for more."""
    index = np.arange(1 << max(n_languages - 1, 1).bit_length())
    if n_languages <= 5:
        bits = np.arange(1, 1 << max(n_languages - 1, 1)) >> index[:n_languages, None]
    else:
        # The powers of two come first, since they alone tell all rows apart.
        columns = np.random.default_rng(0).permutation(index[1:])
        columns = columns[np.argsort(np.bitwise_count(columns) > 1, kind="stable")][
            :_MAX_CODEWORD_BITS
        ]
        bits = np.bitwise_count(index[:n_languages, None] & columns)
    return 2 * (bits & 1).astype(np.int64) - 1


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios by slot, scaled so that the sides' mean margins are 1 and -1."""
    counts[:, 0] = 0
    shares = counts / counts.sum(1, keepdims=True)
    classifiers = []
    for bit in codewords.T:
        ones = shares[bit > 0].mean(0)
        others = shares[bit < 0].mean(0)
        ratios = np.log((ones + _SMOOTHING) / (others + _SMOOTHING))
        high, low = ratios @ ones, ratios @ others
        centred = np.where(ones + others > 0, 2 * ratios - high - low, 0)
        classifiers.append(centred / max(high - low, _SMOOTHING))
    return np.array(classifiers, np.float32)


def _ngram_slots(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """By length and start, the slots of the vocabulary's n-grams; and each word's first start.

    Words are lower-cased, and ASCII characters other than letters become spaces. An n-gram may
    begin or end with a space. Where there is none, the slot is 0.
    """
    data, offsets = get_string_buffers(pc.utf8_lower(words.vocabulary))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    spaces = np.append(offsets[:-1], [offsets[-1]] * (_MAX_NGRAM_LENGTH - 1))
    data = np.insert(np.where(is_letter, data, _SPACE), spaces, _SPACE)
    size = len(data) - _MAX_NGRAM_LENGTH + 1
    is_letter = data != _SPACE

    slots = np.empty((_MAX_NGRAM_LENGTH, size), np.int64)
    gram = np.zeros(size, np.uint32)
    has_letter = False
    is_unbroken = True
    for last in range(_MAX_NGRAM_LENGTH):
        gram = (gram << 8) | data[last : last + size]
        has_letter = has_letter | is_letter[last : last + size]
        if last > 1:
            is_unbroken = is_unbroken & is_letter[last - 1 : last - 1 + size]
        slots[last] = (gram * _HASH_MULTIPLIER >> (32 - _SLOT_BITS)) * (
            has_letter & is_unbroken
        )
    return slots, offsets + np.arange(len(offsets))
