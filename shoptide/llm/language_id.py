"""Word-based language identification, with backoff to character n-grams for out-of-vocabulary words.

Implements HeLI (Jauhiainen, Lindén and Jauhiainen, 2016). A word seen in any training language is scored by its
log frequency in each language. Other words get the mean score of their longest n-grams seen in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from shoptide.llm.documents import (
    BATCH_BYTES,
    apply_text_udf,
    valid_text,
    with_struct_fields,
)
from shoptide.llm.sampling import bounded_sample
from shoptide.llm.texts import (
    Spans,
    TextBatch,
    records,
    slice_by_bytes,
    add_prefix_and_suffix,
    expand_counts,
)

UNDETERMINED = "und"
_WHOLE_WORD = 0


@dataclass(frozen=True)
class _Level:
    """A sparse feature-by-language matrix for one backoff level: whole words, or n-grams of one length.

    An entry's gain is the log10 ratio of its frequency to that of an unseen feature, taken as 0.1 occurrences in the
    language with the most data. As in CSR format, the entries of ``features[i]`` span ``bounds[i]:bounds[i + 1]``.
    """

    length: int
    features: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def from_counts(cls, length: int, counts: pa.Table, labels: pa.Array) -> "_Level":
        entries = counts.filter(pc.field("length") == length).sort_by("feature")
        languages = pc.index_in(entries["lang"], labels).to_numpy()
        occurrences = entries["count"].to_numpy()
        totals = np.bincount(languages, occurrences)
        gains = np.log10(occurrences / totals[languages] * 10 * totals.max(initial=1))
        features, starts = np.unique(entries["feature"].to_numpy(), return_index=True)
        return cls(
            length,
            pd.Index(features),
            np.append(starts, len(entries)),
            languages,
            gains.astype(np.float32),
        )

    def mean_gains(
        self, words: pa.Array, language_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words with at least one known feature, and each word's mean gain per language."""
        word_ids, features = _hash_features(words, self.length)
        feature_ids = self.features.get_indexer(features)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_indices, offsets = expand_counts(
            self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        )
        entries = self.bounds[feature_ids[match_indices]] + offsets
        flat_indices = (
            word_ids[match_indices] * language_count + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], len(words) * language_count
        ).reshape(-1, language_count)
        match_counts = np.bincount(word_ids, minlength=len(words))
        return match_counts > 0, sums / np.maximum(match_counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` in code point order, with backoff levels from whole words down to single letters."""

    languages: tuple[str, ...]
    levels: tuple[_Level, ...]

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return records(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words = _tokenize(texts)
        encoded = words.strings().dictionary_encode()
        text_indices = words.owners()
        word_ids = encoded.indices.to_numpy()
        totals = np.stack(
            [
                np.bincount(text_indices, gains[word_ids], len(texts))
                for gains in self._gains(encoded.dictionary).T
            ]
        )
        # Words in a text are not independent, so use sqrt(n) as the effective sample size for n words.
        odds = 10 ** (
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.counts(), 1))
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return records(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(totals.argmax(axis=0)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, 1 / odds.sum(axis=0), 0.0),
        )

    def _gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for level in self.levels:
            if len(unscored):
                is_known, gains[unscored] = level.mean_gains(
                    words.take(unscored), len(self.languages)
                )
                unscored = unscored[~is_known]
        return gains


def train_language_model(
    examples: DataFrame, sample_bytes: int = 32 << 20, longest_ngram: int = 5
) -> LanguageModel:
    """Train a model by counting words and character n-grams per ``lang`` in a stratified sample of the examples.

    Whole texts are sampled, with ``sample_bytes`` split evenly across languages. This limits the size of the model
    sent to every task. Rows with a null ``lang`` or ``text`` are ignored.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in slice_by_bytes(texts, BATCH_BYTES):
                    yield from _count_features(texts[chunk], language, longest_ngram)

    labelled = examples.select("doc_id", col("lang").cast("string"), "text").dropna(
        subset=["lang", "text"]
    )
    sample_key = xxhash64("doc_id", "text")
    sample = bounded_sample(
        labelled,
        sample_key,
        octet_length("text") + 1,
        sample_bytes,
        stratum=col("lang"),
    )
    partial_counts = sample.select("lang", valid_text()).mapInArrow(
        count_features, "lang string, length bigint, feature bigint, count double"
    )
    counts = (
        partial_counts.groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    labels = counts["lang"].unique().sort()
    lengths = (_WHOLE_WORD, *range(longest_ngram, 0, -1))
    return LanguageModel(
        tuple(labels.to_pylist()),
        tuple(_Level.from_counts(n, counts, labels) for n in lengths),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each ``text``, and ``score``, a confidence from 0 to 1.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model is empty.
    Ties resolve to the first language in code point order.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.predict, "lang_pred string, score double")
    )


def _tokenize(texts: pa.Array) -> Spans:
    lowercased = TextBatch(pc.utf8_lower(texts))
    return lowercased.runs(lowercased.letter_mask())


def _hash_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, hashes) for whole words or their character n-grams. Words are space-padded for n > 1."""
    if length == _WHOLE_WORD:
        return np.arange(len(words)), TextBatch(words).whole().hashes().view(np.int64)
    padding = " " if length > 1 else ""
    word_ids, _, hashes = (
        TextBatch(add_prefix_and_suffix(words, padding, padding))
        .characters()
        .window_hashes(length)
    )
    return word_ids, hashes.view(np.int64)


def _count_features(
    texts: pa.Array, language: pa.Scalar, longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    words, word_counts = _tokenize(texts).strings().value_counts().flatten()
    for length in range(longest_ngram + 1) if len(words) else ():
        word_ids, features = _hash_features(words, length)
        codes, unique_features = pd.factorize(features)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(unique_features)),
                "length": np.full(len(unique_features), length),
                "feature": unique_features,
                "count": np.bincount(codes, word_counts.to_numpy()[word_ids]).astype(
                    float
                ),
            }
        )
