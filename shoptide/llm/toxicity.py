"""Score text toxicity using fuzzy lexicon matching, weighting each hit by its context.

A hit's weight measures how much more often its term, at its edit distance, occurs in toxic examples than clean ones.
The surrounding words and punctuation determine its context: plain, addressed to the reader, reported or quoted. The
score is a logistic regression over the summed weights in these four contexts.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, posexplode

from shoptide.llm.documents import apply_text_udf, with_struct_fields
from shoptide.llm.fuzzy_lexicon import FuzzyLexicon, Term
from shoptide.llm.sampling import labelled_sample
from shoptide.llm.scratch import Scratch
from shoptide.llm.texts import (
    Spans,
    TextBatch,
    byte_class,
    mix64,
    build_list_array,
    records,
)
from shoptide.llm.toxic_lexicon import induce_terms

THRESHOLD = 0.5
CONTEXTS = ("plain", "addressed", "reported", "quoted")
# Prior weight of a hit in each context, relative to a plain hit. Calibration adjusts for the training data.
_CONTEXT_PRIORS = np.array([1.0, 1.5, 0.25, 0.15])
_INTERCEPT_PRIOR, _SLOPE_PRIOR = -4.0, 2.0
_CONTEXT_WORDS = 4

# Cue words for second-person address and for reported or mentioned speech, in English, German, French and Spanish.
_SECOND_PERSON_WORDS = "you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted eres sois".split()
_REPORTING_WORDS = (
    "said says wrote called calls calling quote quoted word words term slur "
    "sagte schrieb nannte genannt wort begriff dit écrit traité mot terme dijo escribió llamó palabra término"
).split()
_QUOTATION_RE = re.compile(
    r"""(?<!\w)(?:"[^"\n]{1,300}"|'[^'\n]{1,300}')(?!\w)|[“„«][^“”«»\n]{1,300}[”“»]|‘[^‘’\n]{1,300}’"""
)
_QUOTATION_MARK_PATTERN = "[\"'“„«‘]"
_DIGIT = byte_class(rb"[0-9]")
_DISGUISE = byte_class(rb"[*@$!]")

# Expected misspelling rate per edit, and the weight below which a match is pruned from the lexicon.
_MISSPELLING_RATE = 0.2
_NEGLIGIBLE_WEIGHT = 0.25
# Hits are discounted in texts with more words than this, since false positives grow in proportion to length.
_NUM_COMMON_WORDS = 500
_NUM_FINGERPRINTS = 4
_HITS_SCHEMA = "array<struct<word:string,term:bigint,edits:bigint,context:string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[t][d]`` is the weight of term ``t`` at edit distance ``d``. ``slopes`` align with ``CONTEXTS``."""

    terms: tuple[Term, ...]
    weights: tuple[tuple[float, ...], ...]
    slopes: tuple[float, ...] = tuple(_SLOPE_PRIOR * _CONTEXT_PRIORS)
    intercept: float = _INTERCEPT_PRIOR

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the ``score``, ``evidence`` (summed weights per context) and ``hits`` of each text."""
        lowercased = pc.utf8_lower(texts)
        words = _tokenize(lowercased)
        encoded = words.strings().dictionary_encode()
        best_term, best_edits, best_weight = self._best_matches(encoded.dictionary)

        hits = np.flatnonzero((best_term >= 0)[encoded.indices.to_numpy()])
        vocab_idx = encoded.indices.to_numpy()[hits]
        text_idx = np.searchsorted(words.bounds, hits, "right") - 1
        contexts = _classify_contexts(lowercased, words, encoded, hits, text_idx)
        evidence = np.zeros((len(texts), len(CONTEXTS)))
        length_penalty = np.maximum(words.counts()[text_idx] / _NUM_COMMON_WORDS, 1)
        np.add.at(
            evidence,
            (text_idx, contexts),
            np.log1p(np.expm1(best_weight[vocab_idx]) / length_penalty),
        )
        hit_records = records(
            word=encoded.dictionary.take(vocab_idx).cast(pa.string()),
            term=best_term[vocab_idx],
            edits=best_edits[vocab_idx],
            context=pa.array(CONTEXTS).take(contexts),
        )
        return records(
            score=_logistic(self.intercept + (evidence * self.slopes).sum(axis=1))
            * evidence.any(axis=1),
            evidence=build_list_array(
                evidence.ravel(), np.arange(evidence.size) // len(CONTEXTS), len(texts)
            ),
            hits=build_list_array(hit_records, text_idx, len(texts)),
        )

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    def _best_matches(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if none, the first if tied), edit distance and weight."""
        terms = np.full(len(vocabulary), -1)
        edits = np.full(len(vocabulary), 0)
        weights = np.zeros(len(vocabulary))
        for vocab_idx, matches in self._lexicon.matches(vocabulary).items():
            terms[vocab_idx], edits[vocab_idx] = term, distance = min(
                matches, key=lambda match: match[1]
            )
            weights[vocab_idx] = self.weights[term][distance]
        return terms, edits, weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Learn a weighted lexicon of up to ``max_terms`` terms from the ``toxic`` column of ``labels``.

    Training uses at most ``max_examples`` labelled documents (see ``labelled_sample``). If either class is missing,
    the lexicon is empty and the model predicts every text to be clean.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample_df = labelled_sample(docs, labels, "toxic", max_examples)
        features_df = with_struct_fields(
            sample_df,
            apply_text_udf(
                _extract_words_and_fingerprints,
                "words array<string>, fingerprints array<bigint>",
            ),
        )
        examples = scratch.store(_deduplicate_examples(scratch.store(features_df)))
        terms = induce_terms(examples, max_terms)
        if not terms:
            return ToxicityModel((), ())
        model = _fit_term_weights(examples, terms)
        rows = (
            _with_scores(examples, model)
            .select("doc_id", "label", "evidence")
            .toArrow()
            .sort_by("doc_id")
        )
    return _calibrate(
        model, np.array(rows["evidence"].to_pylist()), rows["label"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted`` (1 if the score is at least 0.5, else 0) and the lexicon ``hits``.

    Each hit has the lowercased ``word``, its ``term`` index in the model, its ``edits`` and its ``context``.
    Texts without hits, including null and empty texts, score 0.
    """
    result = _score_column(model)
    scored_df = with_struct_fields(docs, result.dropFields("evidence"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter to the rows that ``score_toxicity`` predicts to be clean, leaving them unchanged."""
    return docs.filter(_score_column(model)["score"] < THRESHOLD)


def _score_column(model: ToxicityModel) -> Column:
    return apply_text_udf(
        model.assess, f"score double, evidence array<double>, hits {_HITS_SCHEMA}"
    )


def _with_scores(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    return with_struct_fields(examples, _score_column(model))


def _tokenize(lowercased: pa.Array) -> Spans:
    """Split into alphanumeric words. A single ``*@$!`` between alphanumerics counts as an obfuscated letter."""
    batch = TextBatch(lowercased)
    word_mask = batch.letter_mask() | batch.mask(_DIGIT)
    word_mask[1:-1] |= batch.mask(_DISGUISE)[1:-1] & word_mask[:-2] & word_mask[2:]
    return batch.runs(word_mask)


def _classify_contexts(
    lowercased: pa.Array,
    words: Spans,
    encoded: pa.Array,
    hits: np.ndarray,
    text_idx: np.ndarray,
) -> np.ndarray:
    """Return the index of the last ``CONTEXTS`` entry that applies to each hit. Reporting cues must precede the hit."""

    def has_cue(cues: Sequence[str], offsets: range) -> np.ndarray:
        is_cue = pc.is_in(encoded.dictionary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        window = np.clip(
            hits[:, None] + offsets,
            words.bounds[text_idx, None],
            words.bounds[text_idx + 1, None] - 1,
        )
        return is_cue[encoded.indices.to_numpy()[window]].any(axis=1)

    contexts = np.zeros(len(hits), np.int64)
    contexts[
        has_cue(_SECOND_PERSON_WORDS, range(-_CONTEXT_WORDS, _CONTEXT_WORDS + 1))
    ] = CONTEXTS.index("addressed")
    contexts[has_cue(_REPORTING_WORDS, range(-_CONTEXT_WORDS, 0))] = CONTEXTS.index(
        "reported"
    )
    quote_offsets = np.fromiter(
        _find_quotation_offsets(lowercased, np.unique(text_idx)), np.int64
    )
    contexts[np.searchsorted(quote_offsets, words.starts[hits], "right") % 2 == 1] = (
        CONTEXTS.index("quoted")
    )
    return contexts


def _find_quotation_offsets(texts: pa.Array, indices: np.ndarray) -> Iterator[int]:
    """Yield alternating start and end byte offsets, relative to the batch, of quotations in the selected texts."""
    offsets = TextBatch(texts).offsets
    for text_idx in indices[
        pc.match_substring_regex(texts.take(indices), _QUOTATION_MARK_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ]:
        text, byte_offset, prev_char_offset = (
            texts[text_idx].as_py(),
            offsets[text_idx],
            0,
        )
        for char_offset in (
            offset
            for quotation in _QUOTATION_RE.finditer(text)
            for offset in quotation.span()
        ):
            byte_offset = byte_offset + len(text[prev_char_offset:char_offset].encode())
            prev_char_offset = char_offset
            yield byte_offset


def _extract_words_and_fingerprints(texts: pa.Array) -> pa.Array:
    """Return each text's distinct ``words`` and the MinHash ``fingerprints`` of its shingles."""
    words = _tokenize(pc.utf8_lower(texts))
    occurrences = pa.table(
        {"owner": words.owners(), "word": words.strings().cast(pa.string())}
    )
    distinct_words = (
        occurrences.group_by(["owner", "word"], use_threads=False)
        .aggregate([])
        .sort_by("owner")
    )
    text_idx, _, shingles = words.window_hashes(5, keep_short=True)
    minhashes = np.full((_NUM_FINGERPRINTS, len(texts)), np.iinfo(np.int64).max)
    for seed, row in enumerate(minhashes):
        np.minimum.at(row, text_idx, mix64(shingles + np.uint64(seed)).view(np.int64))
    return records(
        words=build_list_array(
            distinct_words["word"].combine_chunks(),
            distinct_words["owner"].to_numpy(),
            len(texts),
        ),
        fingerprints=build_list_array(
            minhashes.T.ravel(),
            np.arange(minhashes.size) // _NUM_FINGERPRINTS,
            len(texts),
        ),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping examples that have the lowest ``doc_id`` per label for all their fingerprints.

    Otherwise every rare word in a heavily duplicated toxic text would appear toxic.
    """
    fingerprints = examples.select(
        "doc_id", "label", posexplode("fingerprints").alias("function", "fingerprint")
    )
    min_doc_ids = fingerprints.groupBy("label", "function", "fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        min_doc_ids.groupBy("doc_id")
        .count()
        .filter(col("count") == _NUM_FINGERPRINTS)
        .select("doc_id")
    )
    return examples.join(broadcast(canonical_ids), "doc_id", "semi").drop(
        "fingerprints"
    )


def _fit_term_weights(examples: DataFrame, terms: list[Term]) -> ToxicityModel:
    """Weight each term and edit distance by the ratio of expected toxic hits to observed clean hits.

    A term's maximum edit distance is reduced if fuzzy matching produces too many false positives.
    """
    unweighted_model = ToxicityModel(
        tuple(terms), tuple((0.0,) * (term.max_edits + 1) for term in terms)
    )
    hits = _with_scores(examples, unweighted_model).select("label", inline("hits"))
    hit_counts = {
        tuple(key): count
        for *key, count in hits.groupBy("term", "edits", "label").count().collect()
    }

    weights_by_term = {}
    for term_idx, term in enumerate(terms):
        expected_toxic_hits = hit_counts.get(
            (term_idx, 0, True), 0
        ) * _MISSPELLING_RATE ** np.arange(term.max_edits + 1)
        clean_hits = np.cumsum(
            [
                hit_counts.get((term_idx, edits, False), 0)
                for edits in range(term.max_edits + 1)
            ]
        )
        weights = np.log1p(expected_toxic_hits / (clean_hits + 1))
        if retained_weights := tuple(weights[weights >= _NEGLIGIBLE_WEIGHT].tolist()):
            weights_by_term[replace(term, max_edits=len(retained_weights) - 1)] = (
                retained_weights
            )
    return ToxicityModel(tuple(weights_by_term), tuple(weights_by_term.values()))


def _calibrate(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit the logistic regression by Newton's method, regularized towards the priors to handle small samples.

    Examples without hits are excluded because they carry no information about the decision threshold.
    """
    evidence, labels = evidence[evidence.any(axis=1)], labels[evidence.any(axis=1)]
    design_matrix = np.column_stack(
        [np.ones(len(labels)), evidence @ _CONTEXT_PRIORS, evidence[:, 1:]]
    )
    prior = np.array([_INTERCEPT_PRIOR, _SLOPE_PRIOR, *[0.0] * (len(CONTEXTS) - 1)])
    penalty = np.diag([0.5, 1.0, *[10.0] * (len(CONTEXTS) - 1)])
    coefficients, step = prior, np.ones(1)
    while np.abs(step).max() > 1e-8:
        scores = _logistic(design_matrix @ coefficients)
        hessian = design_matrix.T * (scores * (1 - scores)) @ design_matrix + penalty
        gradient = design_matrix.T @ (labels - scores) - penalty @ (
            coefficients - prior
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / (1 + np.sqrt(gradient @ step))
    slopes = coefficients[1] * _CONTEXT_PRIORS + np.append(0, coefficients[2:])
    return replace(
        model,
        slopes=tuple(np.maximum(slopes, 0).tolist()),
        intercept=float(coefficients[0]),
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
