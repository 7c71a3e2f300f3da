"""Filter documents with interpretable threshold rules learned from labelled text statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from shoptide.llm.decision_list import DecisionList, learn_decision_list
from shoptide.llm.documents import apply_text_udf, with_struct_fields
from shoptide.llm.sampling import labelled_sample
from shoptide.llm.texts import Spans, TextBatch, byte_class, hash_columns, records

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5

# Statistics that count single bytes. A code point is counted at its first byte.
_COUNTED_BYTE_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_punctuation": byte_class(rb"[.,;:!?]"),
}
_STATISTICS = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_BYTE_CLASSES,
)

# Ratio features available to the rules in addition to the word count, as (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts, all 0 for null or blank text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars`` (code points in those words);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words in any five-word window that occurs more than once in the text);
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A-Z), ``n_digits`` and ``n_punctuation`` (``.,;:!?``).
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            _compute_statistics, ", ".join(f"{name} bigint" for name in _STATISTICS)
        ),
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules that reject the documents whose ``quality`` in ``labels`` is 0.

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents (see ``labelled_sample``).
    Examples are deduplicated. Unless both classes are present, the decision list is empty and rejects nothing.
    """
    features = _build_feature_columns()
    examples = text_statistics(labelled_sample(docs, labels, "quality", max_examples))
    table = examples.select(
        "doc_id", "label", *[feature.alias(name) for name, feature in features.items()]
    ).toArrow()
    sample = (
        table.sort_by("doc_id").drop_columns("doc_id").to_pandas().drop_duplicates()
    )
    return learn_decision_list(sample[list(features)], ~sample["label"].to_numpy(bool))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``text_statistics``, ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    Regardless of the learned rules, a text fails the base checks if it has fewer than ten words (including null and
    empty text) or if over 20% of its words are in repeated windows. It is kept if it passes and no rule rejects it.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    flagged = text_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rules.first_match(_build_feature_columns()),
        }
    )
    return flagged.withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": col("n_words").cast("double"), **ratios}


def _compute_statistics(column: pa.Array) -> pa.Array:
    texts = TextBatch(column)
    words, lines = texts.words(), texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_row_ids = lines.owners()[has_words]
    is_duplicate = pd.Index(
        hash_columns(line_row_ids, lines.hashes()[has_words])
    ).duplicated()
    return records(
        n_words=words.counts(),
        n_lines=np.bincount(line_row_ids, minlength=len(column)),
        n_dup_lines=np.bincount(line_row_ids[is_duplicate], minlength=len(column)),
        n_repeat_words=np.bincount(
            words.owners()[_repeated_window_mask(words)], minlength=len(column)
        ),
        **{
            name: texts.count(byte_mask)
            for name, byte_mask in _COUNTED_BYTE_CLASSES.items()
        },
    )


def _repeated_window_mask(words: Spans) -> np.ndarray:
    row_ids, window_starts, hashes = words.window_hashes(_REPEAT_WINDOW)
    repeated_starts = window_starts[
        pd.Index(hash_columns(row_ids, hashes)).duplicated(keep=False)
    ]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
