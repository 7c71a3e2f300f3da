"""Induce a lexicon of toxic words and stems from labelled examples in any language."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    size,
    transform,
    when,
    zeroifnull,
)

from shoptide.llm.fuzzy_lexicon import Term

_STEM_MARK = "…"
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_LONGEST_WORD = 40
_MIN_PRECISION = 0.5
# Minimum term lengths that allow an edit distance of one and two, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 9)


def induce_terms(examples: DataFrame, max_terms: int) -> list[Term]:
    """Select up to ``max_terms`` terms from examples with a ``doc_id``, a boolean ``label`` and distinct ``words``.

    Words and stems are ranked by the log-likelihood ratio of their toxic rate against the base rate. The best of
    ``n`` candidates scores about ``log n`` by chance, so words well above that are accepted outright. Stems and
    lower-scoring words must also cover enough toxic examples that no higher-ranked selected term covers.
    """
    occurrences = examples.select(
        "doc_id", "label", explode(_words_and_stems(col("words"))).alias("term")
    )
    word_count = size("words")
    toxic_words, total_words = examples.agg(
        F.sum(when(col("label"), word_count)), F.sum(word_count)
    ).first()
    if not toxic_words or toxic_words == total_words:
        return []
    base_rate = toxic_words / total_words
    chance_llr = math.log(total_words)

    toxic = col("toxic")
    clean = col("clean")
    total = col("toxic") + col("clean")
    llr = toxic * log(toxic / total / base_rate) + zeroifnull(
        clean * log(clean / total / (1 - base_rate))
    )
    term_counts = occurrences.groupBy("term").agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )
    eligible_terms = term_counts.withColumn("evidence", llr).filter(
        toxic > max(_MIN_PRECISION, base_rate) * total
    )
    sort_keys = [
        desc("evidence"),
        col("term").endswith(_STEM_MARK),
        F.length("term").desc(),
        "term",
    ]
    candidates = (
        eligible_terms.filter(col("evidence") >= chance_llr / 2)
        .orderBy(*sort_keys)
        .take(max_terms)
    )
    toxic_occurrences = occurrences.filter(
        col("label") & col("term").isin([row.term for row in candidates])
    )
    doc_ids_by_term = dict(
        toxic_occurrences.groupBy("term").agg(collect_set("doc_id")).collect()
    )

    terms: list[Term] = []
    covered_doc_ids: set[int] = set()
    for row in candidates:
        text, is_stem = row.term.removesuffix(_STEM_MARK), row.term.endswith(_STEM_MARK)
        new_doc_count = len(set(doc_ids_by_term[row.term]) - covered_doc_ids)
        adds_coverage = (
            new_doc_count > 1
            and row.evidence * new_doc_count / len(doc_ids_by_term[row.term])
            >= chance_llr / 2
        )
        is_significant = adds_coverage or (
            not is_stem and row.evidence >= 1.25 * chance_llr
        )
        if is_significant and not any(
            term.is_stem and text.startswith(term.text) for term in terms
        ):
            terms.append(Term(text, is_stem, max_edit_distance(text)))
            covered_doc_ids.update(doc_ids_by_term[row.term])
    return terms


def max_edit_distance(text: str) -> int:
    return int(np.searchsorted(_EDIT_LENGTH_THRESHOLDS, len(text), "right"))


def _words_and_stems(words: Column) -> Column:
    def extract_stems(length: int) -> Column:
        eligible_words = F.filter(words, lambda word: F.length(word) >= length)
        return transform(
            eligible_words, lambda word: concat(word.substr(1, length), lit(_STEM_MARK))
        )

    whole_words = F.filter(words, lambda word: F.length(word) <= _LONGEST_WORD)
    return concat(
        whole_words, *map(extract_stems, range(_SHORTEST_STEM, _LONGEST_STEM + 1))
    )
