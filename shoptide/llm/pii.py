"""Detect PII by format, and discover additional identifiers from their context.

Discovery uses Snowball-style bootstrapping (Agichtein and Gravano, 2000). Every string that looks like an identifier
is an *instance*, and the words around each mention form *patterns*. Instances of known formats are the seeds.
A pattern is trusted if nearly all its instances are known, and its remaining instances are then added to the known set.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    udf,
)

from shoptide.llm.documents import join_lookup, document_key, apply_text_udf, valid_text
from shoptide.llm.pii_formats import find_pii_spans
from shoptide.llm.scratch import Scratch
from shoptide.workspace import materialize, unique_name

DISCOVERED_KIND = "identifier"

_SPANS_SCHEMA = "array<struct<start:bigint,end:bigint,kind:string>>"
_MENTIONS_SCHEMA = "array<struct<start:bigint,end:bigint,kind:string,instance:string,patterns:array<string>>>"
_MENTION_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "instance": pa.string(),
    "patterns": pa.list_(pa.string()),
}

_IDENTIFIER_HINT_PATTERN = "[0-9@]"
_CANDIDATE_RE = re.compile(
    rf"(?<![\w.@/+-])[\w./+-]*?{_IDENTIFIER_HINT_PATTERN}[\w.@/+-]*"
)
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_CHARS = 60
_WORD_THEN_MARKS = re.compile(r"\w+\W*")
_MARKS_THEN_WORD = re.compile(r"\W*\w*")


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted once it reaches ``min_support`` known instances and a mean confidence of ``min_confidence``.

    Seeds have confidence 1. An instance found in iteration ``i`` gets the confidence of its best pattern times
    ``decay ** i``, so confidence falls with distance from the seeds, which limits semantic drift.

    Instances matching the ``seed_shape`` regex are also seeds. The default matches long hex strings, such as keys.
    """

    min_support: int = 3
    min_confidence: float = 0.75
    decay: float = 0.9
    seed_shape: str = r"\A(?=[0-9]*[a-f])[0-9a-f]{32,128}\z"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``: the ``start``, exclusive ``end`` (in code points) and ``kind`` of each match, sorted by start.

    The kinds are email, ip, card and phone, which may overlap, plus ``identifier`` for values found by bootstrapping.
    An identifier is a run of at least six letters, digits or ``_.@/+-`` that contains a digit or ``@`` and overlaps no
    other span. Once discovered, it is tagged wherever it occurs. ``seeds`` can supply more in an ``instance`` column.

    Patterns count distinct instances, so duplicate documents add no support. Null text has no spans.
    """
    with Scratch(docs.sparkSession, "personal_data") as scratch:
        mentions = scratch.store(
            docs.select(
                document_key(),
                inline(apply_text_udf(_extract_mentions_batch, _MENTIONS_SCHEMA)),
            )
        )
        has_known_format = col("kind").isNotNull()
        known = mentions.filter(
            has_known_format | col("instance").rlike(config.seed_shape)
        ).select("instance")
        if seeds is not None:
            known = known.union(seeds.select(col("instance").cast("string")))
        edges = scratch.store(
            mentions.select("instance", explode("patterns").alias("pattern")).distinct()
        )
        known = _bootstrap(edges, known, config, scratch)

        discovered = (
            mentions.filter(~has_known_format)
            .join(known, "instance", "semi")
            .withColumn("kind", lit(DISCOVERED_KIND))
        )
        sorted_spans = sort_array(collect_set(struct("start", "end", "kind"))).alias(
            "spans"
        )
        spans_by_doc = materialize(
            mentions.filter(has_known_format)
            .unionByName(discovered)
            .groupBy("doc")
            .agg(sorted_spans)
        )

    lookup_col = unique_name("found")
    spans = coalesce(col(lookup_col)["spans"], array().cast(_SPANS_SCHEMA))
    return (
        join_lookup(docs, document_key(), spans_by_doc, lookup_col)
        .withColumn("spans", spans)
        .drop(lookup_col)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders like ``[EMAIL]``. Overlapping spans use the first span's kind."""

    @udf("string", useArrow=True)
    def mask_spans(text: str | None, spans: list) -> str | None:
        parts, end = [], 0
        for span in spans:
            if span["start"] >= end:
                parts += [text[end : span["start"]], f"[{span['kind'].upper()}]"]
            end = max(end, span["end"])
        return "".join([*parts, text[end:]]) if parts else text

    return docs.withColumn("text", mask_spans(valid_text(), "spans"))


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Alternately score patterns and instances until no new instances are found. Return all known instances."""
    known = scratch.store(seeds.distinct().withColumn("confidence", lit(1.0)))
    decay_factor = 1.0
    while True:
        decay_factor *= config.decay
        pattern_scores = (
            edges.join(known, "instance", "left")
            .groupBy("pattern")
            .agg(
                count("confidence").alias("support"),
                (F.sum("confidence") / (count("*") + 1)).alias("confidence"),
            )
        )
        trusted_patterns = scratch.store(
            pattern_scores.filter(
                (col("support") >= config.min_support)
                & (col("confidence") >= config.min_confidence)
            )
        )
        extracted = (
            edges.join(trusted_patterns, "pattern")
            .groupBy("instance")
            .agg(F.max("confidence") * decay_factor)
        )
        new_instances = scratch.store(
            extracted.toDF("instance", "confidence").join(known, "instance", "anti")
        )
        if new_instances.isEmpty():
            return known
        known = known.union(new_instances)


def _extract_mentions_batch(texts: pa.Array) -> pa.Array:
    hint_mask = pc.match_substring_regex(texts, _IDENTIFIER_HINT_PATTERN).to_pylist()
    mentions = [
        list(_extract_mentions(text.as_py())) if has_hint else []
        for text, has_hint in zip(texts, hint_mask)
    ]
    return pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))


def _extract_mentions(
    text: str,
) -> Iterator[tuple[int, int, str | None, str, list[str]]]:
    """Yield mentions of known formats, then the remaining candidate identifiers with a kind of None."""
    covered = bytearray(len(text))
    for kind, start, end in find_pii_spans(text):
        covered[start:end] = b"\1" * (end - start)
        yield start, end, kind, text[start:end], _extract_context_patterns(
            text, start, end
        )
    for match in _CANDIDATE_RE.finditer(text):
        start = match.end() - len(match[0].lstrip("./-"))
        end = match.start() + len(match[0].rstrip("./+-"))
        if end - start >= _MIN_CANDIDATE_LENGTH and 1 not in covered[start:end]:
            yield start, end, None, text[start:end], _extract_context_patterns(
                text, start, end
            )


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns: the preceding word, the two preceding words, and one word on each side.

    Punctuation is preserved because it often signals a value. Case, digits and whitespace are normalised.
    """
    before = _WORD_THEN_MARKS.findall(text, max(start - _CONTEXT_CHARS, 0), start)[-2:]
    after = _MARKS_THEN_WORD.match(text, end, end + _CONTEXT_CHARS)[0]
    contexts = (
        {f"{before[-1]}<>", f"{''.join(before)}<>", f"{before[-1]}<>{after}"}
        if before
        else ()
    )
    return sorted(
        " ".join(re.sub("[0-9]+", "0", context).lower().split()) for context in contexts
    )
