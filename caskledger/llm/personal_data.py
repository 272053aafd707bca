"""Detect and redact personal data, along with co-occurring terms that could re-identify it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). Every direct identifier is a protected entity ``c`` with the information content
``-log p(c)``. A term ``t`` discloses ``log(p(c, t) / (p(c) p(t)))`` of it, with all probabilities
estimated from corpus-wide document frequencies. A term above the disclosure threshold is
generalised to its stem if the stem passes the same check, and is redacted otherwise.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh128_digest

from caskledger.llm.identifiers import find_identifiers
from caskledger.llm.rows import (
    ROW_KEY_TYPE,
    flat_map_rows,
    join_findings,
    apply_per_row,
    row_key,
    materialise_findings,
    to_valid_unicode,
    unpack_row,
)
from caskledger.llm.screening import bloom_prefilter
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.storage.scratch import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 3
# A task flushes its term counts once it holds more than this many entries.
_MAX_COUNTED_TERMS = 500_000
# Terms longer than this count as multiple entries towards the broadcast limit.
_BYTES_PER_ENTRY = 64
# Number of most frequent forms (terms and stems) checked before the shuffle; the rest come after.
_COMMON_FORMS = 100_000
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_MENTION_FIELDS = {
    "key": ROW_KEY_TYPE,
    "identifiers": pa.list_(pa.struct([*_SPAN_FIELDS, ("kind", pa.string())])),
    "entities": pa.list_(pa.binary()),
    "forms": pa.list_(pa.string()),
    "text": pa.string(),
}
_TERM_SPAN_FIELDS = {
    "key": ROW_KEY_TYPE,
    **dict(_SPAN_FIELDS),
    "kind": pa.string(),
    "replacement": pa.string(),
}


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds that determine whether a term reveals an entity.

    A term and an entity co-occur when a document contains both, at any distance. They must co-occur
    in at least ``min_documents`` documents, and the term must disclose more than ``max_disclosure``
    of the entity's information content. Every occurrence of the term in those documents is then
    redacted. One document suffices by default, since a name in a single letter identifies the owner
    of the address in it. Frequencies cannot distinguish such a name from other words unique to that
    letter, so those are redacted too.
    """

    max_disclosure: float = 0.9
    min_documents: int = 1


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the ``spans`` to redact, each with a ``start``, ``end``, ``kind`` and ``replacement``.

    Spans are sorted by position, with end-exclusive offsets in code points. Null texts and texts
    without an identifier have no spans. Duplicate rows count as separate documents.
    """
    joined = join_findings(docs, _find_redaction_spans(docs, policy))
    return unpack_row(joined, spans=F.coalesce("spans", F.array()))


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact personal data in ``text``, merging overlapping spans, and update ``length_column``.

    Rows without spans, including those with null text, are unchanged.
    """
    text_to_redact = F.when(F.col("spans").isNotNull(), to_valid_unicode("row.text"))
    joined = join_findings(docs, _find_redaction_spans(docs, policy))
    joined = joined.withColumn(
        "new",
        apply_per_row(_replace_spans, pa.string(), text_to_redact, F.col("spans")),
    )
    fields = {"text": F.coalesce("new", "row.text")}
    if length_column:
        fields[length_column] = F.coalesce(F.length("new"), F.col("row")[length_column])
    return unpack_row(joined, **fields)


def _find_redaction_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    texts = docs.select(row_key(), to_valid_unicode().alias("text"))
    mentions = materialize(flat_map_rows(texts, _extract_mentions, _MENTION_FIELDS))
    revealing_forms = _find_revealing_forms(texts, mentions, policy)
    affected_docs = mentions.select("key", "text", "identifiers").join(
        revealing_forms, "key"
    )

    identifier_spans = mentions.select("key", F.inline("identifiers"))
    identifier_spans = identifier_spans.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "kind", "replacement")))
    all_spans = identifier_spans.unionByName(
        flat_map_rows(affected_docs, _find_term_spans, _TERM_SPAN_FIELDS)
    )
    return materialise_findings(
        all_spans.groupBy("key").agg(spans.alias("spans")), F.size("spans")
    )


def _extract_mentions(key: dict, text: str) -> Iterator[tuple]:
    """Yield a row of identifier spans, entity hashes and forms if the text has any identifiers."""
    if matches := list(find_identifiers(text)):
        identifiers = [(start, end, kind) for kind, start, end, _ in matches]
        entities = {
            xxh128_digest(f"{kind}:{value}".encode()) for kind, _, _, value in matches
        }
        yield key, identifiers, list(entities), _extract_forms(text), text


def _find_revealing_forms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return, per ``key``, the ``forms`` above the disclosure threshold for any of its entities."""
    total_docs = texts.count()

    def exceeds_threshold(entity_count: Column, cooccurrence_count: Column) -> Column:
        information_content = F.log(F.lit(total_docs) / entity_count)
        pmi = information_content + F.log(cooccurrence_count / F.col("with_form"))
        return (F.try_divide(pmi, information_content) > policy.max_disclosure) & (
            cooccurrence_count >= policy.min_documents
        )

    def can_exceed_threshold(entity_count: Column) -> Column:
        """Test the upper bound on co-occurrences, so that safe pairs need not be counted."""
        return exceeds_threshold(entity_count, F.least(entity_count, "with_form"))

    entity_counts = _entity_document_counts(mentions)
    forms = mentions.select("key", F.explode("forms").alias("form"))
    form_counts = _form_document_counts(texts, forms)
    candidate_forms = _find_candidate_forms(
        mentions, entity_counts, form_counts, can_exceed_threshold
    )
    pairs = lookup_join(candidate_forms, form_counts, ["form"]).join(
        entity_counts, "key"
    )
    candidate_pairs = pairs.filter(can_exceed_threshold(F.col("with_entity")))
    candidate_pairs = materialize(candidate_pairs.distinct())

    cooccurrences = candidate_pairs.groupBy(
        "entity", "form", "with_entity", "with_form"
    )
    cooccurrences = cooccurrences.agg(F.sum("copies").alias("with_both"))
    revealing_pairs = cooccurrences.filter(
        exceeds_threshold(F.col("with_entity"), F.col("with_both"))
    )
    matches = lookup_join(
        candidate_pairs,
        revealing_pairs.select("entity", "form"),
        ["entity", "form"],
        "semi",
    )
    forms_per_doc = matches.groupBy("key").agg(F.collect_set("form").alias("forms"))
    return materialise_findings(
        forms_per_doc, F.size("forms") + _estimate_entries(F.array_join("forms", ""))
    )


def _entity_document_counts(mentions: DataFrame) -> DataFrame:
    """Count row ``copies`` and document frequency (``with_entity``) per ``key`` and ``entity``.

    Entities unique to one row have identical counts, so only one representative is kept. A long
    list of addresses is therefore joined to its terms once, not once per address.
    """
    doc_entities = mentions.select("key", F.explode("entities").alias("entity"))
    entity_counts = doc_entities.groupBy("entity").agg(
        F.count("*").alias("with_entity")
    )
    doc_entities = doc_entities.groupBy("key", "entity").agg(
        F.count("*").alias("copies")
    )
    shared_entity = F.when(
        F.col("with_entity") > F.col("copies"), F.col("entity")
    ).alias("shared")
    grouped = lookup_join(doc_entities, entity_counts, ["entity"]).groupBy(
        "key", "copies", "with_entity", shared_entity
    )
    return materialise_findings(
        grouped.agg(F.min("entity").alias("entity")).drop("shared"), F.lit(1)
    )


def _find_candidate_forms(
    mentions: DataFrame,
    entity_counts: DataFrame,
    counts: DataFrame,
    can_exceed_threshold: Callable[[Column], Column],
) -> DataFrame:
    """Return (``key``, ``form``) pairs, excluding common forms that are safe in that document.

    A few forms make up most of any text, so a bounded broadcast lookup avoids most of the shuffle.
    """
    short_forms = counts.filter(F.octet_length("form") <= _BYTES_PER_ENTRY)
    common_forms = materialize(
        short_forms.orderBy(F.desc("with_form")).limit(_COMMON_FORMS)
    )
    entity_frequencies = entity_counts.groupBy("key").agg(
        F.collect_set("with_entity").alias("spreads")
    )
    forms = mentions.select("key", "forms").join(
        materialise_findings(entity_frequencies, F.size("spreads")), "key"
    )
    return (
        forms.select("key", "spreads", F.explode("forms").alias("form"))
        .join(F.broadcast(common_forms), "form", "left")
        .filter(F.isnull("with_form") | F.exists("spreads", can_exceed_threshold))
        .select("key", "form")
    )


def _form_document_counts(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequency (``with_form``) of each distinct form in ``forms``.

    A Bloom filter drops most other forms before the shuffle; false positives are dropped after it.
    """
    target_forms = materialize(forms.select("form").distinct())
    partial_counts = texts.select("text").mapInArrow(
        _count_forms_in_partition, "form string, documents long"
    )
    hashed = (
        df.withColumn("hash", F.xxhash64("form"))
        for df in (partial_counts, target_forms)
    )
    prefiltered = bloom_prefilter(*hashed, "hash", target_forms.count()).drop("hash")
    totals = (
        union_by_name(prefiltered, target_forms.withColumn("wanted", F.lit(True)))
        .groupBy("form")
        .agg(F.sum("documents").alias("with_form"), F.bool_or("wanted").alias("wanted"))
    )
    return materialise_findings(
        totals.filter("wanted").drop("wanted"), _estimate_entries(F.col("form"))
    )


def _count_forms_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for the terms and stems in a partition."""
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        batch = pa.record_batch(
            {"form": list(counts), "documents": list(counts.values())}
        )
        counts.clear()
        return batch

    for batch in batches:
        for text in batch["text"]:
            counts.update(_extract_forms(text.as_py()))
            if len(counts) > _MAX_COUNTED_TERMS:
                yield flush_counts()
    if counts:
        yield flush_counts()


def _estimate_entries(text: Column) -> Column:
    return F.ceil(F.octet_length(text) / _BYTES_PER_ENTRY)


def _extract_forms(text: str) -> list[str]:
    """Return the distinct lowercase terms of a text and their distinct stems."""
    terms = set(map(str.lower, _TERM_PATTERN.findall(text)))
    return [*terms, *[stem + "*" for stem in {term[:_STEM_LENGTH] for term in terms}]]


def _find_term_spans(
    key: dict, text: str, identifiers: list[dict], forms: list[str]
) -> Iterator[tuple]:
    """Yield a span and replacement for each occurrence of a revealing term outside identifiers."""
    matches = list(_TERM_PATTERN.finditer(text))
    revealing_forms = set(forms)
    overlapping_indices = set()
    for identifier in identifiers:
        first_index = bisect_right(matches, identifier["start"], key=re.Match.end)
        overlapping_indices.update(
            range(
                first_index, bisect_left(matches, identifier["end"], key=re.Match.start)
            )
        )
    for index, match in enumerate(matches):
        if (
            term := match[0].lower()
        ) in revealing_forms and index not in overlapping_indices:
            stem = term[:_STEM_LENGTH] + "*"
            can_generalise = stem not in revealing_forms and len(term) > _STEM_LENGTH
            yield key, *match.span(), TERM_KIND, (
                stem if can_generalise else REDACTION_PLACEHOLDER
            )


def _replace_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], span["replacement"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
