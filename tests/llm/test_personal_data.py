"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from collections import Counter
from itertools import product
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caskledger.llm import personal_data
from caskledger.llm.identifiers import find_identifiers
from caskledger.llm.personal_data import RedactionPolicy, find_personal_data, sanitise
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows, values


def reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match: str) -> bool:
        weighted_digits = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(x - 9 * (x > 9) for x in weighted_digits) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_sanitise(
    texts: list[str], policy: RedactionPolicy = RedactionPolicy()
) -> list[str]:
    """Redact texts by brute force, scoring each identifier against every term and stem in its text."""
    terms = [{term.lower() for term in re.findall(r"\w+", text)} for text in texts]
    forms = [doc_terms | {term[:3] + "*" for term in doc_terms} for doc_terms in terms]
    entities = [
        {text[start:end] for _, start, end in reference_identifiers(text)}
        for text in texts
    ]
    form_counts, entity_counts = (
        Counter(x for doc in per_doc for x in doc) for per_doc in (forms, entities)
    )
    pair_counts = Counter(
        pair for doc_sets in zip(entities, forms) for pair in product(*doc_sets)
    )

    def is_quasi_identifier(entity: str, form: str) -> bool:
        self_information = log(len(texts) / entity_counts[entity])
        pair_count = pair_counts[entity, form]
        pmi = self_information + log(pair_count / form_counts[form])
        return (
            pair_count >= policy.min_documents
            and pmi > policy.max_disclosure * self_information
        )

    def redact(text: str, doc_entities: set[str], doc_forms: set[str]) -> str:
        quasi_identifiers = {
            form
            for entity, form in product(doc_entities, doc_forms)
            if is_quasi_identifier(entity, form)
        }
        identifier_spans = [
            (start, end, f"[{kind.upper()}]")
            for kind, start, end in reference_identifiers(text)
        ]
        spans = list(identifier_spans)
        for word in re.finditer(r"\w+", text):
            term = word[0].lower()
            stem = word[0].lower()[:3] + "*"
            if term in quasi_identifiers and not any(
                a <= word.start() < b for a, b, _ in identifier_spans
            ):
                can_generalise = len(term) > 3 and stem not in quasi_identifiers
                spans.append((*word.span(), stem if can_generalise else "[REDACTED]"))
        for start, end, replacement in sorted(spans, reverse=True):
            text = text[:start] + replacement + text[end:]
        return text

    return list(map(redact, texts, entities, forms))


def clinic() -> list[tuple[int, str]]:
    """Return rows where two rare terms always co-occur with one email; only one has a common stem."""
    sensitive_text = (
        "The note on Zorblaxia and Quuxville went to kim@clinic.example on day"
    )
    rows = [
        (doc_id, f"{sensitive_text} {prose(doc_id, 30)} Zorblaxia again.")
        for doc_id in range(3)
    ]
    common_text = "The note on zorro and the clinic went to kim, for example, on day"
    return rows + [
        (doc_id, f"{common_text} {prose(doc_id, 30)}") for doc_id in range(3, 60)
    ]


TEXT_FRAGMENTS = [*"aé@.-_ +(1", "25", "0256", "1.2.", "4111 1111", "11111111"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_identifiers(text)


def test_scans_long_character_runs_in_linear_time():
    text = "7" * 500_000 + " " + "a" * 500_000 + "@ " + "0" * 9000 + "1.2.3.4"
    assert [(kind, value) for kind, _, _, value in find_identifiers(text)] == [
        ("ip", "1.2.3.4")
    ]


def test_generalises_or_redacts_only_identifying_terms(spark, as_if_large):
    rows = clinic() + edge_case_rows()
    redacted_text = "The note on zor* and [REDACTED] went to [EMAIL] on day"
    # The trailing "again" is redacted too: it and its stem occur only in these three documents.
    expected = [
        (doc_id, f"{redacted_text} {prose(doc_id, 30)} zor* [REDACTED].")
        for doc_id in range(3)
    ]
    sanitised_df = sanitise(documents(spark, rows), RedactionPolicy(min_documents=3))
    assert_same_rows(sanitised_df.collect(), expected + rows[3:])


def test_default_policy_redacts_unique_name_cooccurring_with_email(spark):
    clean_rows = [
        (doc_id, "Ask the desk at example or call") for doc_id in range(1, 20)
    ]
    docs = documents(spark, [(0, "Ask Quuxley at q@shop.example or call"), *clean_rows])
    assert values(sanitise(docs)) == [
        (0, "Ask [REDACTED] at [EMAIL] or call"),
        *clean_rows,
    ]


@pytest.mark.parametrize(("far", "near"), [(1, 0), (3, 0), (7, 3)])
def test_redacts_name_regardless_of_distance_from_email(spark, far, near):
    body = "thank you for the order " * 40
    templates = [f"{{}} {body} {{}}"] * far + [f"{body} {{}} {{}}"] * near + [body] * 50
    rows = list(
        enumerate(text.format("Quuxley", "q@shop.example") for text in templates)
    )
    expected = list(
        enumerate(text.format("[REDACTED]", "[EMAIL]") for text in templates)
    )
    assert_same_rows(sanitise(documents(spark, rows)).collect(), expected)


@pytest.mark.parametrize(
    ("policy", "broadcast_rows"),
    [(RedactionPolicy(), 10**6), (RedactionPolicy(0.6, min_documents=2), 0)],
)
def test_sanitise_matches_brute_force(
    spark, configure, as_if_large, policy, broadcast_rows
):
    configure({"spark.caskledger.broadcastRows": broadcast_rows})
    rows = [
        (i, f"{prose(i % 6, 20)} {prose(i + 9, 30)} k{i % 9}@mail.example")
        for i in range(30)
    ]
    rows += [(i, prose(i, 60)) for i in range(30, 70)]
    rows += [(70, f"a@b.example {prose(70, 40)} c@d.example or k1@mail.example")] * 2
    doc_ids, texts = zip(*rows)
    expected = list(zip(doc_ids, reference_sanitise(texts, policy)))
    assert_same_rows(sanitise(documents(spark, rows), policy).collect(), expected)


def test_max_disclosure_limits_fraction_of_information_disclosed(spark):
    # The entity is in 3 of 63 documents and the term in 6, so log(63 / 6) / log(63 / 3) = 0.772.
    docs = documents(spark, clinic() + [(60 + i, "Quuxville") for i in range(3)])
    for threshold, expected_count in ((0.77, 3), (0.78, 6)):
        sanitised_df = sanitise(docs, RedactionPolicy(max_disclosure=threshold))
        assert sanitised_df.filter("text LIKE '%Quuxville%'").count() == expected_count


def test_offsets_use_code_points_and_redaction_merges_overlapping_spans(spark):
    text = (
        "🙂 x@10.0.0.1, 4111-1111-1111-1111 or +1 (555) 010-0199, not 4111111111111112"
    )
    docs = documents(
        spark, [(None, text), (None, text), (None, "or not 4111111111111112")]
    )
    expected_spans = [
        (2, 12, "email"),
        (4, 12, "ip"),
        (14, 33, "card"),
        (37, 54, "phone"),
    ]
    actual_spans = [
        [span[:3] for span in row.spans] for row in find_personal_data(docs).collect()
    ]
    assert sorted(actual_spans) == [[], expected_spans, expected_spans]
    redacted_text = "🙂 [EMAIL], [CARD] or [PHONE], not 4111111111111112"
    assert values(sanitise(docs), "text") == [
        ("or not 4111111111111112",),
        *[(redacted_text,)] * 2,
    ]


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    docs = documents(
        spark, [(doc_id, "Write to desk@shop.example") for doc_id in range(5)]
    )
    assert values(sanitise(docs), "text") == [("Write to [EMAIL]",)] * 5


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("common_forms", "most_looked_up"), [(1000, 200), (150, 2400)])
def test_prefilters_common_non_identifying_terms_before_shuffle(
    spark, configure, monkeypatch, common_forms, most_looked_up
):
    join_input_counts = []
    lookup_join = personal_data.lookup_join

    def lookup_join_spy(df, lookup_df, join_keys, *args):
        if join_keys == ["form"]:
            join_input_counts.append(df.count())
        return lookup_join(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(personal_data, "lookup_join", lookup_join_spy)
    monkeypatch.setattr(personal_data, "_COMMON_FORMS", common_forms, raising=False)
    configure({"spark.caskledger.broadcastRows": 0})
    common_text = " ".join(f"word{i}" for i in range(200))
    texts = [f"Name{i} {common_text} k{i}@mail.example" for i in range(40)] + [
        common_text
    ] * 20
    sanitised_df = sanitise(documents(spark, list(enumerate(texts))))
    assert_same_rows(sanitised_df.collect(), enumerate(reference_sanitise(texts)))
    assert 0 < sum(join_input_counts) <= most_looked_up
