"""Tests for PII redaction and revealing terms. All names, addresses and numbers are synthetic."""

import random
import re

from lakeprep.llm.personal_data import Detector
from lakeprep.llm.sanitisation import ENTITIES_PER_BLOCK, SanitisationPolicy, sanitise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def sanitised(spark, texts, policy=SanitisationPolicy()):
    return [
        row.sanitised
        for row in collect_sorted_by_id(
            sanitise(create_corpus_df(spark, texts), policy)
        )
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "255",
        "0256",
        "007",
    ]
    fragments += [*"@..-+_ \n", "x", "😀", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000001.2.3.4",
    ]
    actual = collect_sorted_by_id(sanitise(create_corpus_df(spark, texts)))
    pii_spans = [
        [span[:3] for span in row.spans if span.kind != "term"] for row in actual
    ]
    assert pii_spans == [reference_find_pii_spans(text) for text in texts]
    assert {
        span[0] for spans in pii_spans for span in spans
    } == REFERENCE_DETECTORS.keys()


def test_long_runs_and_many_spans_avoid_quadratic_time(spark):
    long_runs = ["a" * 500_000 + " @", "1" * 500_000 + ".1", "+" + "1 " * 200_000]
    many_emails = " ".join(f"u{number}@example.org" for number in range(5000))
    actual = sanitised(spark, [*long_runs, "a@b" + ".c" * 50_000, many_emails])
    assert actual == [*long_runs, "[EMAIL]", " ".join(["[EMAIL]"] * 5000)]


def test_redacts_only_detected_spans(spark):
    expected_by_text = {
        "\ufeff😀 a@example.org,\ufeff 10.0.0.1\ufeff!": "\ufeff😀 [EMAIL],\ufeff [IP]\ufeff!",
        "10.0.0.1@example.org": "[EMAIL]",
        "+1 555 010 0199@example.org": "[PHONE][EMAIL]",
        "4111 1111 1111 1112 fails": "4111 1111 1111 1112 fails",
        None: None,
    }
    assert sanitised(spark, expected_by_text) == list(expected_by_text.values())


def test_revealing_terms_are_generalised_or_removed(any_spark):
    """Other words share a prefix with "Thornbury" but not "Zyxwort", and "write" is common."""
    background = [f"{generate_text(seed, 30)} write thorough" for seed in range(100)]
    signed = [f"Zyxwort of Thornbury{n * ' '} write to z@example.org" for n in range(4)]
    rare = ["Quibblesnatch q@example.org"] * 2
    actual = sanitised(any_spark, [*background, *signed, *rare])
    assert actual[:100] == background
    assert actual[100:104] == [
        f"[REMOVED] of tho*{n * ' '} write to [EMAIL]" for n in range(4)
    ]
    assert actual[104:] == ["[REMOVED] [EMAIL]"] * 2


def test_single_document_entity_redacts_name_but_not_incidental_term(spark):
    """Without smoothing, "seldom" would disclose 0.91 of the address's information content."""
    texts = ["Quibblesnatch seldom writes q@example.org", "seldom", *["writes"] * 2000]
    assert sanitised(spark, texts) == ["[REMOVED] seldom writes [EMAIL]", *texts[1:]]


def test_redacts_revealing_term_at_any_distance_from_entity(any_spark):
    body = "and so on " * 50
    documents = [
        f"Zyxwort {body * n}ZYXWORT {body}zyxwort@example.org" for n in range(1, 5)
    ]
    actual = collect_sorted_by_id(
        sanitise(create_corpus_df(any_spark, [*documents, *[body] * 100]))
    )
    expected = [f"[REMOVED] {body * n}[REMOVED] {body}[EMAIL]" for n in range(1, 5)]
    assert [row.sanitised for row in actual] == [*expected, *[body] * 100]
    assert [span.kind for span in actual[0].spans] == ["email", "term", "term"]


def test_every_entity_block_is_paired_with_all_document_terms(spark):
    entries = [f"Name{n} u{n}@example.org" for n in range(2 * ENTITIES_PER_BLOCK + 1)]
    actual = sanitised(spark, [" ".join(entries), *entries])
    assert actual == [
        " ".join(["nam* [EMAIL]"] * len(entries)),
        *["nam* [EMAIL]"] * len(entries),
    ]


def test_stem_does_not_leak_part_of_entity(spark):
    actual = sanitised(spark, [*["Müller@example.org"] * 2, *["Müll"] * 50])
    assert actual == [*["[REMOVED][EMAIL]"] * 2, *["Müll"] * 50]


def test_threshold_is_fraction_of_entity_information_content(spark):
    """The entity has 4 bits; "cough" discloses 3, as half of its documents contain the entity."""
    texts = ["cough measles"] * 4 + ["cough"] * 4 + ["well"] * 56
    detectors = [Detector("illness", "measles")]
    strict, lenient = (
        sanitised(spark, texts, SanitisationPolicy(detectors, threshold))
        for threshold in (0.74, 0.76)
    )
    assert (strict[0], lenient[0]) == ("[REMOVED] [ILLNESS]", "cough [ILLNESS]")
    assert strict[4:] == texts[4:]
