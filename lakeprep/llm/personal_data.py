"""Column expressions that detect PII: email addresses, IP addresses, card and phone numbers.

A span is a struct of ``kind``, ``start`` and ``end``, using zero-based code point offsets with an
exclusive end. Runtime is roughly linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.functions.names import bind
from lakeprep.llm.frames import prefix_scan

SPANS_TYPE = "array<struct<kind string, start int, end int, value string>>"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Detector:
    """Detects one kind of PII: matches of the Java regex ``pattern`` that pass ``is_valid``.

    The pattern must not match the empty string. Texts that do not match the ``hint`` regex are
    skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return address.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}+$")


def _is_card_number(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(number)).between(16, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent a long run of
# letters or digits from being rescanned at every position or from overflowing the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _has_valid_octets),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number),
)


def find_spans(text: Column, detector: Detector) -> Column:
    """Return the valid leftmost non-overlapping matches as spans, each with its ``value``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), build_span)

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(F.lit(detector.kind), end - F.length(value), end, value)

    spans = bind(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
    ).cast(SPANS_TYPE)
    valid_spans = F.filter(spans, lambda span: detector.is_valid(span["value"]))
    return F.when(text.rlike(detector.hint), valid_spans).otherwise(
        F.array().cast(SPANS_TYPE)
    )


def to_utf32(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32 so that :func:`cut` can slice it without scanning."""
    return F.encode(text, "UTF-32")


def cut(utf32_text: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)``, truncated at the end of the text."""
    sliced = F.substring(
        utf32_text, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), sliced), "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``.

    When spans overlap, all covered characters are removed. A span contained in another emits no
    replacement.
    """

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], (-span["end"]).alias("longest"), span.alias("span")
        )

    def rewrite(source: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.when(index > 0, max_ends[index - 1]).otherwise(0)
            gap = cut(source, prev_end, span["start"])
            return F.when(span["end"] > prev_end, F.concat(gap, span["replacement"]))

        tail = cut(source, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        inputs = F.struct(
            to_utf32(text).alias("source"),
            prefix_scan(sorted_spans["end"], F.greatest).alias("reached"),
        )
        return bind(
            inputs, lambda args: rewrite(args["source"], sorted_spans, args["reached"])
        )

    rewritten = bind(
        F.sort_array(F.transform(spans, add_sort_key))["span"], replace_sorted_spans
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
