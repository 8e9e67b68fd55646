"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs twice: on the raw text, and on its normalised form (see `deobfuscation`), whose spans
are mapped back to source offsets. Every pattern runs in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from stintworks.llm.columns import text_or_empty
from stintworks.llm.deobfuscation import NormalisedText

PII_TYPES = ("email", "ip", "card", "phone")

# Digits without a country code are ambiguous, so they only count as a phone number if spelled out.
_BARE_NUMBER = "bare number"
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Matches common card number formats, even when they appear next to other numbers.
_DELIMITED_CARD = re.compile(
    r"\d(?<!\d\d)(?:\d{15,18}|\d{3}(?:-\d{4}){3})(?!\d)", re.ASCII
)

_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match at code points [start, end); `disguised` if found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in the text, sorted by kind and then start. Spans may overlap."""
    found = {
        (kind, *span): False for kind in PII_TYPES for span in _DETECTORS[kind](text)
    }
    normalised = NormalisedText(text)
    coverage_masks = {
        kind: _build_span_mask(
            len(text), (bounds for span_kind, *bounds in found if span_kind == kind)
        )
        for kind in PII_TYPES
    }
    for kind, span in _detect_sequentially(normalised.text):
        start, end = normalised.source_span(*span)
        if kind == _BARE_NUMBER:
            if not any(map(str.isalpha, text[start:end])):
                continue
            kind = "phone"
        if 0 in coverage_masks[kind][start:end]:
            found[kind, start, end] = True
    spans = (
        Span(*span_key, is_obfuscated) for span_key, is_obfuscated in found.items()
    )
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def redact_text(text: str) -> str:
    """Replace each PII span with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`.

    Overlapping spans are merged and use the placeholder of the earliest span (the longest on ties).
    """
    parts, position = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add or overwrite a `spans` column with the result of `find_pii_spans` on each full `text`.

    Null or empty text has no spans. Rows, including duplicates, are processed independently without
    a shuffle.
    """

    @arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py()) for text in texts], _SPAN_LIST_TYPE
        )

    return documents.withColumn("spans", find_spans(text_or_empty()))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Apply `redact_text` to the `text` column, preserving all rows and null values."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            [raw_text and redact_text(raw_text) for raw_text in raw_texts], pa.string()
        )

    return documents.withColumn("text", redact("text"))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match domains first, then scan back for the local part, to avoid rescanning long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    if not 16 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


def _is_plausible_phone(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    is_sequential = digits in string.digits or digits[::-1] in string.digits
    return 7 <= len(digits) <= 15 and not is_sequential


def _make_regex_detector(pattern: re.Pattern, is_valid: Callable[[str], bool]):
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _make_regex_detector(_IP, _is_ip),
    "card": _make_regex_detector(_DIGIT_RUN, _is_card),
    "phone": _make_regex_detector(_PHONE, _is_phone),
}
_ORDERED_DETECTORS = [*_DETECTORS.items()]
_ORDERED_DETECTORS.insert(-1, ("card", _make_regex_detector(_DELIMITED_CARD, _is_card)))
_ORDERED_DETECTORS.append(
    (_BARE_NUMBER, _make_regex_detector(_DIGIT_RUN, _is_plausible_phone))
)


def _detect_sequentially(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Run detectors in order, masking earlier matches so that adjacent numbers are not missed."""
    for kind, detect in _ORDERED_DETECTORS:
        parts, position = [], 0
        for start, end in detect(text):
            yield kind, (start, end)
            parts += [text[position:start], "\0" * (end - start)]
            position = end
        text = "".join([*parts, text[position:]])


def _build_span_mask(length: int, spans: Iterator[list[int]]) -> bytearray:
    mask = bytearray(length)
    for start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask
