"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintworks.llm import queries
from stintworks.llm.deobfuscation import NormalisedText
from stintworks.llm.pii import find_pii_spans, redact_personal_data, redact_text
from tests.llm.corpus import make_documents, generate_prose, read_stored_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = [
    *"a@.-_+ (0🙂é​１ﬁſ",
    "25",
    "300",
    "1.",
    "b.c",
    "4111111111111111",
    "+1 555 010 ",
]
PIECES += [" at ", " dot ", "[at]", "one", " five ", "plus "]
tricky_texts = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)


def find_reference_spans(text):
    """Find PII spans using the reference regexes, which take quadratic time on long words."""

    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(tricky_texts)
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(max_examples=300, deadline=None, database=None)
@given(tricky_texts, tricky_texts)
def test_normalised_offset_maps_to_source_offset(prefix, suffix):
    normalised = NormalisedText(f"{prefix}§{suffix}")
    offset = normalised.text.index("§")
    assert normalised.source_span(offset, offset + 1) == (len(prefix), len(prefix) + 1)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)example(.)org"),
        ("email", "jane at example dot org"),
        ("email", "jane dot doe AT mail DOT example DOT org"),
        ("email", "jane.doe at example.org"),
        ("email", "jane @ example . org"),
        ("email", "jane_at_example_dot_org"),
        ("email", "jаne＠ex​ample．org"),
        ("email", "ﬁona@example.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "１９２．０．２．１７"),
        ("card", "four" + " one" * 15),
        ("card", "4111 1111 one-one-one-one 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one five five five, oh one zero, one two three four"),
        ("phone", "+49 drei null 5550 1234"),
        ("phone", "+1 555‑010‑1234"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguise):
    text = f"🙂 ﬁrst​ (at) two two: {disguise}, thanks"
    start = text.index(disguise)
    assert (kind, start, start + len(disguise), True) in find_pii_spans(text)
    assert redact_text(text) == text.replace(disguise, f"[{kind.upper()}]")


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. One or two of them stayed at home.",
        "Look at example dot com, or read the notes at example.org today.",
        "Version 1.2.3 costs 4111111111111112 at 10.30, or 300.1.1.1, plus 5 percent.",
        "Count one two three four five six seven eight nine.",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert redact_text(text) == text


def test_redacts_adjacent_numbers_separately():
    text = "un +1 (555) 010-1234 4111111111111111 192.0.2.17 un"
    assert redact_text(text) == "un [PHONE] [CARD] [IP] un"


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", " ", "one ", " at ", "[", "_at"]
)
def test_redacts_repetitive_text_in_linear_time(unit):
    assert redact_text(f"{unit * 50_000}; x@example.org").endswith("; [EMAIL]")


def test_redaction_keeps_every_row(spark):
    long_text = generate_prose(1, 100_000)
    df = make_documents(
        spark, [None, "", f"{long_text} x@example.org", "192.0.2.1", "192.0.2.1"]
    )
    texts = [row.text for row in sorted(redact_personal_data(df).collect())]
    assert texts == [None, "", f"{long_text} [EMAIL]", "[IP]", "[IP]"]


def test_job_matches_reference_patterns_and_does_not_flag_clean_documents(
    spark, sample_data
):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_data).collect()
    }
    for document in read_stored_rows(sample_data, "documents"):
        row, spans = results_by_id.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(",")) and bool(
            serialised_spans
        ) == bool(row.spans)
    assert not results_by_id


# These addresses and numbers are synthetic test data.
@pytest.mark.parametrize(
    "disguise, kind",
    [
        ("jane&#64;example&period;org", "EMAIL"),
        ("&#x6a;ane%40example.org", "EMAIL"),
        ("j a n e @ e x a m p l e . o r g", "EMAIL"),
        ("ana punto ruiz arroba example punto org", "EMAIL"),
        ("jean arobase example point org", "EMAIL"),
        ("hans (ät) example [punkt] org", "EMAIL"),
        ("plus four four double seven double oh nine triple oh one two", "PHONE"),
        ("five five five, zero one four two", "PHONE"),
        ("two zero two 555 oh one four two", "PHONE"),
    ],
)
def test_redacts_exact_span_of_escaped_spaced_and_non_english_pii(disguise, kind):
    assert (
        redact_text(f"Née &#233;: {disguise}. Thanks")
        == f"Née &#233;: [{kind}]. Thanks"
    )


@pytest.mark.parametrize(
    "text",
    [
        "Count one, two, three, four, five, six, seven, eight.",
        "Order 5550142 rose by 5%40.5 (at) most, a double six.",
        "Una arroba pesa poco, y punto final.",
        "Sold a b @ 4 each",
    ],
)
def test_non_pii_numbers_and_symbols_are_not_redacted(text):
    assert redact_text(text) == text
