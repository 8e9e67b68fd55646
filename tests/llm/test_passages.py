import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintworks.errors import RequestError
from stintworks.llm import queries
from stintworks.llm.anchors import JoinedTexts
from stintworks.llm.bwt import build_lcp_array, build_suffix_array, label_windows
from stintworks.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_prose,
    read_stored_rows,
)

small_alphabet_bytes = st.lists(
    st.sampled_from(b"\x00ab\xff"), min_size=4, max_size=40
).map(bytes)


def brute_force_deduplicate(rows, width=50):
    """Return (ID, removed spans, kept bytes) per row by mapping each window to its first document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, data in sorted(encoded, key=lambda row: (row[0] is None, row[0] or 0)):
        spans = []
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                != doc_id
            ):
                extends_previous = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if extends_previous else start, start + width)
                )
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append((doc_id, spans, kept_bytes))
    return sorted(results, key=repr)


def run_passage_dedup(spark, rows, *args):
    ids, texts = zip(*rows)
    result = remove_repeated_passages(
        make_documents(spark, texts, ids), *args
    ).collect()
    return sorted(
        ((r.doc_id, [*map(tuple, r.spans)], bytes(r.kept)) for r in result), key=repr
    )


@settings(deadline=None, database=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=6), st.integers(1, 20))
def test_suffix_and_lcp_arrays_match_brute_force(strings, limit):
    strings += strings[:1]
    symbols = np.array(
        [s for text in strings for s in [*(b + 1 for b in text), 0]], np.uint16
    )
    suffixes = [text[start:] for text in strings for start in range(len(text) + 1)]
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )

    def common_prefix_length(left, right):
        return sum(
            left[:n] == right[:n]
            for n in range(1, min(len(left), len(right), limit) + 1)
        )

    expected = [
        0,
        *(
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=6))
def test_windows_share_label_if_and_only_if_equal(strings):
    windows = [
        text[start : start + 4] for text in strings for start in range(len(text) - 3)
    ]
    data = np.frombuffer(b"".join(strings), np.uint8)
    labels = label_windows(data, np.array([*map(len, strings)]), 4).tolist()
    assert (
        len(set(windows))
        == len(set(labels))
        == len(set(zip(windows, labels, strict=True)))
    )


@pytest.mark.parametrize("width", [10, 11, 50, 200])
def test_equal_windows_get_equal_keys_regardless_of_position(width):
    text = generate_prose(1, 9000).encode()
    texts = JoinedTexts.of(
        [b"ab" * 150, b"", text, b"short", text[77:] + b"ab" * 150], width
    )
    key_by_window, total_windows = {}, 0
    for start, num_windows, key in zip(*texts.anchored_runs()):
        total_windows += num_windows
        for offset in range(start, start + num_windows):
            assert (
                key_by_window.setdefault(texts.data[offset : offset + width], key)
                == key
            )
    assert total_windows == np.maximum(np.diff(texts.offsets) - width + 1, 0).sum()


def test_removes_passages_of_at_least_50_bytes_from_later_documents_only(spark):
    passage = generate_prose(2, 30)[:50]
    rows = [
        (5, f"<{passage}>"),
        (9, f"[{passage}]"),
        (7, f"({passage[:49]})"),
        (1, "x" * 300),
    ]
    assert run_passage_dedup(spark, rows) == [
        (1, [], b"x" * 300),
        (5, [], f"<{passage}>".encode()),
        (7, [], f"({passage[:49]})".encode()),
        (9, [(1, 51)], b"[]"),
    ]


@pytest.mark.parametrize("width, group_bytes", [(50, 2**22), (50, 4096), (13, 2**22)])
def test_edge_cases_and_frequent_passages_match_brute_force(spark, width, group_bytes):
    rng = random.Random(3)
    shared_text = generate_prose(3, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "=" * 700,
        "=" * 60,
        "abc" * 90,
        "cab" * 40,
    ]
    texts += [
        f"{generate_prose(n, 8)} {shared_text[rng.randrange(40) :]} {generate_prose(-n, 8)}"
        for n in range(60)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(5)]
    texts += [
        shared_text[:30],
        shared_text[30:],
        "é" * 40,
        "è" + "é" * 40,
        "©" + "é" * 24 + "è",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        (600, generate_prose(4, 40)),
        (600, generate_prose(4, 40)),
        (None, generate_prose(4, 40)),
        (2**62, shared_text),
    ]
    assert run_passage_dedup(
        spark, rows, width, group_bytes
    ) == brute_force_deduplicate(rows, width)


@pytest.mark.parametrize("hot_id", [30, None])
def test_dedup_with_hot_key_matches_brute_force(spark, hot_id):
    texts = [
        f"{generate_prose(n % 45, 15)} {generate_prose(n % 7, 15)} {generate_prose(100 + n, 15)}"
        for n in range(120)
    ]
    rows = [*enumerate(texts[:60]), *((hot_id, text) for text in texts[20:])]
    rows += [(hot_id, texts[-1])] * 20
    assert run_passage_dedup(spark, rows, 50, 4096) == brute_force_deduplicate(rows)


def test_long_text_is_searched_in_full(spark):
    long_text = generate_prose(5, 150_000)
    rows = [
        (0, long_text[-80:]),
        (1, long_text),
        (2, long_text[100_000:]),
        (3, "la " * 100_000),
        (4, "la " * 99),
    ]
    assert run_passage_dedup(spark, rows) == brute_force_deduplicate(rows)


def test_split_multibyte_character_becomes_replacement_character(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, ["x" * 49 + "é", "x" * 49 + "è!"])
    )
    assert result_df.where("doc_id = 1").first().text == "�!"


def test_rejects_too_small_min_length(spark):
    with pytest.raises(RequestError):
        remove_repeated_passages(make_documents(spark, []), min_length=9)


def test_job_matches_brute_force_and_shuffles_text_once(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_data, "documents")
    ]
    expected = set()
    for doc_id, spans, kept_bytes in brute_force_deduplicate(rows):
        removed_length = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                digest,
            )
        )
    result_df = queries.repeated_passages(spark, sample_data)
    assert set(map(tuple, result_df.collect())) == expected
    plan = get_executed_plan(result_df)
    assert (
        len(re.findall(r"FileScan.*text#", plan)) == 1
        and "hashpartitioning(group" not in plan
    )
