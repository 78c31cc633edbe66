"""Test suffix arrays against naive sorting, and substring deduplication against a sliding-window reference."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditroll.llm import queries
from creditroll.llm.suffix_array import common_prefix_lengths, suffix_array
from creditroll.llm.suffix_dedup import remove_repeated_substrings
from tests.helpers import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_rows


def reference_suffix_dedup(docs, window):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in docs
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    for doc_id, rank, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, docs, window, **options):
    result = remove_repeated_substrings(
        documents(spark, docs), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert rows(actual) == rows(list(reference_suffix_dedup(docs, window)))


@given(st.lists(st.sampled_from([1, 2, 3, 255]), max_size=80).map(bytes))
def test_full_depth_suffix_and_lcp_arrays_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    depth = len(data) + 1
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    order = suffix_array(text, depth)
    assert order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert common_prefix_lengths(text, order, depth)[1:].tolist() == expected_lcp


@given(
    st.lists(st.sampled_from([0, 1, 200]), max_size=80).map(bytes), st.integers(1, 6)
)
def test_limited_depth_sorts_suffixes_by_prefix(data, depth):
    order = suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    passage = generate_text(1, 40)
    docs = [
        (1, passage),
        (2, f"<{passage[:50]}>"),
        (3, f"[{passage[60:109]}]"),
        (4, passage[:25]),
        (5, passage[25:50]),
    ]
    result = remove_repeated_substrings(documents(spark, docs)).collect()
    assert {row.doc_id: bytes(row.kept).decode() for row in result} == {
        **dict(docs),
        2: "<>",
    }


@pytest.mark.parametrize("window, hot", [(2, 10_000), (9, 3), (14, 10_000)])
def test_dense_repeats_over_small_alphabet_match_reference(spark, window, hot):
    rng = random.Random(window)
    docs = [
        (rng.randrange(150), "".join(rng.choices("aaab\0é", k=rng.randrange(90))))
        for _ in range(200)
    ]
    assert_matches_reference(
        spark, docs, window, hot_occurrences=hot, block_bytes=1_500
    )


@pytest.mark.parametrize("hot", [20, 10_000])
def test_heavy_duplication_and_boilerplate_match_reference(spark, hot):
    base_words = generate_text(1, 60).split()
    boilerplate = generate_text(2, 8)
    docs = [(doc_id, " ".join(base_words)) for doc_id in range(0, 900, 3)]
    docs += [
        (n, " ".join(base_words[: n % 60] + [str(n)] + base_words[n % 60 :]))
        for n in range(1, 900, 3)
    ]
    docs += [
        (
            n,
            f"{generate_text(n, 9)}\n{boilerplate}\n{generate_text(-n, 9)} "
            + "no " * (n % 40),
        )
        for n in range(2, 900, 3)
    ]
    assert_matches_reference(spark, docs, 50, hot_occurrences=hot)


def test_edge_case_rows_match_reference(spark):
    assert_matches_reference(spark, edge_case_rows() + [(20, "a" * 70)], 50)


def test_query_returns_sha256_of_retained_bytes(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_suffix_dedup(
            read_rows(sample_dir), 50
        )
    ]
    assert rows(queries.suffix_array_dedup(spark, sample_dir)) == rows(expected)
