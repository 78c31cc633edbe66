"""Test bin packing against exhaustive search, token ids against the tokenizer, and sequence assembly by round trip."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from creditroll.llm import queries, tokens
from creditroll.llm.bin_packing import best_fit_decreasing, fix_dominant_bins, plan_bins
from creditroll.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from creditroll.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.helpers import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_rows

FRAGMENTS = [
    *"a.,'s7é’語😀 \t\n\r\x1c\x85\xa0᠎ ​　\0",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@cache
def encoder():
    return CachingEncoder(get_tokenizer_path())


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_pieces(docs, capacity):
    for doc_id, text, *_ in docs:
        ids = tokenizer().encode(text or "", add_special_tokens=False).ids + [2]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, pack_ids(ids[start:end])


def optimal_bin_count(items, capacity):
    @cache
    def search(item_index, loads):
        if item_index == len(items):
            return len(loads)
        candidates = [
            (*loads[:n], load + items[item_index], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            search(item_index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def count_item_sizes(plan):
    return Counter(size for pattern in plan.elements() for size in pattern)


def assert_gapless(assignments, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(7, 14), max_size=10))
def test_fix_dominant_bins_preserves_optimal_bin_count(items):
    fixed, remaining = fix_dominant_bins(Counter(items), 30)
    assert count_item_sizes(fixed) + remaining == Counter(items) and all(
        sum(pattern) <= 30 for pattern in fixed
    )
    assert fixed.total() + optimal_bin_count(
        list(remaining.elements()), 30
    ) == optimal_bin_count(items, 30)


def test_fix_dominant_bins_handles_single_items_pairs_and_triples():
    assert fix_dominant_bins({99: 5, 60: 2, 40: 3, 30: 2}, 100) == (
        {(99,): 5, (60, 40): 2, (40, 30, 30): 1},
        {},
    )


@given(st.lists(st.integers(1, 50), max_size=120))
def test_best_fit_on_counts_matches_per_item_reference(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    plan = best_fit_decreasing(Counter(items), 50)
    assert sorted(map(sum, plan.elements())) == sorted(loads) and count_item_sizes(
        plan
    ) == Counter(items)


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    size_counts = {
        size: rng.randrange(10**10, 2 * 10**10) * 100 // (100 + size)
        for size in range(1, 1025)
    }
    plan = plan_bins(size_counts, 1024)
    assert sum(len(set(pattern)) for pattern in plan) < 10_000
    assert plan.total() * 1024 < 1.0001 * sum(
        size * count for size, count in size_counts.items()
    )
    with pytest.raises(ValueError, match="between"):
        plan_bins({1025: 1}, 1024)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
@example(["a\n <|endoftext|>  b", "", " "])
def test_caching_encoder_matches_tokenizer_on_full_text(texts):
    expected = [
        pack_ids(tokenizer().encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder().encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5_000)
    for text in (generate_text(seed, 700) for seed in range(5)):
        expected = pack_ids(tokenizer().encode(text, add_special_tokens=False).ids)
        assert encoder().encode(pa.array([text])).to_pylist() == [expected]


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="byte-level"):
        CachingEncoder(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("capacity", [2, 1024])
def test_edge_case_sequences_contain_every_piece_at_its_offset(spark, capacity):
    docs = [
        row for row in edge_case_rows() if capacity > 2 or len(row[1] or "") < 1_000
    ]
    pieces_df = tokenize_and_split(
        documents(spark, docs), get_tokenizer_path(), capacity
    )
    assignments = assign_to_sequences(
        pieces_df.withColumns({"offset": lit("stale"), "key": lit(7)}), capacity
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(assignments).collect()
    }
    assignments = assignments.collect()
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in assignments
    ]
    assert rows(actual) == rows(list(reference_pieces(docs, capacity)))
    assert assert_gapless(assignments, capacity) == len(sequences) and {
        row.key for row in assignments
    } == {7}


def test_query_matches_reference_checksums_with_little_padding(spark, data_root):
    assignments = queries.packed_pieces(spark, f"{data_root}/sf0.01").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(read_rows(f"{data_root}/sf0.01"), 1024)
    ]
    assert rows([row[:5] for row in assignments]) == rows(expected)
    assert assert_gapless(assignments, 1024) * 1024 < 1.01 * sum(
        row.length for row in assignments
    )
