"""Test that content-defined chunking is shift-resistant and chunk deduplication matches a sequential reference."""

import itertools
import math
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from creditroll.llm.arrays import lengths_to_offsets
from creditroll.llm.chunk_dedup import Chunker, gear_hashes, remove_repeated_chunks
from tests.helpers import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_rows


def split_chunks(*texts):
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    boundaries = Chunker().cuts(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets([len(text) for text in encoded]),
    )
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


def reference_chunk_dedup(docs):
    chunked = [
        (doc_id, math.inf if doc_id is None else doc_id, split_chunks(text or ""))
        for doc_id, text, *_ in docs
    ]
    first_rank = {}
    for _, rank, chunks in sorted(chunked, key=lambda row: row[1]):
        for chunk in chunks:
            first_rank.setdefault(chunk, rank)
    for doc_id, rank, chunks in chunked:
        first_index = {chunk: i for i, chunk in reversed(list(enumerate(chunks)))}
        flagged = [
            (first_rank[chunk] < rank or first_index[chunk] < i, chunk)
            for i, chunk in enumerate(chunks)
        ]
        deduplicated = b""
        for is_duplicate, run in itertools.groupby(flagged, key=lambda pair: pair[0]):
            run, bytes_by_source = [chunk for _, chunk in run], Counter()
            for chunk in run:
                bytes_by_source[first_rank[chunk]] += len(chunk)
            deduplicated += (
                b""
                if is_duplicate and max(bytes_by_source.values()) >= 64
                else b"".join(run)
            )
        yield doc_id, deduplicated, len(chunks)


@given(st.binary(min_size=1, max_size=60))
def test_hashes_follow_the_gear_recurrence(data):
    gear = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in data]
    expected = list(
        itertools.accumulate(gear, lambda acc, x: ((acc << 1) + x) & 0xFFFF)
    )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.lists(st.text("ab é😀", max_size=400), max_size=4))
def test_chunks_respect_utf8_boundaries_and_are_independent_of_batching(texts):
    batch_chunks = split_chunks(*texts)
    assert batch_chunks == [chunk for text in texts for chunk in split_chunks(text)]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2_000)
    before = split_chunks(text)
    after = split_chunks("A new opening. " + text[:5_000] + " an aside " + text[5_000:])
    assert len(set(before) - set(after)) <= 6 < 200 < len(before)
    assert len({len(chunk) for chunk in before}) > 20


def test_text_without_hash_peaks_is_split_at_max_chunk_size():
    assert [len(chunk) for chunk in split_chunks("a" * 600)] == [256, 256, 88]


def test_removes_shifted_duplicates_and_preserves_unique_documents(spark):
    passages = [generate_text(f"passage {i}", 51) for i in range(100)]
    docs = [
        (
            n,
            f"{generate_text(n, 20 + n % 37)} {passages[n % 100]} {generate_text(-n - 1, 30)}",
        )
        for n in range(200)
    ]
    docs += [(n, generate_text(n, 300)) for n in range(200, 300)]
    for row in remove_repeated_chunks(
        documents(spark, docs), block_bytes=20_000
    ).collect():
        assert (
            (bytes(row.kept).decode() != docs[row.doc_id][1])
            == bool(row.spans)
            == (100 <= row.doc_id < 200)
        )


def test_matches_reference_on_sample_edge_cases_and_many_duplicates(spark, sample_dir):
    docs = (
        read_rows(sample_dir)
        + edge_case_rows()
        + [(1_000 + i, generate_text("copy", 50)) for i in range(300)]
    )
    result = remove_repeated_chunks(
        documents(spark, docs), block_bytes=50_000
    ).collect()
    assert rows(
        [(row.doc_id, bytes(row.kept), row.n_chunks) for row in result]
    ) == rows(list(reference_chunk_dedup(docs)))
    assert all(
        row.n_bytes - len(row.kept) == sum(end - start for start, end in row.spans)
        for row in result
    )
