"""Test SimHash fingerprints, BK-tree search and near-duplicate grouping against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from creditroll.llm import bk_tree, queries
from creditroll.llm.arrays import lengths_to_offsets
from creditroll.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    find_spanning_edges,
)
from tests.helpers import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_groups(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return groups


def group_by_hamming_distance(fingerprints, radius):
    pairs = itertools.combinations(set(fingerprints), 2)
    return connected_groups(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def reference_simhash_groups(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    groups = group_by_hamming_distance([value for _, value in fingerprints], 3)
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                n
                for n, other in fingerprints
                if other in groups[value] and n is not None
            ),
            default=None,
        )


def flip_random_bits(value, rng, max_flips):
    for bit in rng.sample(range(64), rng.randint(0, max_flips)):
        value ^= 1 << bit
    return value


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_forest_search_matches_brute_force_per_tree(radius):
    rng = random.Random(radius)
    offsets = lengths_to_offsets([1, 200, 40])
    centre = rng.getrandbits(64)
    nodes, query_hashes = (
        to_int64([flip_random_bits(centre, rng, 8) for _ in range(count)])
        for count in (offsets[-1], 90)
    )
    tree_ids = np.arange(90) % 3
    matches = bk_tree.search(
        bk_tree.build_forest(nodes, offsets), query_hashes, tree_ids, radius
    )
    in_radius = bk_tree.hamming_distance(query_hashes[:, None], nodes) <= radius
    expected = [
        (q, node)
        for q, node in zip(*np.nonzero(in_radius))
        if offsets[tree_ids[q]] <= node < offsets[tree_ids[q] + 1]
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize(
    "corpus_size, n_masks",
    [(0, 4), (10**6, 4), (10**8, 10), (10**10, 20), (10**13, 35)],
)
def test_fingerprints_three_bits_apart_always_share_a_bucket(corpus_size, n_masks):
    masks = bucket_masks(corpus_size, 3)
    flips = to_int64(
        [sum(1 << bit for bit in bits) for bits in itertools.combinations(range(64), 3)]
    )
    assert (
        len(masks) == n_masks
        and ((flips[:, None] & np.array(masks)) == 0).any(axis=1).all()
    )


def test_sharding_skewed_bucket_preserves_components_with_bounded_edge_count(
    spark, as_if_large
):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = list(
        itertools.accumulate(
            range(40),
            lambda value, _: flip_random_bits(value, rng, 4),
            initial=~centre % 2**64,
        )
    )
    fingerprints = to_int64(
        [flip_random_bits(centre, rng, 2 + n % 4) for n in range(900)] + chain
    ).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 3, tree_size=200).collect()
    assert connected_groups(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, 3
    )
    assert len(edges) < 12 * len(set(fingerprints))


def test_edge_case_rows_match_reference(spark):
    result = near_duplicate_groups(documents(spark, edge_case_rows())).collect()
    unsigned = [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in result]
    assert rows(unsigned) == rows(list(reference_simhash_groups(edge_case_rows())))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3_000)
    docs = [
        (None, text),
        (5, text + " and so on"),
        (7, text),
        (8, generate_text(2, 50)),
        (8, generate_text(2, 50)),
        (8, generate_text(3, 50)),
    ]
    docs += [
        (9, None),
        (10, " "),
        (None, generate_text(4, 50)),
        (None, generate_text(4, 50)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, docs)).select(
        "doc_id", "text"
    )
    assert rows(deduplicated_df) == rows([docs[1], docs[3], docs[5], docs[6], docs[8]])


def test_query_returns_hex_fingerprints_and_min_doc_ids(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_simhash_groups(read_rows(sample_dir))
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == rows(expected)
