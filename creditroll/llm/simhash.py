"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Two fingerprints within Hamming distance
``radius`` differ in at most that many bit blocks (Manku, Jain and Das Sarma, 2007), so each is assigned to one bucket
per combination of matching blocks and compared only within its buckets. Each bucket is sharded into trees of bounded
size, and every pair of shards in a bucket is searched. No match is missed, and each search involves at most two
trees regardless of bucket size.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from creditroll.llm import bk_tree
from creditroll.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from creditroll.llm.corpus import (
    broadcast_if_small,
    row_key,
    add_package_to_worker_path,
    utf8_bytes,
)
from creditroll.operators.components import connected_components
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.ranking import top_n_per_group
from creditroll.operators.sizes import get_shuffle_partitions
from creditroll.sources.workspace import materialize

BITS = 64

_SEED = 42
_TREE_SIZE = 512
_VOTE_BATCH_SIZE = 1 << 16
# Approximate number of (query, node) pairs per search batch. Bounds memory use even if nothing is pruned.
_PAIR_BATCH_SIZE = 1 << 21
# Use more blocks, at the cost of more buckets per fingerprint, while random collisions alone exceed this bucket size.
_EXPECTED_BUCKET_SIZE = 16
_MAX_MATCHING_BLOCKS = 4


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: a strict bitwise majority vote over its shingles' XXH64.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``radius`` bits. Texts are never truncated. Null, empty and
    blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Null ids are ignored
    when taking the minimum, so ``component_id`` is null only if every id in the group is null. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    members = _assign_groups(docs, shingle_words, radius).select(
        "row_key.doc_id", "fingerprint", "group"
    )
    component_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id")), "groups"
    )
    return skew_aware_join(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group of ``near_duplicate_groups``, preserving all columns.

    Ties between different texts are broken by the smaller hash. Rows with the same id and text are reduced to one.
    """
    sort_key = struct(col("row_key.doc_id").isNull(), "row_key")
    members = _assign_groups(docs, shingle_words, radius)
    canonical_keys = materialize(
        members.groupBy("group").agg(F.min(sort_key)["row_key"].alias("row_key")),
        "keepers",
    )
    rows = docs.select(row_key(), struct("*").alias("row"))
    distinct_rows = top_n_per_group(
        rows, ["row_key"], [xxhash64(col("row").cast("string"))], 1, "place"
    )
    return distinct_rows.join(
        broadcast_if_small(canonical_keys), "row_key", "left_semi"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = _TREE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all ``fingerprint`` pairs within ``radius``.

    Each search emits at most one edge per fingerprint, which avoids quadratic output for large clusters.
    """
    spark = fingerprints.sparkSession
    add_package_to_worker_path(spark)
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    masks = bucket_masks(distinct.count(), radius)
    buckets = array(
        *[xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )
    bucketed = distinct.select(explode(buckets).alias("bucket"), "fingerprint")
    candidate_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    candidates = skew_aware_join(
        bucketed, materialize(candidate_buckets, "buckets"), "bucket"
    )

    n_shards = ceil(col("count") / tree_size)
    shard = pmod(xxhash64("fingerprint"), n_shards)
    shards = candidates.groupBy(
        "bucket", n_shards.alias("n_shards"), shard.alias("shard")
    )
    shard_nodes = shards.agg(sort_array(collect_list("fingerprint")).alias("nodes"))
    schema = "bucket long, n_shards long, shard long, nodes array<long>, parents array<long>, edges array<long>"
    trees = materialize(shard_nodes.mapInArrow(_build_trees, schema), "trees")

    target_shard = explode(sequence("shard", col("n_shards") - 1))
    probes = trees.select(
        "bucket", target_shard.alias("shard"), col("nodes").alias("queries")
    )
    repartitioned = probes.repartition(get_shuffle_partitions(spark), "bucket", "shard")
    searches = repartitioned.join(
        broadcast_if_small(trees), ["bucket", "shard"], "left"
    )
    return searches.mapInArrow(
        lambda batches: _search_trees(batches, radius), "a long, b long"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return ``row_key, fingerprint, group`` for every row. Each group is identified by one of its fingerprints."""
    add_package_to_worker_path(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = materialize(
        docs.select(row_key(), simhash_udf(utf8_bytes()).alias("fingerprint")),
        "fingerprints",
    )
    labels = connected_components(find_spanning_edges(fingerprints, radius)).toDF(
        "fingerprint", "label"
    )
    labelled = skew_aware_join(fingerprints, labels, "fingerprint", "left")
    return labelled.select(
        "row_key", "fingerprint", coalesce("label", "fingerprint").alias("group")
    )


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one mask."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS - 1}.")
    target_bits = math.log2(max(n_fingerprints, 1) / _EXPECTED_BUCKET_SIZE)
    choices = range(1, _MAX_MATCHING_BLOCKS + 1)
    n_matching = next(
        (count for count in choices if BITS * count / (radius + count) >= target_bits),
        choices[-1],
    )
    n_blocks = radius + n_matching
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = bk_tree.build_forest(*_flatten_lists(batch["nodes"]))
        for name in ("parents", "edges"):
            lists = pa.ListArray.from_arrays(
                forest.offsets.astype(np.int32), getattr(forest, name)
            )
            batch = batch.append_column(name, lists)
        yield batch


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_pairs = batch["queries"].value_lengths().to_numpy() * batch[
            "nodes"
        ].value_lengths().to_numpy().astype(np.int64)
        chunk_ids = lengths_to_offsets(n_pairs)[:-1] // _PAIR_BATCH_SIZE
        for _, start, count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)
        ):
            chunk = batch.slice(start, count)
            (nodes, offsets), (queries, query_offsets) = _flatten_lists(
                chunk["nodes"]
            ), _flatten_lists(chunk["queries"])
            forest = bk_tree.Forest(
                nodes,
                _flatten_lists(chunk["parents"])[0],
                _flatten_lists(chunk["edges"])[0],
                offsets,
            )
            query_indices, node_indices = bk_tree.search(
                forest, queries, offsets_to_segment_ids(query_offsets), radius
            )
            yield pa.record_batch(
                _to_star_edges(queries[query_indices], nodes[node_indices]), ["a", "b"]
            )


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root value to its root, the minimum value in its connected component."""
    values, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(values))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
    is_non_root = values[parents] != values
    return [values[is_non_root], values[parents][is_non_root]]
