"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorised across many trees in flat arrays.

A node's children are keyed by their Hamming distance to it, and every node in a child's subtree is at that same
distance. By the triangle inequality, a search only needs to follow edges whose key is within the radius of the
query's distance to the node.
"""

from typing import NamedTuple

import numpy as np

from creditroll.llm.arrays import offsets_to_segment_ids, ranges

_NUM_DISTANCES = 65


class Forest(NamedTuple):
    """Non-empty trees concatenated in flat arrays. Each starts with its root, and ``parents`` are relative to it."""

    fingerprints: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between signed or unsigned 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(fingerprints: np.ndarray, offsets: np.ndarray) -> Forest:
    """Build one tree per segment, level by level. The result matches inserting the fingerprints in order."""
    roots = offsets[offsets_to_segment_ids(offsets)]
    parents = np.full(len(roots), -1)
    edges = np.zeros(len(roots), np.int64)
    pending = np.flatnonzero(np.arange(len(roots)) != roots)
    nodes = roots[pending]
    while len(pending):
        distances = hamming_distance(fingerprints[pending], fingerprints[nodes])
        _, first_idx, edge_idx = np.unique(
            nodes * _NUM_DISTANCES + distances, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        parents[children], edges[children] = (
            nodes[first_idx] - roots[children],
            distances[first_idx],
        )
        still_pending = children[edge_idx] != pending
        pending = pending[still_pending]
        nodes = children[edge_idx][still_pending]
    return Forest(fingerprints, parents, edges, offsets)


def search(
    forest: Forest, queries: np.ndarray, tree_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of all matches within Hamming distance ``radius`` in each query's tree."""
    children = np.flatnonzero(forest.parents >= 0)
    keys = (
        (forest.parents + forest.offsets[offsets_to_segment_ids(forest.offsets)])
        * _NUM_DISTANCES
        + forest.edges
    )[children]
    children = children[np.argsort(keys)]
    keys = np.sort(keys)

    query_idx = np.arange(len(queries))
    nodes = forest.offsets[tree_ids]
    matched_queries = [query_idx[:0]]
    matched_nodes = [nodes[:0]]
    while len(query_idx):
        distances = hamming_distance(queries[query_idx], forest.fingerprints[nodes])
        matched_queries.append(query_idx[distances <= radius])
        matched_nodes.append(nodes[distances <= radius])
        start = np.searchsorted(
            keys, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        end = np.searchsorted(
            keys,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius + 1, _NUM_DISTANCES),
        )
        query_idx = np.repeat(query_idx, end - start)
        nodes = children[ranges(start, end - start)]
    return np.concatenate(matched_queries), np.concatenate(matched_nodes)
