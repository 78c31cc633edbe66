"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020).

In each iteration, every node points to its neighbour with the smallest hash and is merged along those pointers. This
shrinks any graph, even a long chain, by a constant factor, so the number of iterations is logarithmic.

In a dense graph, the node count falls much faster than the edge count. In that case an iteration contracts whole
components of a sparse subgraph: the pointers plus one sampled edge per two nodes. All edges are still relabelled, so
the result is exact, but few edges remain for later iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from creditroll.operators.joins import SaltedRows, skew_aware_join, sample_for_hot_keys
from creditroll.operators.pairs import symmetrize_pairs
from creditroll.operators.sizes import repartition_by_input_size
from creditroll.sources.workspace import RollingTable, materialize

DENSE_EDGES_PER_NODE = 4


def connected_components(
    edges: DataFrame, dense: int | None = DENSE_EDGES_PER_NODE
) -> DataFrame:
    """Return ``node, label`` for each non-isolated node in a two-column edge list. Component labels are node ids.

    Edge sampling applies at ``dense`` or more edges per node; ``None`` disables it. It does not affect the components.
    """
    merge_history = []
    with RollingTable("edges") as edge_table, RollingTable("pointers") as pointer_table:
        edges = edge_table.replace(_normalize_edges(edges.toDF("a", "b")))
        while not edges.isEmpty():
            pointers = pointer_table.replace(
                _min_neighbor_pointers(edges, len(merge_history))
            )
            edges_per_node = 0 if dense is None else edges.count() // pointers.count()
            if dense is not None and edges_per_node >= dense:
                sampled_edges = edges.filter(
                    pmod(xxhash64("a", "b"), lit(2 * edges_per_node)) == 0
                )
                merges = connected_components(pointers.union(sampled_edges), None)
            else:
                merges = materialize(
                    _contraction_labels(pointers, len(merge_history)), "merges"
                )
            relabeled_a = _relabel(edges, "a", merges)
            edges = edge_table.replace(
                _normalize_edges(
                    _relabel(relabeled_a, "b", merges, sample_for_hot_keys(edges))
                )
            )
            merge_history.append(merges)

    labels = (
        merge_history.pop()
        if merge_history
        else edges.sparkSession.createDataFrame([], edges.toDF("node", "label").schema)
    )
    for merges in reversed(merge_history):
        labels = _relabel(merges, "label", labels)
    return materialize(labels, "labels") if merge_history else labels


def group_by_shared_items(
    links: DataFrame, member_col: str, item_col: str
) -> DataFrame:
    """Group members that are connected by shared items, directly or transitively.

    Returns one row per member, with its group's minimum member (``group_id``) and ``members`` and ``items`` counts.
    Only items become nodes, and each member adds an edge from its minimum item to each of its other items. An item
    with many members therefore adds no extra cost, and a member with a single item adds no edge.
    """
    member_window = Window.partitionBy(member_col).orderBy(asc_nulls_last(item_col))
    window_cols = {
        "label": first(item_col).over(
            member_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    }
    window_cols["is_first"] = row_number().over(member_window) == 1
    labeled_links = repartition_by_input_size(
        links.select(member_col, item_col), member_col
    ).withColumns(window_cols)
    labeled_links = labeled_links.filter(col("is_first") | isnotnull(member_col))
    # Store each member id only on its first row to keep the materialized table small.
    links = materialize(
        labeled_links.withColumn(member_col, when(col("is_first"), col(member_col))),
        "links",
    )
    initial_labels = links.filter("is_first").select(member_col, "label")
    labels = connected_components(links.select("label", item_col))

    member_labels = materialize(_relabel(initial_labels, "label", labels), "members")
    groups = member_labels.groupBy("label").agg(
        F.min(member_col).alias("group_id"), count("*").alias("members")
    )
    item_counts = labels.groupBy("label").agg(count("*").alias("items"))
    group_stats = groups.join(item_counts, "label", "left").fillna({"items": 1})
    return skew_aware_join(member_labels, group_stats, "label").select(
        member_col, "group_id", "members", "items"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _hash_sort_key(column: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("node"))


def _min_neighbor_pointers(edges: DataFrame, seed: int) -> DataFrame:
    return (
        symmetrize_pairs(edges)
        .groupBy("a")
        .agg(F.min(_hash_sort_key("b", seed))["node"])
        .toDF("node", "first")
    )


def _contraction_labels(pointers: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node two or three hops away, whichever has the smaller hash.

    Every pointer chain ends in a two-node cycle. Taking the minimum of two consecutive nodes contracts that cycle,
    along with the star around it, regardless of which node has the smallest hash.
    """
    salted_pointers = SaltedRows(pointers, "first")
    two_hops = salted_pointers.join(pointers.toDF("first", "second"), "left").select(
        "node", "first", "second"
    )
    three_hops = salted_pointers.join(two_hops.toDF("first", "second", "third"), "left")
    return three_hops.select(
        "node",
        least(_hash_sort_key("second", seed), _hash_sort_key("third", seed))[
            "node"
        ].alias("label"),
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving nodes without a label unchanged."""
    joined = skew_aware_join(df, labels.toDF(column, "_label"), column, "left", sample)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
