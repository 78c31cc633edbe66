"""PageRank on the undirected graph of people and the titles they list.

People are hash-partitioned into *blocks* and titles into *ranges*. The edges between one block and one range form a
*cell*, which is materialized once as arrays. Each iteration then shuffles one array per cell, with one value per title,
instead of edges or ids. Even a very popular title takes only one value per block.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from creditroll.operators.sizes import estimate_task_count
from creditroll.sources.workspace import materialize

# Spark shuffles the cells only once per plan. Checkpointing the messages bounds plan size and recomputation.
_ITERATIONS_PER_CHECKPOINT = 5

_CELL_KEY_SCHEMA = "block int, range int"
_MESSAGE_SCHEMA = f"{_CELL_KEY_SCHEMA}, numbers array<double>"


def rank_titles(
    listings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``tconst, people, score`` after exactly ``iterations`` synchronous updates, with all scores starting at 1.

    The graph is bipartite, so the final title scores depend on only one side per iteration. Updates to the other
    side are skipped, and two iterations make one round trip from titles to people and back.
    """
    num_partitions = (
        estimate_task_count(listings)
        or listings.sparkSession.sparkContext.defaultParallelism
    )

    def partition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartition(num_partitions, partition_col).groupBy(partition_col)

    def compute_title_scores(
        routes: pd.DataFrame, messages: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        degrees = _sum_by_index(routes["slots"], routes["people"])
        if messages.empty:
            return degrees, np.ones(len(degrees))
        received = routes.merge(messages, on="block").sort_values("block")
        return degrees, (1 - damping) + damping * _sum_by_index(
            received["slots"], received["numbers"]
        )

    def send_to_people(routes: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
        degrees, scores = compute_title_scores(routes, messages)
        contributions = scores / degrees
        return routes[["block", "range"]].assign(
            numbers=[contributions[slots] for slots in routes["slots"]]
        )

    def send_to_titles(edges: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
        contributions = 1 / np.bincount(np.concatenate(edges["persons"].tolist()))
        if not messages.empty:
            received = edges.merge(messages, on="range").sort_values("range")
            edge_values = [
                values[titles]
                for values, titles in zip(received["numbers"], received["titles"])
            ]
            contributions *= (1 - damping) + damping * _sum_by_index(
                received["persons"], edge_values
            )
        outgoing = [
            np.bincount(titles, contributions[persons])
            for titles, persons in zip(edges["titles"], edges["persons"])
        ]
        return edges[["block", "range"]].assign(numbers=outgoing)

    def finalize_scores(routes: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
        degrees, scores = compute_title_scores(routes, messages)
        title_ids = np.empty(len(degrees), object)
        title_ids[np.concatenate(routes["slots"].tolist())] = np.concatenate(
            routes["ids"].tolist()
        )
        return pd.DataFrame(
            {"tconst": title_ids, "people": degrees.astype(np.int64), "score": scores}
        )

    partition_keys = {"block": "nconst", "range": "tconst"}
    bucketed_edges = listings.dropna(subset="tconst").select(
        *partition_keys.values(),
        *[
            pmod(xxhash64(key), lit(num_partitions)).cast("int").alias(partition_col)
            for partition_col, key in partition_keys.items()
        ],
    )
    base_schema = f"{_CELL_KEY_SCHEMA}, ids array<string>, people array<int>"
    cells = partition_and_group(bucketed_edges, "block").applyInPandas(
        _build_cells, f"{base_schema}, titles array<int>, persons array<int>"
    )
    cells = materialize(cells, "cells")
    routes = partition_and_group(
        cells.drop("titles", "persons"), "range"
    ).applyInPandas(_assign_slots, f"{base_schema}, slots array<int>")
    routes = materialize(routes, "routes")

    def run_step(
        partition_col: str,
        graph_df: DataFrame,
        messages: DataFrame,
        step_fn: Callable,
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        return (
            partition_and_group(graph_df, partition_col)
            .cogroup(partition_and_group(messages, partition_col))
            .applyInPandas(step_fn, schema)
        )

    # Nodes that have not received any messages yet keep their initial scores.
    edges, messages = cells.drop(
        "ids", "people"
    ), listings.sparkSession.createDataFrame([], _MESSAGE_SCHEMA).limit(0)
    if iterations % 2:
        messages = run_step("block", edges, messages, send_to_titles)
    for round_index in range(iterations // 2):
        if round_index and round_index % _ITERATIONS_PER_CHECKPOINT == 0:
            messages = materialize(messages, "messages")
        messages = run_step(
            "block",
            edges,
            run_step("range", routes.drop("ids"), messages, send_to_people),
            send_to_titles,
        )
    return run_step(
        "range",
        routes,
        messages,
        finalize_scores,
        "tconst string, people long, score double",
    )


def _build_cells(listings: pd.DataFrame) -> pd.DataFrame:
    """Build a block's cells, each with its title ``ids``, per-title ``people`` counts and edge endpoints.

    ``titles`` are indexed within the cell and ``persons`` within the block. Indices are assigned by the task that
    writes them, so a task retry cannot make them inconsistent with other tasks.
    """
    indexed_listings = listings.assign(
        nconst=pd.factorize(listings["nconst"], use_na_sentinel=False)[0]
    )
    cells = []
    for cell_key, edges in indexed_listings.groupby(["block", "range"]):
        title_indices, title_ids = pd.factorize(edges["tconst"].to_numpy(), sort=True)
        cells.append(
            (
                *cell_key,
                title_ids,
                np.bincount(title_indices),
                title_indices,
                edges["nconst"].to_numpy(),
            )
        )
    return pd.DataFrame(
        cells, columns=["block", "range", "ids", "people", "titles", "persons"]
    )


def _assign_slots(cells: pd.DataFrame) -> pd.DataFrame:
    """Add ``slots`` to a range's cells, giving each title's index within the range."""
    slots, _ = pd.factorize(np.concatenate(cells["ids"].tolist()))
    return cells.assign(
        slots=np.split(slots, np.cumsum([len(ids) for ids in cells["ids"]])[:-1])
    )


def _sum_by_index(
    indices: Iterable[np.ndarray], values: Iterable[np.ndarray]
) -> np.ndarray:
    return np.bincount(np.concatenate(list(indices)), np.concatenate(list(values)))
