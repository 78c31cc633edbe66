"""Test connected components on dense graphs, which are contracted along a sparse subgraph."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from creditroll.operators.components import connected_components, group_by_shared_items
from tests.helpers import settings, shuffled_rows


def test_bridge_edge_between_dense_clusters_is_preserved(spark):
    rng = random.Random(0)
    edges = [
        tuple(rng.sample(range(start, start + 500), 2))
        for start in (0, 500, 1000)
        for _ in range(5000)
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7, 507)], "x int, y int"), dense=4
    )
    summary_df = (
        components_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("label")
    )
    assert sorted(summary_df.collect()) == [(0, 999, 1000), (1000, 1499, 500)]


def test_edges_are_shuffled_by_member_only_once(spark):
    num_edges = 10_000
    edges_df = spark.range(num_edges).selectExpr(
        "id % 1000 AS member", "id DIV 1000 AS item"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
        spark
    ) as shuffle:
        groups = group_by_shared_items(edges_df, "member", "item").collect()
    assert sorted(groups) == [(member, 0, 1000, 10) for member in range(1000)]
    assert shuffle.total < 1.5 * num_edges
