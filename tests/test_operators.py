"""Test the generic operators on skewed data against standard joins and pure Python reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from creditroll.operators import reshape
from creditroll.operators.components import connected_components
from creditroll.operators.joins import left_join_null_safe, skew_aware_join
from creditroll.operators.pairs import generate_group_pairs
from creditroll.operators.periods import build_validity_periods
from creditroll.operators.ranking import (
    add_global_row_number,
    add_group_row_number,
    top_n_per_group,
)
from tests.helpers import physical_plan, rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(8000).withColumn("key", key)


@pytest.fixture
def every_third_key(spark):
    return spark.range(0, 8000, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, skewed, every_third_key, how):
    salted_df = skew_aware_join(skewed, every_third_key, "key", how)
    plain_df = skewed.join(every_third_key, "key", how)
    assert "_salt" in physical_plan(salted_df)
    assert salted_df.columns == plain_df.columns
    assert rows(salted_df) == rows(plain_df)


def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, as_if_large, skewed, every_third_key
):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert largest_task_share(skewed.join(every_third_key, "key", "left")) > 0.5
        assert (
            largest_task_share(skew_aware_join(skewed, every_third_key, "key", "left"))
            < 0.2
        )


def test_small_join_is_not_salted(skewed, every_third_key):
    assert "_salt" not in physical_plan(skew_aware_join(skewed, every_third_key, "key"))


def test_broadcast_join_is_not_salted(spark, as_if_large, skewed, every_third_key):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = physical_plan(skew_aware_join(skewed, every_third_key, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_exploded_rows_are_not_broadcast_despite_smaller_size_estimate(
    spark, every_third_key
):
    exploded_df = spark.range(10).select(
        explode(sequence("id", lit(100_000))).alias("key")
    )
    assert "BuildLeft" in physical_plan(exploded_df.join(every_third_key, "key"))
    assert "BuildLeft" not in physical_plan(
        skew_aware_join(exploded_df, every_third_key, "key")
    )


def test_skew_aware_join_rejects_full_join_and_mismatched_key_types(
    skewed, every_third_key
):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed, every_third_key, "key", "full")
    with pytest.raises(TypeError, match="key"):
        skew_aware_join(
            skewed, every_third_key.withColumn("key", col("key").cast("int")), "key"
        )


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("b", 3)], "key string, n int"
    )
    right_df = left_df.filter(col("n") < 3).select("key", (col("n") * 10).alias("tens"))
    assert rows(left_join_null_safe(left_df, right_df, ["key"])) == rows(
        [(None, 1, 10), ("a", 2, 20), ("b", 3, None)]
    )


def test_subtotals_are_distinct_from_null_detail_rows(spark):
    df = spark.createDataFrame(
        [(None, 1, "x"), (None, None, "x"), ("a", 1, "y")],
        "key string, n int, id string",
    )
    assert rows(
        reshape.aggregate_with_subtotals(df, "key", "n", count_distinct("id"))
    ) == rows(
        [
            (None, "1", 1),
            (None, None, 1),
            (None, "Summary", 1),
            ("a", "1", 1),
            ("a", "Summary", 1),
        ]
    )


def test_pivot_sorts_columns_and_leaves_empty_cells_null(spark):
    df = spark.createDataFrame(
        [("a", 100), ("a", None), ("b", 20), ("b", 20)], "key string, value int"
    )
    wide_df = reshape.pivot_wide(df, "key", "value", lit(1), "v_")
    assert wide_df.columns == ["key", "v_20", "v_100", "v_NA"]
    assert rows(wide_df) == rows([("a", None, 1, 1), ("b", 2, None, None)])
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError, match="more than 2"
    ):
        reshape.pivot_wide(df, "key", "value", lit(1))


def test_global_row_number_spans_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = add_global_row_number(
            skewed, [asc_nulls_last("key"), desc("id")], "position"
        )
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, row.key, -row.id)
    )
    assert len(numbered_df.inputFiles()) == 8
    assert rows(numbered_df) == rows(
        [(*row, position) for position, row in enumerate(expected, start=1)]
    )


def test_group_row_number_matches_window_when_group_spans_partitions(spark, skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    df = skewed.dropna()
    with settings(spark, NO_COALESCE_SETTINGS):
        assert rows(add_group_row_number(df, "key", [desc("id")], "place")) == rows(
            df.select("*", row_number)
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert rows(top_df.filter("key = 0")) == rows([(7998, 0, 1), (7996, 0, 2)])


@pytest.mark.parametrize("group", [[], ["group"]])
def test_each_pair_is_generated_once_across_blocks(spark, group):
    items = [(min(item, 3) if item % 5 == 0 else 0, item) for item in range(30)]
    pairs_df = generate_group_pairs(
        spark.createDataFrame(items, "group int, item int"), group, "item", block_rows=4
    )
    expected = [
        (a[1], b[1])
        for a, b in itertools.combinations(items, 2)
        if not group or a[0] == b[0]
    ]
    assert rows(pairs_df.select("a.item", "b.item")) == rows(expected)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = chain + star + random_edges + [(1, 0), (5000, 5000)]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    components_df = connected_components(spark.createDataFrame(edges, "x int, y int"))
    groups = (
        components_df.groupBy("label")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert {frozenset(group.nodes) for group in groups} == {
        nodes for nodes in expected.values() if len(nodes) > 1
    }
    assert all(group.label in group.nodes for group in groups)


def test_validity_periods_for_timeline_spanning_many_partitions(spark):
    rng = random.Random(0)
    runs = [
        [rng.choice(["a", "b", None])] * rng.choice([1, 1, 2, 400]) for _ in range(20)
    ]
    timelines = {
        "busy": list(itertools.chain(*runs)),
        "late": [None, "a"],
        "never": [None],
        "steady": ["a", "a"],
    }
    states = [
        (key, state, time)
        for key, timeline in timelines.items()
        for time, state in enumerate(timeline)
    ]

    expected = []
    for key, timeline in timelines.items():
        starts = [
            next(run)
            for _, run in itertools.groupby(
                enumerate(timeline), key=lambda entry: entry[1]
            )
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        non_null_periods = [
            (state, start, end) for (start, state), end in zip(starts, ends) if state
        ]
        expected += [
            (key, version, *period)
            for version, period in enumerate(non_null_periods, start=1)
        ]

    with settings(spark, NO_COALESCE_SETTINGS):
        periods_df = build_validity_periods(
            spark.createDataFrame(states, "key string, state string, valid_from int"),
            "key",
        )
        assert rows(periods_df) == rows(expected)
