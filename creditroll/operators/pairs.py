"""Pair generation over small aggregates, for results that inherently have one row per pair."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from creditroll.operators.joins import skew_aware_join
from creditroll.operators.sizes import get_shuffle_partitions

BLOCK_ROWS = 256


def generate_group_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return all row pairs within each group as structs ``a`` and ``b``, where ``a`` has the smaller ``item_col``.

    Each group is split into blocks of about ``block_rows`` rows and each pair of blocks gets its own join key,
    so a large group is distributed across all tasks. ``df`` is read more than once and should be materialized.
    """
    if group_cols:
        block_counts = df.groupBy(*group_cols).agg(
            ceil(count("*") / block_rows).cast("int").alias("_blocks")
        )
        with_block_counts = skew_aware_join(df, block_counts, group_cols)
    else:
        with_block_counts = df.withColumn(
            "_blocks", lit(max(2, math.ceil(df.count() / block_rows)))
        )
    replicated = with_block_counts.select(
        *group_cols,
        struct(*[column for column in df.columns if column not in group_cols]),
        pmod(F.hash(item_col), "_blocks"),
        explode(sequence(lit(0), col("_blocks") - 1)),
    )
    # The join output is much larger than its input, so fix the partition count instead of basing it on input size.
    join_keys = [*group_cols, "_a_block", "_b_block"]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    left = replicated.toDF(*group_cols, "a", "_a_block", "_b_block").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF(*group_cols, "b", "_b_block", "_a_block").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right, join_keys)
        .filter(col("a")[item_col] < col("b")[item_col])
        .select(*group_cols, "a", "b")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row, plus a copy with ``a`` and ``b`` swapped when they differ."""
    original = struct("a", "b")
    swapped = struct(col("b").alias("a"), col("a").alias("b"))
    orderings = when(col("a") == col("b"), array(original)).otherwise(
        array(original, swapped)
    )
    return pairs.select(
        inline(orderings),
        *[column for column in pairs.columns if column not in ("a", "b")],
    )
