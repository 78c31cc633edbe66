"""Row numbering and ranking without moving a whole table or a large group into a single partition."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from creditroll.operators.joins import skew_aware_join
from creditroll.sources.workspace import materialize


def range_partition_sorted(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into evenly sized range partitions, numbered in sort order by ``_slice``.

    ``_place`` increases by one per row within a partition. Range boundaries are resampled on each evaluation, so the
    result is materialized to give every consumer the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "ordered")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number in the given order, starting at 1 with no gaps or duplicates."""
    partitioned = range_partition_sorted(df, order_by)
    # Only one row per shuffle partition is collected and broadcast.
    stats_df = partitioned.groupBy("_slice").agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    stats = stats_df.toArrow().sort_by("_slice")
    row_counts = stats["rows"].to_numpy()
    first_ids = stats["first_place"].to_numpy()
    offsets = pa.table(
        {
            "_slice": stats["_slice"],
            "_shift": row_counts.cumsum() - row_counts + 1 - first_ids,
        }
    )
    with_offsets = partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_slice"
    )
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def add_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a row number within each group with a non-null key. Large groups are distributed across tasks."""
    numbered = add_global_row_number(df, [key, *order_by], output_col)
    group_starts = numbered.groupBy(key).agg(F.min(output_col).alias("_start"))
    return skew_aware_join(numbered, group_starts, key).select(
        *df.columns, (col(output_col) - col("_start") + 1).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Each task shuffles only its own latest row per key."""
    return top_n_per_group(
        df, keys, [desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")
