"""Skew-tolerant conversion of timestamped states into validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from creditroll.operators.ranking import range_partition_sorted
from creditroll.sources.workspace import materialize


def build_validity_periods(states: DataFrame, key: str) -> DataFrame:
    """Merge each key's consecutive equal states into periods: ``key, version, state, valid_from, valid_to``.

    ``states`` has one ``state`` per key and ``valid_from``. A null timestamp means an unbounded start. A null state
    means that the key is absent, which closes the current period without opening a new one.

    A window per key would put a hot key's entire history in one task, so the data is range-partitioned instead:
    one window runs within each partition, and another over per-partition summary rows carries values across boundaries.
    """
    partition_keys = [key, "_slice"]
    local_window = Window.partitionBy(*partition_keys).orderBy("_place")
    summary_window = Window.partitionBy(key).orderBy("_slice")

    partitioned = range_partition_sorted(states, [key, "valid_from"])
    boundary_states = partitioned.groupBy(*partition_keys).agg(
        lag(max_by("state", "_place")).over(summary_window).alias("inherited")
    )
    previous_state = when(
        row_number().over(local_window) == 1, col("inherited")
    ).otherwise(lag("state").over(local_window))
    flagged = partitioned.join(boundary_states, partition_keys).withColumn(
        "differs", ~col("state").eqNullSafe(previous_state)
    )
    changes = materialize(
        flagged.filter("differs").select(*partitioned.columns), "changes"
    )

    partition_summary = changes.groupBy(*partition_keys).agg(
        (F.sum(count("state")).over(summary_window) - count("state")).alias(
            "periods_before"
        ),
        lead(F.min("valid_from")).over(summary_window).alias("next_change"),
    )
    periods = changes.join(partition_summary, partition_keys).select(
        key,
        (col("periods_before") + count("state").over(local_window))
        .cast("int")
        .alias("version"),
        "state",
        "valid_from",
        coalesce(lead("valid_from").over(local_window), "next_change").alias(
            "valid_to"
        ),
    )
    return periods.filter(isnotnull("state"))
