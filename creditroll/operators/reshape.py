"""Reshaping operators: explode, pivot, union and subtotals."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode_outer,
    grouping,
    lit,
    when,
)

from creditroll.functions.lists import tokens
from creditroll.schemas import NULL_TEXT, SUMMARY


def explode_delimited(
    df: DataFrame, column: str, output_col: str, delimiter: str = ","
) -> DataFrame:
    """Explode a delimited column into ``output_col``. Tokens are unchanged; a null list yields one null token."""
    return df.withColumn(
        column, explode_outer(tokens(column, delimiter))
    ).withColumnRenamed(column, output_col)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(label: str, /, **dfs: DataFrame) -> DataFrame:
    """Apply ``union_by_name``, adding a leading ``label`` column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in dfs.items()
    )


def sum_columns_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum every non-key column per group. The sum is null if all of the group's values are null."""
    return df.groupBy(*keys).agg(
        *[F.sum(column).alias(column) for column in df.columns if column not in keys]
    )


def aggregate_with_subtotals(
    df: DataFrame, key: str | Sequence[str], detail_col: str, *measures: Column
) -> DataFrame:
    """Aggregate the measures by ``key`` and ``detail_col``, with a ``Summary`` row per ``key``, in a single pass.

    ``detail_col`` is cast to string. Subtotals are computed from the input rows, so distinct counts stay correct.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouping_sets = df.groupingSets([[*keys, detail_col], keys], *keys, detail_col)
    aggregated = grouping_sets.agg(*measures, grouping(detail_col).alias("_total"))
    label = when(col("_total") == 1, SUMMARY).otherwise(col(detail_col).cast("string"))
    return aggregated.withColumn(detail_col, label).drop("_total")


def collect_pivot_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a pivot column in ascending order, with null last.

    Like Spark's own pivot, this fails above ``spark.sql.pivotMaxValues`` to avoid an unbounded collect.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        df.select(column)
        .distinct()
        .orderBy(asc_nulls_last(column))
        .limit(limit + 1)
        .collect()
    )
    if len(distinct_rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values, too many for one column each."
        )
    return [row[0] for row in distinct_rows]


def pivot_column_name(prefix: str, value: object) -> str:
    """Return the output column name for a pivot value, using ``NA`` for null."""
    return f"{prefix}{NULL_TEXT if value is None else value}"


def pivot_sum_columns(
    pivot_col: str, values: Sequence, measure: Column, prefix: str = ""
) -> list[Column]:
    """Build one conditional sum of ``measure`` per value of ``pivot_col``. Empty cells are null."""
    return [
        F.sum(when(col(pivot_col).eqNullSafe(v), measure)).alias(
            pivot_column_name(prefix, v)
        )
        for v in values
    ]


def pivot_wide(
    df: DataFrame,
    keys: str | list[str],
    pivot_col: str,
    measure: Column,
    prefix: str = "",
    values: Sequence | None = None,
) -> DataFrame:
    """Pivot to one row per group and one column per ``pivot_col`` value. ``values`` defaults to those in the data.

    Conditional sums need one shuffle while ``pivot`` needs two, which matters when there is a group per person.
    """
    values = collect_pivot_values(df, pivot_col) if values is None else values
    if not values:
        return df.select(keys).distinct()
    return df.groupBy(keys).agg(*pivot_sum_columns(pivot_col, values, measure, prefix))
