"""Data profiling for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    size,
    when,
)

from creditroll.functions.aggregates import sum_or_zero
from creditroll.functions.lists import marker_to_null, tokens
from creditroll.functions.numbers import to_int
from creditroll.operators.reshape import union_by_name
from creditroll.schemas import MISSING

NUMERIC_COLUMNS = (
    "birthYear",
    "deathYear",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
)


def profile_missing_values(
    df: DataFrame, numeric_columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Profile each string column's nulls, missing markers, unparseable numbers, distinct values and maximum length.

    All columns share one scan and one large shuffle, and each distinct value is evaluated once.
    """
    value = col("value")
    column_names = lit(df.columns)

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    unpivoted = df.select(posexplode(array(*df.columns)).alias("position", "value"))
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "position"
    )
    value_counts = union_by_name(
        [unpivoted.groupBy("position", "value").count(), column_positions]
    )
    is_numeric_column = col("column_name").isin(*numeric_columns)
    is_unparseable = is_numeric_column & (value != MISSING) & to_int(value).isNull()
    named_counts = value_counts.withColumn(
        "column_name", column_names[col("position").cast("int")]
    )
    return named_counts.groupBy("column_name").agg(
        sum_or_zero("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == MISSING).alias("marker_count"),
        when(is_numeric_column, count_rows_where(is_unparseable)).alias("not_numeric"),
        count_if(value != MISSING).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def audit_list_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by list column and length, and how many have a duplicate, empty, padded or missing-marker token."""
    field = marker_to_null("field")
    items = col("items")
    lists = df.unpivot([], list(columns), "column_name", "field").select(
        "column_name",
        coalesce(tokens(field), array()).alias("items"),
        field.rlike(r"(\A|,) | (,|\z)").alias("padded"),
    )
    return lists.groupBy("column_name", size(items).alias("list_length")).agg(
        count("*").alias("row_count"),
        count_if(size(array_distinct(items)) < size(items)).alias("with_repeat"),
        count_if(array_contains(items, "")).alias("with_empty"),
        count_if("padded").alias("with_padding"),
        count_if(array_contains(items, MISSING)).alias("with_marker"),
    )
