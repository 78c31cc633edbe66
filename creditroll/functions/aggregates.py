"""Aggregate functions whose null handling differs from Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from creditroll.schemas import ID_SEPARATOR


def count_distinct_with_null(value: Column | str) -> Column:
    """Count distinct values, treating null as a value."""
    return count_distinct(value) + (count_if(isnull(value)) > 0).cast("long")


def count_distinct_if(condition: Column, value: Column) -> Column:
    """Count distinct non-null values in the rows that match the condition."""
    return count_distinct(when(condition, value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, or return 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def concat_distinct(text: Column | str, separator: str = ID_SEPARATOR) -> Column:
    """Concatenate the distinct non-null values in lexicographic order, or return null if there are none.

    Values are deduplicated before the shuffle, so a group's aggregation state never outgrows its result.
    """
    values = sort_array(collect_set(text))
    return when(size(values) > 0, array_join(values, separator))


def year_span(year: Column | str = "iYear") -> list[Column]:
    """Return the minimum and maximum release year. Both are null, not infinite, when no row has a year."""
    return [F.min(year).alias("minReleaseYear"), F.max(year).alias("maxReleaseYear")]
