"""Title counts pivoted by release decade. Empty cells are null, never 0.

A decade list contains start years, with ``None`` for titles that have no year. If no list is given, the output has
one column per observed decade in ascending order, with ``decade_NA`` last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from creditroll.functions.lists import marker_to_null
from creditroll.functions.numbers import decade
from creditroll.operators.reshape import (
    explode_delimited,
    collect_pivot_values,
    pivot_wide,
    pivot_column_name,
    pivot_sum_columns,
)
from creditroll.operators.sizes import repartition_by_input_size
from creditroll.schemas import NULL_TEXT, PROFESSION

Decades = Sequence[int | None]

PREFIX = "decade_"
PUBLISHED_DECADES: Decades = (*range(1890, 2030, 10), None)


def explode_profile_years(profiles: DataFrame) -> DataFrame:
    """Explode each profile's year list into one row per entry, replacing ``iYears`` with ``iYear``."""
    exploded = explode_delimited(profiles, "iYears", "iYear")
    return exploded.withColumn(
        "iYear", marker_to_null("iYear", NULL_TEXT).try_cast("int")
    )


def collect_decades(df: DataFrame) -> Decades:
    """Collect the distinct decades of the ``iYear`` column."""
    return collect_pivot_values(_with_decade(df), "decade")


def decade_histogram(df: DataFrame, decades: Decades | None = None) -> DataFrame:
    """Count each person's titles per decade, from distinct credits or the output of ``explode_profile_years``."""
    decades = collect_decades(df) if decades is None else decades
    # Shuffle the narrow rows first, since map-side aggregation would buffer a wide row for nearly every title.
    by_person = repartition_by_input_size(
        _with_decade(df).select("nconst", "decade"), "nconst"
    )
    return pivot_wide(by_person, "nconst", "decade", lit(1), PREFIX, decades)


def decade_counts(df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Sum ``weight`` per group and decade as ``titles``. Only this small long-format table is pivoted."""
    return _with_decade(df).groupBy(*keys, "decade").agg(F.sum(weight).alias("titles"))


def decade_pivot_columns(decades: Decades) -> list[Column]:
    """Build the aggregate expressions that pivot ``decade_counts`` to one column per decade."""
    return pivot_sum_columns("decade", decades, col("titles"), PREFIX)


def decades_by_profession(
    profession_titles: DataFrame, decades: Decades | None = None
) -> DataFrame:
    """Count each profession's titles in total (``content``) and per decade.

    The input has one row per profession membership and title.
    """
    decades = collect_decades(profession_titles) if decades is None else decades
    counts = decade_counts(profession_titles, [PROFESSION], lit(1))
    return counts.groupBy(PROFESSION).agg(
        F.sum("titles").alias("content"), *decade_pivot_columns(decades)
    )


def decades_by_title_count(
    profession_titles: DataFrame, decades: Decades | None = None
) -> DataFrame:
    """Count titles per decade, grouped by profession and the person's title count (``content``)."""
    counts = decade_counts(profession_titles, [PROFESSION, "content"], lit(1))
    return pivot_wide(
        counts, [PROFESSION, "content"], "decade", col("titles"), PREFIX, decades
    )


def with_fixed_decades(
    df: DataFrame, decades: Decades = PUBLISHED_DECADES
) -> DataFrame:
    """Conform ``df`` to exactly the given decade columns, for consumers that need a stable schema across runs."""
    other_cols = [column for column in df.columns if not column.startswith(PREFIX)]
    decade_names = [pivot_column_name(PREFIX, start_year) for start_year in decades]
    decade_cols = [
        name if name in df.columns else lit(None).cast("long").alias(name)
        for name in decade_names
    ]
    return df.select(*other_cols, *decade_cols)


def _with_decade(df: DataFrame) -> DataFrame:
    return df.withColumn("decade", decade("iYear"))
