"""Recipes showing how the jobs parse, clean and format raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, nanvl, when

from creditroll.functions import numbers
from creditroll.functions.categories import ADULT
from creditroll.functions.lists import marker_to_null, title_count
from creditroll.plans.credits import mentions
from creditroll.plans.linking import cast_titles
from creditroll.schemas import MISSING
from creditroll.sources.catalog import Catalog


def life_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's birth and death years as strings, replacing the missing-value marker with null."""
    year_cols = [
        marker_to_null(column).alias(column) for column in ("birthYear", "deathYear")
    ]
    return Catalog(spark, data_dir).names.select("nconst", *year_cols)


def title_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title's release year and runtime as doubles; unparseable values become null."""
    numeric_cols = [
        numbers.to_double(column).alias(column)
        for column in ("startYear", "runtimeMinutes")
    ]
    return Catalog(spark, data_dir).titles.select("tconst", *numeric_cols)


def title_count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's ``content`` grouping label, or null for people excluded from the reports."""
    return Catalog(spark, data_dir).names.select(
        "nconst", title_count().cast("string").alias("content")
    )


def year_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each title's release year as ``absent``, ``marked`` (as missing), ``numeric`` or ``unreadable``."""
    year = col("startYear")
    parse_status = (
        when(year.isNull(), "absent")
        .when(year == MISSING, "marked")
        .when(numbers.to_int(year).isNotNull(), "numeric")
        .otherwise("unreadable")
    )
    return Catalog(spark, data_dir).titles.select(
        "tconst", year, parse_status.alias("kind")
    )


def release_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's release year and decade."""
    titles = cast_titles(Catalog(spark, data_dir).titles)
    return titles.select("tconst", "iYear", numbers.decade("iYear").alias("decade"))


def finite_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast each release year to double, replacing ``Inf`` and ``NaN`` with null."""
    parsed_year = nanvl(col("startYear").try_cast("double"), lit(None))
    year = numbers.infinite_to_null(parsed_year).alias("year")
    return Catalog(spark, data_dir).titles.select("tconst", "startYear", year)


def adult_share_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of adult titles per type, rounded half to even to two decimal places."""
    adult_percent = numbers.percent(count_if(ADULT.matches), count("*"), digits=2)
    return (
        cast_titles(Catalog(spark, data_dir).titles)
        .groupBy("iType")
        .agg(adult_percent.alias("adult_percent"))
    )


def formatted_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per title id, formatted as strings with thousands separators."""
    formatted_count = numbers.format_thousands(count("*"))
    return (
        mentions(Catalog(spark, data_dir).names)
        .groupBy("tconst")
        .agg(formatted_count.alias("mentions"))
    )
