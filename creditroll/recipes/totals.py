"""Count, sum and min/max aggregations by title type or profession. Null keys form their own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from creditroll.functions import aggregates
from creditroll.functions.numbers import decade_label, to_int
from creditroll.operators.reshape import sum_columns_by_key, aggregate_with_subtotals
from creditroll.plans.linking import cast_titles
from creditroll.plans.professions import build_professions, explode_professions
from creditroll.plans.queries import (
    catalog_profiles,
    people_linked,
    person_decade_histogram,
    titles_linked,
)
from creditroll.schemas import FLAGS, MISSING, PROFESSION
from creditroll.sources.catalog import Catalog


def titles_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per type."""
    return (
        Catalog(spark, data_dir)
        .titles.groupBy("titleType")
        .agg(count("*").alias("titles"))
    )


def titles_per_type_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles and distinct release years per type and decade, with a ``Summary`` subtotal row per type."""
    titles = cast_titles(Catalog(spark, data_dir).titles).withColumn(
        "decade", decade_label("iYear")
    )
    measures = [count("*").alias("titles"), count_distinct("iYear").alias("years")]
    return aggregate_with_subtotals(titles, "iType", "decade", *measures)


def id_sets_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct external id sets per title type."""
    return (
        titles_linked(spark, data_dir)
        .groupBy("iType")
        .agg(count_distinct("QID").alias("id_sets"))
    )


def id_sets_per_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct external id sets per profession. Null (the empty set) counts as one, as in the main report."""
    professions = build_professions(people_linked(spark, data_dir))
    return professions.groupBy(PROFESSION).agg(
        aggregates.count_distinct_with_null("QID").alias("id_sets")
    )


def credited_people_per_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct people with a title list per profession, returning 0 if there are none."""
    professions = explode_professions(Catalog(spark, data_dir).names, "knownForTitles")
    credited_count = aggregates.count_distinct_if(
        col("knownForTitles") != MISSING, col("nconst")
    )
    return professions.groupBy(PROFESSION).agg(credited_count.alias("people"))


def minutes_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runtime minutes per title type, returning 0 if no runtime is known."""
    total_minutes = aggregates.sum_or_zero(to_int("runtimeMinutes"))
    return (
        Catalog(spark, data_dir)
        .titles.groupBy("titleType")
        .agg(total_minutes.alias("minutes"))
    )


def flags_per_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people with each category flag set, grouped by their title count."""
    profiles = catalog_profiles(Catalog(spark, data_dir))
    return profiles.groupBy("content").agg(
        *[count_if(flag).alias(flag) for flag in FLAGS]
    )


def decades_per_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per-person decade histograms by birth decade. A sum is null if all its inputs are null."""
    birth_decades = Catalog(spark, data_dir).names.select(
        "nconst", decade_label(to_int("birthYear")).alias("born")
    )
    return sum_columns_by_key(
        birth_decades.join(person_decade_histogram(spark, data_dir), "nconst").drop(
            "nconst"
        ),
        "born",
    )


def year_span_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest release year per title type."""
    return (
        cast_titles(Catalog(spark, data_dir).titles)
        .groupBy("iType")
        .agg(*aggregates.year_span())
    )


def types_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct title types of each release year into one string."""
    titles = cast_titles(Catalog(spark, data_dir).titles)
    return titles.groupBy("iYear").agg(
        aggregates.concat_distinct("iType").alias("types")
    )
