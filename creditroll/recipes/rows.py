"""Recipes for selecting, filtering, reshaping, sorting and unioning catalog records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, lit

from creditroll.functions.categories import TV_TYPES
from creditroll.functions.lists import title_count
from creditroll.functions.numbers import decade, to_int
from creditroll.operators.reshape import (
    explode_delimited,
    pivot_wide,
    union_with_source_label,
)
from creditroll.plans.decades import PREFIX, PUBLISHED_DECADES
from creditroll.plans.linking import cast_titles
from creditroll.plans.professions import explode_professions
from creditroll.schemas import MISSING
from creditroll.sources.catalog import Catalog


def title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each title's id, type and display name, aliased to the report column names."""
    titles = Catalog(spark, data_dir).titles
    return titles.select(
        "tconst", col("titleType").alias("iType"), col("primaryTitle").alias("label")
    )


def people_without_life_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all people with the birth and death year columns dropped."""
    return Catalog(spark, data_dir).names.drop("birthYear", "deathYear")


def people_with_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all people with the birth year cast to int and their distinct title count as ``content``."""
    return Catalog(spark, data_dir).names.withColumns(
        {"birthYear": to_int("birthYear"), "content": title_count()}
    )


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles of type ``movie``."""
    return Catalog(spark, data_dir).titles.filter(col("titleType") == "movie")


def television_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles of any television type."""
    return Catalog(spark, data_dir).titles.filter(col("titleType").isin(*TV_TYPES))


def credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with a title list. Comparing with the missing-value marker also filters out nulls."""
    return Catalog(spark, data_dir).names.filter(col("knownForTitles") != MISSING)


def dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with a parseable release year."""
    return cast_titles(Catalog(spark, data_dir).titles).filter(isnotnull("iYear"))


def title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title's genre list into one row per token; a null list yields one row with a null genre."""
    return explode_delimited(
        Catalog(spark, data_dir).titles.select("tconst", "genres"), "genres", "genre"
    )


def distinct_person_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (person, profession token) pairs."""
    return explode_professions(Catalog(spark, data_dir).names).distinct()


def title_types_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per type, pivoted to one column per release decade."""
    titles = cast_titles(Catalog(spark, data_dir).titles).withColumn(
        "decade", decade("iYear")
    )
    return pivot_wide(titles, "iType", "decade", lit(1), PREFIX, PUBLISHED_DECADES)


def titles_in_release_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort titles by year, then id. Null years sort last, overriding Spark's nulls-first default."""
    return cast_titles(Catalog(spark, data_dir).titles).orderBy(
        asc_nulls_last("iYear"), "tconst"
    )


def record_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union people and titles into one table of ids and labels. The type is null for people."""
    catalog = Catalog(spark, data_dir)
    people = catalog.names.select("nconst", "primaryName").toDF("record_id", "label")
    titles = catalog.titles.select("titleType", "primaryTitle", "tconst").toDF(
        "iType", "label", "record_id"
    )
    return union_with_source_label("kind", person=people, title=titles)
