"""Compute the core tables directly from a catalog folder. See ``creditroll.jobs`` for those written to storage."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.functions.lists import title_count
from creditroll.operators.reshape import union_with_source_label
from creditroll.plans import credits, decades, linking, professions, profiles, reports
from creditroll.schemas import PROFESSION
from creditroll.sources.catalog import Catalog


def crosswalk_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse both crosswalks to one row per catalog id to prevent join fan-out."""
    catalog = Catalog(spark, data_dir)
    return union_with_source_label(
        "crosswalk",
        people=linking.collapse_crosswalk(catalog.people_crosswalk),
        titles=linking.collapse_crosswalk(catalog.title_crosswalk),
    )


def people_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person with their external ids."""
    catalog = Catalog(spark, data_dir)
    return linking.link_people(catalog.names, catalog.people_crosswalk)


def titles_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title with a typed year and adult flag, and its external ids."""
    catalog = Catalog(spark, data_dir)
    return linking.link_titles(catalog.titles, catalog.title_crosswalk)


def person_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's known-for titles with their attributes. Unknown titles are kept with null attributes."""
    return credits.build_credits(
        Catalog(spark, data_dir).names, titles_linked(spark, data_dir)
    )


def credits_sorted_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each credit a global row number, ordered by release year (nulls last), person and title."""
    catalog = Catalog(spark, data_dir)
    return credits.order_by_year(
        credits.build_credits(catalog.names, linking.cast_titles(catalog.titles))
    )


def profession_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per profession token of each credited person, with their title count, years and external ids."""
    catalog = Catalog(spark, data_dir)
    members = profiles.members(
        professions.explode_professions(catalog.names), catalog_profiles(catalog)
    )
    return members.select(
        "nconst", PROFESSION, "content", "minReleaseYear", "maxReleaseYear", "QID"
    )


def profession_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profession report's measures by profession."""
    catalog = Catalog(spark, data_dir)
    return reports.measures_by_profession(
        professions.explode_professions(catalog.names), catalog_profiles(catalog)
    )


def profession_by_credit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profession report's measures by profession and per-person title count."""
    catalog = Catalog(spark, data_dir)
    return reports.measures_by_title_count(
        professions.explode_professions(catalog.names), catalog_profiles(catalog)
    )


def person_decade_histogram(
    spark: SparkSession,
    data_dir: str,
    columns: decades.Decades | None = decades.PUBLISHED_DECADES,
) -> DataFrame:
    """Count each person's titles by release decade. With ``columns=None`` there is one column per observed decade."""
    catalog = Catalog(spark, data_dir)
    distinct_credits = credits.build_distinct_credits(
        catalog.names, linking.cast_titles(catalog.titles)
    )
    return decades.decade_histogram(distinct_credits, columns)


def profession_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum title counts and decade histograms by profession."""
    return decades.decades_by_profession(
        _dated_members(Catalog(spark, data_dir)), decades.PUBLISHED_DECADES
    )


def profession_decades_by_credit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum decade histograms by profession and per-person title count."""
    return decades.decades_by_title_count(
        _dated_members(Catalog(spark, data_dir)), decades.PUBLISHED_DECADES
    )


def catalog_profiles(catalog: Catalog) -> DataFrame:
    """Build the person profiles for a catalog."""
    distinct_credits = credits.build_distinct_credits(
        catalog.names, linking.cast_titles(catalog.titles)
    )
    return profiles.build_profiles(distinct_credits, catalog.people_crosswalk)


def _dated_members(catalog: Catalog) -> DataFrame:
    """Return one row per person, profession token and title. The lists share a record, so need no join between them."""
    people = catalog.names.withColumn("content", title_count())
    distinct_credits = credits.build_distinct_credits(
        people, linking.cast_titles(catalog.titles), "primaryProfession", "content"
    )
    return professions.explode_professions(distinct_credits, "content", "iYear")
