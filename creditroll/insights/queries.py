"""Entry points for running the analyst reports on a catalog directory."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.insights import professions, titles, worklist
from creditroll.plans.linking import cast_titles
from creditroll.sources.catalog import Catalog


def title_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many titles are linked to an external id or listed by a person, per type and decade."""
    catalog = Catalog(spark, data_dir)
    return titles.coverage_by_type(
        catalog.titles, catalog.title_crosswalk, catalog.names
    )


def title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many people are known for each title, how many of them are linked, and their professions."""
    catalog = Catalog(spark, data_dir)
    return titles.compute_title_reach(
        catalog.names, catalog.titles, catalog.people_crosswalk
    )


def genre_decade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles, credits and people per genre and release decade, with subtotals."""
    catalog = Catalog(spark, data_dir)
    return titles.genres_by_decade(catalog.names, catalog.titles)


def top_titles_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common known-for titles per profession."""
    catalog = Catalog(spark, data_dir)
    return professions.top_titles(catalog.names, catalog.titles)


def profession_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles per profession, pivoted by category."""
    catalog = Catalog(spark, data_dir)
    return professions.category_matrix(catalog.names, cast_titles(catalog.titles))


def profession_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence statistics for pairs of professions held by the same person."""
    return professions.profession_cooccurrence(Catalog(spark, data_dir).names)


def career_span_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the years between each person's first and last known-for titles, per profession."""
    catalog = Catalog(spark, data_dir)
    return professions.career_spans(catalog.names, cast_titles(catalog.titles))


def unlinked_people_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people without an external id by their counts of linked titles and linked colleagues."""
    catalog = Catalog(spark, data_dir)
    crosswalks = catalog.people_crosswalk, catalog.title_crosswalk
    return worklist.rank_unlinked_people(catalog.names, catalog.titles, *crosswalks)
