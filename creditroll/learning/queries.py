"""Entry points that train and apply each model on a catalog directory."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.learning import links, professions, segments, years
from creditroll.plans.linking import cast_titles
from creditroll.sources.catalog import Catalog


def predict_unknown_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every person's main profession from names and titles, for imputing values missing from the dump."""
    catalog = Catalog(spark, data_dir)
    return professions.predict_professions(catalog.names, catalog.titles)


def predict_missing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every referenced title's release year, for imputing values missing from the dump."""
    catalog = Catalog(spark, data_dir)
    return years.predict_years(catalog.names, catalog.titles)


def link_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of having an external id, to find links that are likely missing."""
    catalog = Catalog(spark, data_dir)
    return links.predict_links(catalog.names, catalog.titles, catalog.people_crosswalk)


def person_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into eight segments by the category distribution of their titles."""
    catalog = Catalog(spark, data_dir)
    return segments.segment_people(catalog.names, cast_titles(catalog.titles))
