"""Join catalog records to their external ids and to each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from creditroll.operators.joins import left_join_null_safe
from creditroll.plans.credits import mentions, find_unreferenced_titles
from creditroll.plans.linking import get_external_ids
from creditroll.sources.catalog import Catalog


def title_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title with its mention count, which is null for unreferenced titles."""
    catalog = Catalog(spark, data_dir)
    mention_counts = (
        mentions(catalog.names).groupBy("tconst").agg(count("*").alias("mentions"))
    )
    return catalog.titles.select("tconst", "primaryTitle").join(
        mention_counts, "tconst", "left"
    )


def unlisted_titles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unreferenced titles by title type, including the null type."""
    catalog = Catalog(spark, data_dir)
    title_counts = catalog.titles.groupBy("titleType").agg(count("*").alias("titles"))
    unreferenced_counts = (
        find_unreferenced_titles(catalog.titles, catalog.names)
        .groupBy("titleType")
        .agg(count("*").alias("unlisted"))
    )
    return left_join_null_safe(title_counts, unreferenced_counts, ["titleType"])


def people_with_external_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who have an external id, with their ids."""
    catalog = Catalog(spark, data_dir)
    external_ids = get_external_ids(catalog.people_crosswalk, "nconst")
    return catalog.names.select("nconst", "primaryName").join(external_ids, "nconst")


def people_missing_from_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with no crosswalk row. The anti join tolerates null ids, which would empty a ``NOT IN`` result."""
    catalog = Catalog(spark, data_dir)
    crosswalk_ids = catalog.people_crosswalk.select(
        col("imdb").alias("nconst")
    ).distinct()
    return catalog.names.select("nconst", "primaryName").join(
        crosswalk_ids, "nconst", "left_anti"
    )
