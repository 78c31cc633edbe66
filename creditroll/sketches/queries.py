"""Approximate queries over a catalog directory."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs.outputs import Outputs
from creditroll.plans.credits import listings, mentions
from creditroll.plans.linking import cast_titles
from creditroll.plans.professions import explode_valid_professions
from creditroll.sketches import estimates
from creditroll.sources.catalog import Catalog


def approx_profession_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches per profession and decade, and use them to estimate distinct people and titles."""
    summaries = estimates.reach_summaries(
        _profession_listings(Catalog(spark, data_dir))
    )
    return estimates.estimate_reach(
        Outputs.at(spark, output_dir).store("reach_summaries", summaries)
    )


def approx_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release year quantiles per profession. These are less sensitive to outliers than min and max."""
    return estimates.estimate_year_quantiles(
        _profession_listings(Catalog(spark, data_dir))
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title ids that account for more than 0.1% of all mentions, with estimated counts."""
    return estimates.estimate_frequent_titles(mentions(Catalog(spark, data_dir).names))


def approx_profession_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of known-for titles for each pair of professions."""
    return estimates.estimate_title_overlap(
        _profession_listings(Catalog(spark, data_dir))
    )


def _profession_listings(catalog: Catalog) -> DataFrame:
    """Return one row per listing and profession. Professions are exploded after the join to keep its input small."""
    return explode_valid_professions(
        listings(catalog.names, cast_titles(catalog.titles), "primaryProfession")
    )
