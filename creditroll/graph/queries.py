"""Graph queries that run on a catalog directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, zeroifnull

from creditroll.graph import collaborators, distance, influence, related
from creditroll.operators.components import group_by_shared_items
from creditroll.operators.reshape import union_with_source_label
from creditroll.plans.credits import listings
from creditroll.session import run_concurrently
from creditroll.sources.catalog import Catalog
from creditroll.sources.workspace import materialize


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates by clustering catalog ids linked directly or transitively by shared external ids."""
    catalog = Catalog(spark, data_dir)
    people, titles = run_concurrently(
        spark,
        lambda: group_by_shared_items(catalog.people_crosswalk.dropna(), "imdb", "QID"),
        lambda: group_by_shared_items(catalog.title_crosswalk.dropna(), "imdb", "QID"),
    )
    clusters = union_with_source_label("crosswalk", people=people, titles=titles)
    return clusters.withColumnsRenamed(
        {"group_id": "cluster_id", "members": "cluster_size", "items": "cluster_qids"}
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's connected component through shared titles. People with no titles are singletons."""
    catalog = Catalog(spark, data_dir)
    components = group_by_shared_items(_load_listings(catalog), "nconst", "tconst")
    return catalog.names.join(components, "nconst", "left").select(
        "nconst",
        coalesce("group_id", "nconst").alias("component_id"),
        coalesce("members", lit(1)).alias("people"),
        zeroifnull("items").alias("titles"),
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance via shared titles to the people of the most listed title; null if unreachable."""
    catalog = Catalog(spark, data_dir)
    edges = materialize(_load_listings(catalog), "listings")
    distances = distance.distances_from(edges, distance.most_listed_title(edges))
    return catalog.names.select("nconst").join(distances, "nconst", "left")


def title_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed title's PageRank in the person-title graph, using 20 iterations."""
    return influence.rank_titles(_load_listings(Catalog(spark, data_dir)))


def collaborator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person, count the other people who are known for at least one of the same titles."""
    catalog = Catalog(spark, data_dir)
    return collaborators.count_collaborators(catalog.names, catalog.titles)


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, return the five titles with the most similar set of people."""
    catalog = Catalog(spark, data_dir)
    return related.find_related_titles(catalog.names, catalog.titles)


def _load_listings(catalog: Catalog) -> DataFrame:
    return listings(catalog.names, catalog.titles.select("tconst"))
