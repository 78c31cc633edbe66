"""Breadth-first search through shared titles."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from creditroll.operators.joins import SaltedRows
from creditroll.sources.parquet import store
from creditroll.sources.workspace import RollingTable, create_temporary_folder


def most_listed_title(listings: DataFrame) -> DataFrame:
    """Return the most listed ``tconst``, breaking ties by smallest id. Empty input returns no rows."""
    return (
        listings.groupBy("tconst")
        .count()
        .orderBy(desc("count"), "tconst")
        .limit(1)
        .select("tconst")
    )


def distances_from(listings: DataFrame, start_titles: DataFrame) -> DataFrame:
    """Return ``nconst, degree, via_tconst`` for everyone reachable from the start titles through shared titles.

    The search alternates between titles and people, so it never builds pairs of a title's people. ``listings`` should
    be materialized: each iteration joins it with just the frontier and writes only newly reached people. Anyone
    revisited must come from the previous level, so earlier levels need not be checked.
    """
    spark = listings.sparkSession
    levels_dir = create_temporary_folder(spark, "search")
    salted_listings = SaltedRows(listings.select("nconst", "tconst"), "tconst")
    with RollingTable("frontier") as frontier_table:
        frontier, reached = frontier_table.replace(start_titles), listings.limit(0)
        for degree in count():
            neighbors = (
                salted_listings.join(frontier, "left_semi")
                .groupBy("nconst")
                .agg(F.min("tconst").alias("via_tconst"))
            )
            reached = store(
                neighbors.join(reached, "nconst", "left_anti"),
                f"{levels_dir}/degree={degree}",
            )
            adjacent_titles = (
                listings.join(reached, "nconst", "left_semi")
                .select("tconst")
                .distinct()
            )
            frontier = frontier_table.replace(
                adjacent_titles.join(frontier, "tconst", "left_anti")
            )
            if frontier.isEmpty():
                break

    distances = spark.read.schema(
        "nconst string, via_tconst string, degree int"
    ).parquet(levels_dir)
    return distances.select("nconst", "degree", "via_tconst")
