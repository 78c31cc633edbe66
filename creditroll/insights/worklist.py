"""Build a prioritized worklist for editors of people missing an external id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from creditroll.functions.aggregates import sum_or_zero
from creditroll.operators.ranking import add_global_row_number
from creditroll.plans.credits import distinct_mentions, listings
from creditroll.plans.linking import mark_linked
from creditroll.sources.workspace import materialize


def rank_unlinked_people(
    names: DataFrame,
    titles: DataFrame,
    people_crosswalk: DataFrame,
    title_crosswalk: DataFrame,
) -> DataFrame:
    """Rank unlinked people who have a linked title by linked title count, then by linked colleague count.

    Colleagues are counted per title and summed per person, which avoids a person-to-person self-join.
    """
    people = materialize(
        mark_linked(
            names.select("nconst", "knownForTitles"), people_crosswalk, "nconst"
        ),
        "people",
    )
    colleague_counts = (
        distinct_mentions(people.filter("linked"))
        .groupBy("tconst")
        .agg(count("*").alias("colleagues"))
    )
    title_stats = mark_linked(titles.select("tconst"), title_crosswalk, "tconst").join(
        colleague_counts, "tconst", "left"
    )
    person_stats = (
        listings(people.filter(~col("linked")), title_stats)
        .groupBy("nconst")
        .agg(
            count("*").alias("titles"),
            count_if("linked").alias("linked_titles"),
            sum_or_zero("colleagues").alias("linked_colleagues"),
        )
    )
    order_by = [desc("linked_titles"), desc("linked_colleagues"), "nconst"]
    return add_global_row_number(
        person_stats.filter(col("linked_titles") > 0), order_by, "priority"
    )
