"""Reconcile tables that consumers expect to agree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    size,
    when,
    zeroifnull,
)

from creditroll.functions.aggregates import count_distinct_with_null, sum_or_zero
from creditroll.functions.categories import category_names
from creditroll.functions.lists import title_count
from creditroll.plans.credits import mentions
from creditroll.plans.linking import attach_external_ids
from creditroll.plans.professions import explode_professions
from creditroll.schemas import MISSING, PROFESSION


def reconcile_routing(names: DataFrame, typed_titles: DataFrame) -> DataFrame:
    """Count the credits that category routing drops, writes once or writes twice, by title type."""
    mention_counts = mentions(names).groupBy("tconst").count()
    route_counts = typed_titles.select(
        "tconst", "iType", size(category_names()).alias("routes")
    )
    outcomes = enumerate(["unrouted", "routed_once", "routed_twice"])
    return (
        mention_counts.join(route_counts, "tconst", "left")
        .groupBy(isnotnull("routes").alias("title_known"), "iType")
        .agg(
            F.sum("count").alias("credits"),
            *[
                sum_or_zero(when(zeroifnull("routes") == n, col("count"))).alias(name)
                for n, name in outcomes
            ],
        )
    )


def reconcile_reports(names: DataFrame, people_crosswalk: DataFrame) -> DataFrame:
    """Compare both reports' credit and id totals by profession, with the people counts that explain differences."""
    credited_people = names.filter(col("knownForTitles") != MISSING).withColumn(
        "content", title_count()
    )
    tokens = explode_professions(
        attach_external_ids(credited_people, people_crosswalk, "nconst"),
        "content",
        "QID",
    )
    members = tokens.groupBy(*tokens.columns).agg(count("*").alias("tokens"))
    totals = members.groupBy(PROFESSION).agg(
        F.sum(col("content") * col("tokens")).alias("credits_by_token"),
        F.sum("content").alias("credits_by_person"),
        count_if(col("tokens") > 1).alias("repeating_people"),
        count("QID").alias("linked_people"),
        count_distinct("QID").alias("id_sets"),
        count_distinct_with_null("QID").alias("id_sets_with_null"),
    )
    credits_match = col("credits_by_token") == col("credits_by_person")
    return totals.withColumn(
        "reports_agree", credits_match & (col("id_sets") == col("id_sets_with_null"))
    )
