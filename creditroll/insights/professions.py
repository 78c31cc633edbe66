"""Profession-level reports on known-for titles, co-occurrence and career spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    monotonically_increasing_id,
    nullifzero,
    size,
    sort_array,
    when,
)

from creditroll.functions.categories import CATEGORIES, Category
from creditroll.functions.lists import valid_tokens
from creditroll.operators.pairs import generate_group_pairs
from creditroll.operators.ranking import top_n_per_group
from creditroll.plans.credits import distinct_mentions, listings
from creditroll.plans.professions import explode_valid_professions
from creditroll.schemas import PROFESSION
from creditroll.sources.workspace import materialize


def people_per_title(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Count the ``people`` in each profession who list each title, and join the columns of ``titles``.

    Aggregating before the join limits each title to one row per profession, which avoids skew from popular titles.
    """
    profession_mentions = explode_valid_professions(
        distinct_mentions(names, "primaryProfession")
    )
    return (
        profession_mentions.groupBy(PROFESSION, "tconst")
        .agg(count("*").alias("people"))
        .join(titles, "tconst")
    )


def top_titles(names: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most listed titles per profession, breaking ties by ascending id."""
    title_counts = people_per_title(names, titles.select("tconst", "primaryTitle"))
    ranked = top_n_per_group(
        title_counts, [PROFESSION], [desc("people"), "tconst"], n, "title_rank"
    )
    return ranked.select(PROFESSION, "title_rank", "tconst", "primaryTitle", "people")


def category_matrix(
    names: DataFrame,
    typed_titles: DataFrame,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Count distinct titles per profession, in total and by category. Categories with no titles are null."""
    category_counts = [
        nullifzero(count_if(category.matches)).alias(category.name)
        for category in categories
    ]
    return (
        people_per_title(names, typed_titles)
        .groupBy(PROFESSION)
        .agg(count("*").alias("titles"), *category_counts)
    )


def profession_cooccurrence(names: DataFrame) -> DataFrame:
    """Compute the number of people and the lift for each pair of co-occurring professions.

    People with the same professions are pre-aggregated into one weighted row, so pair generation scales with
    the number of distinct combinations rather than the number of people.
    """
    profession_set = sort_array(valid_tokens("primaryProfession")).alias("held")
    combination_counts = (
        names.groupBy(profession_set)
        .agg(count("*").alias("people"))
        .withColumn("id", monotonically_increasing_id())
    )
    combinations = materialize(combination_counts, "combinations").filter(
        size("held") > 0
    )
    total_people = combinations.agg(F.sum("people")).first()[0]

    exploded = combinations.select("id", "people", explode("held").alias("profession"))
    profession_counts = exploded.groupBy("profession").agg(F.sum("people"))
    pairs = (
        generate_group_pairs(exploded, ["id"], "profession")
        .groupBy(
            col("a.profession").alias("profession_a"),
            col("b.profession").alias("profession_b"),
        )
        .agg(F.sum("a.people").alias("people"))
        .join(profession_counts.toDF("profession_a", "people_a"), "profession_a")
        .join(profession_counts.toDF("profession_b", "people_b"), "profession_b")
    )
    lift = (
        col("people").cast("double")
        * total_people
        / (col("people_a").cast("double") * col("people_b"))
    )
    return pairs.select(
        "profession_a",
        "profession_b",
        "people",
        "people_a",
        "people_b",
        lift.alias("lift"),
    )


def career_spans(names: DataFrame, typed_titles: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and maximum years between a person's first and last title, per profession.

    Exact percentiles are computed from a histogram of spans, which avoids sorting all people in a profession.
    """
    dated_listings = listings(names, typed_titles, "primaryProfession").filter(
        isnotnull("iYear")
    )
    span = F.max("iYear").cast("long") - F.min("iYear")
    spans = dated_listings.groupBy("nconst", "primaryProfession").agg(
        span.alias("span")
    )
    histogram = explode_valid_professions(spans).groupBy(PROFESSION, "span").count()

    window = Window.partitionBy(PROFESSION)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("span")),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, col("span")))

    return cumulative_counts.groupBy(PROFESSION).agg(
        F.sum("count").alias("people"),
        (F.sum(col("span").cast("double") * col("count")) / F.sum("count")).alias(
            "mean_span"
        ),
        percentile(50).alias("median_span"),
        percentile(90).alias("p90_span"),
        F.max("span").alias("max_span"),
    )
