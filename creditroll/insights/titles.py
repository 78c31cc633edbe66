"""Title-level reports on link coverage, reach and genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from creditroll.functions.aggregates import sum_or_zero
from creditroll.functions.lists import valid_tokens, tokens
from creditroll.functions.numbers import decade_label, percent
from creditroll.operators.reshape import union_by_name, aggregate_with_subtotals
from creditroll.operators.sizes import repartition_by_input_size
from creditroll.plans.credits import listings, get_referenced_title_ids
from creditroll.plans.linking import mark_linked, mark_present, cast_titles
from creditroll.schemas import PROFESSION, SUMMARY


def coverage_by_type(
    titles: DataFrame, title_crosswalk: DataFrame, names: DataFrame
) -> DataFrame:
    """Count linked, listed, and listed but unlinked titles per title type and decade, with subtotals."""
    flagged_titles = mark_linked(cast_titles(titles), title_crosswalk, "tconst")
    flagged_titles = mark_present(
        flagged_titles, get_referenced_title_ids(names), "listed"
    ).withColumn("decade", decade_label("iYear"))
    counts = aggregate_with_subtotals(
        flagged_titles,
        "iType",
        "decade",
        count("*").alias("titles"),
        count_if("linked").alias("linked"),
        count_if("listed").alias("listed"),
        count_if(col("listed") & ~col("linked")).alias("listed_unlinked"),
    )
    return counts.withColumn("linked_percent", percent("linked", "titles"))


def compute_title_reach(
    names: DataFrame, titles: DataFrame, people_crosswalk: DataFrame
) -> DataFrame:
    """Count each listed title's people (total, linked and single-title) and summarize their professions."""
    credits = mark_linked(
        listings(names, titles.select("tconst"), "primaryProfession"),
        people_crosswalk,
        "nconst",
    )
    credits = credits.withColumn(
        "sole", count("*").over(Window.partitionBy("nconst")) == 1
    )

    # Prepend a null profession as the per-title total, so one aggregation counts both people and professions.
    professions = array_prepend(
        coalesce(valid_tokens("primaryProfession"), array()), lit(None).cast("string")
    )
    profession_counts = (
        credits.withColumn(PROFESSION, explode(professions))
        .groupBy("tconst", PROFESSION)
        .agg(
            count("*").alias("people"),
            count_if("linked").alias("linked_people"),
            count_if("sole").alias("sole_title_people"),
        )
    )
    top_profession = F.min(
        when(isnotnull(PROFESSION), struct(-col("people"), PROFESSION))
    )[PROFESSION]
    return profession_counts.groupBy("tconst").agg(
        *[
            F.max(metric).alias(metric)
            for metric in ("people", "linked_people", "sole_title_people")
        ],
        count(PROFESSION).alias("professions"),
        top_profession.alias("top_profession"),
    )


def genres_by_decade(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Count titles, credits and distinct people per genre and release decade, with subtotals."""
    titles_with_decade = cast_titles(titles, "genres").select(
        "tconst", "genres", decade_label("iYear").alias("decade")
    )
    genre = explode_outer(array_distinct(tokens("genres")))
    title_counts = aggregate_with_subtotals(
        titles_with_decade.withColumn("genre", genre),
        "genre",
        "decade",
        count("*").alias("titles"),
    )

    # Repartition by person before exploding genres and subtotals, so only aggregates are shuffled afterwards.
    genre_credits = repartition_by_input_size(
        listings(names, titles_with_decade).drop("tconst"), "nconst"
    ).withColumn("genre", genre)
    credits_with_subtotals = genre_credits.withColumn(
        "decade", explode(array("decade", lit(SUMMARY)))
    )
    credits_per_person = credits_with_subtotals.groupBy(
        "nconst", "genre", "decade"
    ).agg(count("*").alias("credits"))
    totals = [sum_or_zero(metric).alias(metric) for metric in ("titles", "credits")]
    return (
        union_by_name([title_counts, credits_per_person])
        .groupBy("genre", "decade")
        .agg(*totals, count("nconst").alias("people"))
    )
