"""The bridge table between people and the titles they are known for.

A *mention* is any token in a title list, including duplicate, empty and unknown ones. A *credit* is a mention joined
with its title's attributes. A *listing* is a distinct person-title pair whose title exists in the catalog.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    count,
    count_distinct,
    explode,
)

from creditroll.functions.aggregates import year_span
from creditroll.functions.categories import CATEGORIES, Category, category_names
from creditroll.functions.lists import title_tokens
from creditroll.operators.joins import SaltedRows, sample_for_hot_keys
from creditroll.operators.ranking import add_global_row_number
from creditroll.operators.sizes import repartition_by_input_size, estimate_task_count


def mentions(people: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode title lists into one row per token, with ``nconst, tconst`` and the columns in ``keep``."""
    return people.select("nconst", explode(title_tokens()).alias("tconst"), *keep)


def distinct_mentions(people: DataFrame, *keep: Column | str) -> DataFrame:
    """Return deduplicated ``mentions``. Deduplicating within each list avoids a shuffle."""
    return people.select(
        "nconst", explode(array_distinct(title_tokens())).alias("tconst"), *keep
    )


def get_referenced_title_ids(people: DataFrame) -> DataFrame:
    """Return the distinct referenced ``tconst`` values, with a sort-merge join hint.

    Without the hint, Spark would size a broadcast as if each list had only one token.
    """
    return mentions(people).select("tconst").distinct().hint("merge")


def build_credits(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Build the credits table by left joining every mention to ``titles``."""
    return _join_titles(people, mentions, titles, "left")


def build_matched_credits(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Build the credits whose title exists in ``titles``, including duplicates."""
    return _join_titles(people, mentions, titles, "inner")


def build_distinct_credits(
    people: DataFrame, titles: DataFrame, *keep: Column | str
) -> DataFrame:
    """Build deduplicated credits, including those with no matching title."""
    return _join_titles(people, distinct_mentions, titles, "left", *keep)


def listings(people: DataFrame, titles: DataFrame, *keep: Column | str) -> DataFrame:
    """Return every listing, with the person columns in ``keep`` and the columns of ``titles``."""
    return _join_titles(people, distinct_mentions, titles, "inner", *keep)


def group_by_person(credits: DataFrame) -> GroupedData:
    """Group credits by person for collect aggregations. Group size is bounded by the length of the person's title list.

    Partial aggregation cannot shrink the shuffle when collecting values, so repartition first to avoid a map-side sort.
    """
    return repartition_by_input_size(credits, "nconst").groupBy("nconst")


def find_unreferenced_titles(titles: DataFrame, people: DataFrame) -> DataFrame:
    """Return titles that no person references. Mentions are deduplicated first so popular titles cause no join skew."""
    return titles.join(get_referenced_title_ids(people), "tconst", "left_anti")


def route_credits(
    credits: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Return one row per credit and matching ``category``. A credit can match zero or more categories."""
    return credits.select(explode(category_names(categories)).alias("category"), "*")


def roll_up_people(routed_credits: DataFrame) -> DataFrame:
    """Count distinct titles and distinct sets of external title ids, and compute the year span, per category and person.

    All steps reuse one shuffle by person, whereas two distinct counts would triple the rows and shuffle twice.
    """
    distinct_credits = repartition_by_input_size(
        routed_credits.select("category", "nconst", "tconst", "iYear", "QID"), "nconst"
    ).distinct()
    return distinct_credits.groupBy("category", "nconst").agg(
        count("*").alias("content"),
        count_distinct("QID").alias("contentQID"),
        *year_span()
    )


def order_by_year(credits: DataFrame) -> DataFrame:
    """Number all credits by release year (nulls last), then by person and title."""
    order_by = [asc_nulls_last("iYear"), "nconst", "tconst"]
    numbered = add_global_row_number(
        credits.select("iYear", "nconst", "tconst"), order_by, "sort_position"
    )
    return numbered.select("sort_position", "iYear", "nconst", "tconst")


def _join_titles(
    people: DataFrame,
    explode_fn: Callable[..., DataFrame],
    titles: DataFrame,
    how: str,
    *keep: Column | str
) -> DataFrame:
    """Join mentions to titles, detecting hot keys from a sample of people taken before their lists are exploded."""
    mentions_df = explode_fn(people, *keep)
    title_cols = [column for column in titles.columns if column != "tconst"]
    salted_mentions = SaltedRows(
        mentions_df,
        "tconst",
        explode_fn(sample_for_hot_keys(people)),
        estimate_task_count(people),
    )
    return salted_mentions.join(titles, how).select(*mentions_df.columns, *title_cols)
