"""Build one profile per person with credits, and join profiles to professions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    sort_array,
)

from creditroll.functions.aggregates import year_span
from creditroll.functions.categories import CATEGORIES, Category
from creditroll.functions.numbers import infinite_to_null, is_infinite
from creditroll.operators.sizes import estimate_task_count
from creditroll.plans.credits import group_by_person
from creditroll.plans.linking import attach_external_ids
from creditroll.schemas import NULL_TEXT, PROFESSION, PROFILES


def summarise_people(
    distinct_credits: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Aggregate each person's title count (``content``), year range, category flags and title years (``iYears``).

    Unknown titles count as titles without a year or category.
    """
    category_bits = {
        category: 1 << position for position, category in enumerate(categories)
    }
    bitmask = sum(
        category.matches.cast("long") * bit for category, bit in category_bits.items()
    )
    return group_by_person(
        distinct_credits.select("nconst", "iYear", bitmask.alias("bits"))
    ).agg(
        count("*").alias("content"),
        *year_span(),
        *[
            (bit_or("bits").bitwiseAND(bit) > 0).alias(category.flag)
            for category, bit in category_bits.items()
        ],
        _year_list().alias("iYears"),
    )


def build_profiles(
    distinct_credits: DataFrame, people_crosswalk: DataFrame
) -> DataFrame:
    """Build the profiles table by adding each person's external ids to the output of ``summarise_people``."""
    return attach_external_ids(
        summarise_people(distinct_credits), people_crosswalk, "nconst"
    ).select(*PROFILES.names)


def members(professions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each profession token to the person's profile. People without credits have no profile and are dropped."""
    return professions.select("nconst", PROFESSION).join(
        _filter_with_credits(profiles), "nconst"
    )


def distinct_members(professions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``members`` deduplicated by person and profession, with the occurrence count in ``tokens``."""
    # Partition by person so that the aggregation and the join share one shuffle.
    left = professions.select("nconst", PROFESSION)
    right = _filter_with_credits(profiles)
    if num_tasks := estimate_task_count(profiles):
        # Each partition holds a bounded amount of profile data, so a shuffle hash join can avoid sorting both sides.
        left = left.repartition(num_tasks, "nconst")
        right = right.repartition(num_tasks, "nconst").hint("shuffle_hash")
    else:
        left = left.repartition("nconst")
    return (
        left.groupBy("nconst", PROFESSION)
        .agg(count("*").alias("tokens"))
        .join(right, "nconst")
    )


def repair_legacy_rollup(rollup: DataFrame) -> DataFrame:
    """Cast a legacy rollup's floating-point years to int, replacing its infinite "no year" sentinels with null."""
    min_year = col("minReleaseYear")
    max_year = col("maxReleaseYear")
    return rollup.withColumns(
        {
            "minReleaseYear": infinite_to_null(min_year).try_cast("int"),
            "maxReleaseYear": infinite_to_null(max_year).try_cast("int"),
            "repaired": is_infinite(min_year) | is_infinite(max_year),
        }
    )


def _filter_with_credits(profiles: DataFrame) -> DataFrame:
    return profiles.filter(col("content").isNotNull())


def _year_list() -> Column:
    """List years in ascending order, then ``NA`` per undated title. The size is bounded by the person's title count."""
    years = sort_array(collect_list("iYear")).cast("array<string>")
    null_markers = array_repeat(
        lit(NULL_TEXT), (count("*") - count("iYear")).cast("int")
    )
    return concat_ws(",", years, null_markers)
