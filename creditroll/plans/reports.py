"""Build the two published profession reports and the summary page feed.

The reports look alike but count differently, and consumers rely on both sets of figures. The profession report
counts a person's duplicate profession tokens, and counts a null external id as one more distinct id. The decade
report does neither, except that its decade columns do count duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    nullifzero,
    when,
)

from creditroll.functions.aggregates import count_distinct_with_null, sum_or_zero
from creditroll.functions.lists import marker_to_null, tokens
from creditroll.functions.numbers import decade, format_thousands
from creditroll.operators.reshape import collect_pivot_values, aggregate_with_subtotals
from creditroll.plans.decades import Decades, decade_pivot_columns
from creditroll.plans.profiles import distinct_members
from creditroll.schemas import FLAGS, NULL_TEXT, PROFESSION, REPORT, SUMMARY
from creditroll.sources.workspace import materialize

REPORT_KEY = (PROFESSION, "content")

# Number of people or credits, and of adult memberships, per unit of marker size on the summary page.
COUNT_DIVISOR = 150_000
ADULT_DIVISOR = 5_000


def report_aggregates(
    count_repeats: bool = True, count_null_id: bool = True
) -> list[Column]:
    """Return the eleven report measures as aggregate expressions over ``distinct_members``.

    People are already deduplicated, so only one distinct count is needed and Spark avoids expanding rows.
    """
    weight = col("tokens") if count_repeats else lit(1)
    count_ids = count_distinct_with_null if count_null_id else count_distinct
    return [
        count("*").alias("people"),
        sum_or_zero(col("content") * weight).alias("credits"),
        count_ids("QID").alias("in_wikidata"),
        F.min("minReleaseYear").alias("minReleaseYear"),
        F.max("maxReleaseYear").alias("maxReleaseYear"),
        *[sum_or_zero(when(col(flag), weight)).alias(flag) for flag in FLAGS],
    ]


def measures_by_profession(professions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute only the profession report's subtotals."""
    return (
        distinct_members(professions, profiles)
        .groupBy(PROFESSION)
        .agg(*report_aggregates())
    )


def measures_by_title_count(professions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute only the profession report's detail rows, keeping ``content`` numeric."""
    return (
        distinct_members(professions, profiles)
        .groupBy(*REPORT_KEY)
        .agg(*report_aggregates())
    )


def build_profession_report(professions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report people, credits, external ids, years and category flags by profession and title count, with subtotals."""
    return profession_report_from_members(distinct_members(professions, profiles))


def profession_report_from_members(members: DataFrame) -> DataFrame:
    """Build the profession report from ``distinct_members`` output, which can be reused for the decade report."""
    return aggregate_with_subtotals(members, *REPORT_KEY, *report_aggregates())


def build_decade_report(
    professions: DataFrame, profiles: DataFrame, decades: Decades | None = None
) -> DataFrame:
    """Compute the measures over each profession's distinct people, with subtotals and a column per release decade."""
    return decade_report_from_members(distinct_members(professions, profiles), decades)


def decade_report_from_members(
    members: DataFrame, decades: Decades | None = None
) -> DataFrame:
    """Build the decade report from ``distinct_members`` output.

    Each member is exploded into one person row and one row per year, so a single join and aggregation yield both the
    measures and the decade counts. If ``decades`` is None, the pivot values come from that small long-format result.
    """
    entries = array_prepend(
        tokens(coalesce("iYears", lit(NULL_TEXT))), lit(None).cast("string")
    )
    rows = members.withColumn("entry", explode(entries))
    is_person = isnull("entry")
    year = marker_to_null("entry", NULL_TEXT).try_cast("int")
    rows = rows.withColumns(
        {
            "is_person": is_person,
            "decade": decade(year),
            "QID": when(is_person, col("QID")),
        }
    )
    measures = [
        *report_aggregates(count_repeats=False, count_null_id=False),
        F.sum("tokens").alias("titles"),
    ]
    counts = aggregate_with_subtotals(
        rows, [PROFESSION, "is_person", "decade"], "content", *measures
    )
    if decades is None:
        counts = materialize(counts, "decade-counts")
        decades = collect_pivot_values(counts.filter(~col("is_person")), "decade")

    person_measures = [
        F.max(when(col("is_person"), col(name))).alias(name)
        for name in REPORT.names[len(REPORT_KEY) :]
    ]
    counts = counts.withColumn("titles", when(~col("is_person"), col("titles")))
    report = counts.groupBy(*REPORT_KEY).agg(
        *person_measures, *decade_pivot_columns(decades)
    )
    return report.withColumnsRenamed(
        {"minReleaseYear": "minKnownForYear", "maxReleaseYear": "maxKnownForYear"}
    )


def build_summary_feed(
    report: DataFrame,
    count_divisor: float = COUNT_DIVISOR,
    adult_divisor: float = ADULT_DIVISOR,
) -> DataFrame:
    """Return the profession report's subtotals with formatted counts and marker sizes for the summary page."""
    return report.filter(col("content") == SUMMARY).select(
        PROFESSION,
        format_thousands("people").alias("people"),
        format_thousands("credits").alias("credits"),
        "minReleaseYear",
        "maxReleaseYear",
        format_thousands("anyAdult").alias("anyAdult"),
        (col("people") / count_divisor).alias("people_size"),
        (col("credits") / count_divisor).alias("credits_size"),
        (nullifzero("anyAdult") / adult_divisor).alias("adult_size"),
    )
