"""Ingest job that builds sixteen output tables from two dumps and two crosswalks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, isnotnull, lit, struct

from creditroll import schemas
from creditroll.functions.categories import CATEGORIES
from creditroll.jobs import outputs
from creditroll.jobs.load import (
    RawInputs,
    read_dumps,
    store_linked_people,
    store_linked_titles,
)
from creditroll.jobs.outputs import Outputs
from creditroll.jobs.rollups import store_rollups
from creditroll.operators.reshape import union_by_name, union_with_source_label
from creditroll.plans import credits, professions
from creditroll.session import run_concurrently


def run_ingest(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str,
    by_header: bool = False,
) -> DataFrame:
    """Load and link the dumps, write the output tables, and return their row counts.

    The outputs are professions and their link coverage, unreferenced titles, people with a missing profession, and
    credits and people for each of the six categories. A rerun overwrites all of them. With ``by_header``, dump
    columns are resolved by name rather than by position.
    """
    raw_inputs = RawInputs.locate(spark, inputs)
    out = Outputs(spark, output_dir)
    name_records, title_records = read_dumps(
        spark, raw_inputs.name_dump, raw_inputs.title_dump, by_header
    )
    people, titles = run_concurrently(
        spark,
        lambda: store_linked_people(name_records, raw_inputs.people_crosswalk, out),
        lambda: store_linked_titles(title_records, raw_inputs.title_crosswalk, out),
    )
    run_concurrently(
        spark,
        lambda: store_unknown_profession(people, out),
        lambda: store_unlisted_titles(titles, people, out),
        lambda: store_coverage(store_professions(people, out), out),
        lambda: store_category_rollups(people, titles, out),
    )
    return count_output_rows(out)


def store_unknown_profession(linked_people: DataFrame, out: Outputs) -> DataFrame:
    """Write the ids of people whose profession is marked as missing."""
    person_ids = professions.filter_missing_profession(linked_people).select(
        *schemas.PERSON_IDS.names
    )
    return out.store(outputs.UNKNOWN_PROFESSION, person_ids)


def store_unlisted_titles(
    titles: DataFrame, people: DataFrame, out: Outputs
) -> DataFrame:
    """Write the titles not referenced in any person's ``knownForTitles``."""
    return out.store(
        outputs.UNKNOWN_FOR, credits.find_unreferenced_titles(titles, people)
    )


def store_professions(linked_people: DataFrame, out: Outputs) -> DataFrame:
    """Write the person-to-profession bridge table."""
    return out.store(outputs.PROFESSIONS, professions.build_professions(linked_people))


def store_coverage(stored_professions: DataFrame, out: Outputs) -> DataFrame:
    """Write the link coverage per profession."""
    return out.store(
        outputs.PROFESSION_COUNT, professions.compute_link_coverage(stored_professions)
    )


def store_category_credits(
    people: DataFrame, titles: DataFrame, out: Outputs
) -> DataFrame:
    """Write credits partitioned by category in a single pass. Empty categories have no partition directory."""
    categorized_credits = credits.route_credits(
        credits.build_matched_credits(people, titles)
    )
    return out.store(outputs.CATEGORY_CREDITS, categorized_credits, ["category"])


def store_category_rollups(
    people: DataFrame, linked_titles: DataFrame, out: Outputs
) -> DataFrame:
    """Write credits partitioned by category, then build per-person rollups from the written files."""
    store_category_credits(people, linked_titles, out)
    return store_rollups(out.path(outputs.CATEGORY_CREDITS), out)


def count_output_rows(out: Outputs) -> DataFrame:
    """Return the ``row_count`` and number of ``linked`` rows for each output, including empty ones."""
    has_external_id = isnotnull("QID")
    return union_by_name(
        [
            _count_table(
                out, outputs.UNKNOWN_PROFESSION, "QID string", has_external_id
            ),
            _count_table(out, outputs.PROFESSIONS, "QID string", has_external_id),
            _count_table(out, outputs.PROFESSION_COUNT, "nQID long", col("nQID") > 0),
            _count_table(out, outputs.UNKNOWN_FOR, "QID string", has_external_id),
            _count_categories(
                out, outputs.CATEGORY_CREDITS, "QID string", has_external_id
            ),
            _count_categories(
                out, outputs.CATEGORY_PEOPLE, "contentQID long", col("contentQID") > 0
            ),
        ]
    )


def read_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and union the two residual tables: unreferenced titles and people with a missing profession."""
    out = Outputs(spark, tables_dir)
    titles = out.read(outputs.UNKNOWN_FOR, schemas.TYPED_TITLES).withColumnRenamed(
        "tconst", "record_id"
    )
    people = out.read(outputs.UNKNOWN_PROFESSION, schemas.PERSON_IDS).select(
        col("nconst").alias("record_id")
    )
    return union_with_source_label(
        "residual", unknown_for=titles, unknown_profession=people
    )


def _count_table(
    out: Outputs, name: str, column_ddl: str, is_linked: Column
) -> DataFrame:
    df = out.spark.read.schema(column_ddl).parquet(out.path(name))
    return _count_subsets(df, {name: lit(True)}, is_linked)


def _count_categories(
    out: Outputs, name: str, column_ddl: str, is_linked: Column
) -> DataFrame:
    df = out.spark.read.schema(f"{column_ddl}, category string").parquet(out.path(name))
    return _count_subsets(
        df,
        {f"{name}/{c.name}": col("category") == c.name for c in CATEGORIES},
        is_linked,
    )


def _count_subsets(
    df: DataFrame, subset_filters: dict[str, Column], is_linked: Column
) -> DataFrame:
    """Count total and linked rows per subset. A global aggregate always returns a row, so empty subsets are included."""
    counts = [
        struct(
            lit(name).alias("output_name"),
            count_if(in_subset).alias("row_count"),
            count_if(in_subset & is_linked).alias("linked"),
        )
        for name, in_subset in subset_filters.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))
