"""Entry points that run the storage and publishing jobs on a catalog directory. Each returns the data it wrote.

Tables are written to ``output_dir``, overwriting existing ones. The default is a shared temporary directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditroll.jobs import ingest, outputs, publish
from creditroll.jobs.outputs import Outputs
from creditroll.plans import reports
from creditroll.plans.credits import build_distinct_credits
from creditroll.plans.decades import with_fixed_decades
from creditroll.plans.linking import cast_titles
from creditroll.plans.professions import explode_professions, filter_missing_profession
from creditroll.plans.profiles import summarise_people
from creditroll.plans.queries import catalog_profiles, people_linked, titles_linked
from creditroll.session import run_concurrently
from creditroll.sources.catalog import Catalog
from creditroll.sources.csv import write_report_csv


def unknown_profession(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the people whose profession the dump marks as missing, with their external ids."""
    return ingest.store_unknown_profession(
        people_linked(spark, data_dir), Outputs.at(spark, output_dir)
    )


def person_professions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the bridge table from people to their listed professions."""
    return ingest.store_professions(
        people_linked(spark, data_dir), Outputs.at(spark, output_dir)
    )


def profession_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the professions table and the external id coverage of each profession."""
    out = Outputs.at(spark, output_dir)
    return ingest.store_coverage(person_professions(spark, data_dir, out.folder), out)


def unreferenced_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the titles that are not referenced in any person's known-for list."""
    names = Catalog(spark, data_dir).names
    return ingest.store_unlisted_titles(
        titles_linked(spark, data_dir), names, Outputs.at(spark, output_dir)
    )


def credits_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign credits to six overlapping categories and store each category in its own directory."""
    names = Catalog(spark, data_dir).names
    return ingest.store_category_credits(
        names, titles_linked(spark, data_dir), Outputs.at(spark, output_dir)
    )


def person_category_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the credits by category, then aggregate those files to one row per category and person."""
    names = Catalog(spark, data_dir).names
    return ingest.store_category_rollups(
        names, titles_linked(spark, data_dir), Outputs.at(spark, output_dir)
    )


def person_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one profile per credited person: title count, years, category flags and external ids."""
    return Outputs.at(spark, output_dir).store(
        outputs.PROFILES, catalog_profiles(Catalog(spark, data_dir))
    )


def profession_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main report: people, credits, external ids, years and flags per profession and title count."""
    return publish.publish_profession_report(
        _store_report_inputs(spark, data_dir, output_dir)
    )


def profession_decade_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the decade report. The CSV has every observed decade; the result has the 1890s to the 2020s."""
    return with_fixed_decades(
        publish.publish_decade_report(_store_report_inputs(spark, data_dir, output_dir))
    )


def summary_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count_divisor: float = reports.COUNT_DIVISOR,
    adult_divisor: float = reports.ADULT_DIVISOR,
) -> DataFrame:
    """Write the main report and build the summary page feed from its CSV, with formatted counts and marker sizes.

    The page shows no external ids, so this copy of the report omits them and is written under a separate name.
    """
    catalog = Catalog(spark, data_dir)
    path = Outputs.at(spark, output_dir).csv_path(outputs.FEED_REPORT)
    profiles = summarise_people(
        build_distinct_credits(catalog.names, cast_titles(catalog.titles))
    )
    report = reports.build_profession_report(
        explode_professions(catalog.names), profiles.withColumn("QID", lit(""))
    )
    write_report_csv(
        report.withColumn("in_wikidata", lit(None).cast("long")),
        path,
        reports.REPORT_KEY,
    )
    return publish.read_summary_feed(spark, path, count_divisor, adult_divisor)


def residual_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and reload the residual records: unreferenced titles and people with a missing profession."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir).within("review")
    run_concurrently(
        spark,
        lambda: ingest.store_unlisted_titles(
            cast_titles(catalog.titles), catalog.names, out
        ),
        lambda: out.store(
            outputs.UNKNOWN_PROFESSION,
            filter_missing_profession(catalog.names).select("nconst"),
        ),
    )
    return ingest.read_residuals(spark, out.folder)


def people_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all people to CSV sorted by id, and read them back."""
    return publish.export_people(
        Catalog(spark, data_dir).names, Outputs.at(spark, output_dir)
    )


def _store_report_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Outputs:
    out = Outputs.at(spark, output_dir)
    run_concurrently(
        spark,
        lambda: person_professions(spark, data_dir, out.folder),
        lambda: person_profile(spark, data_dir, out.folder),
    )
    return out
