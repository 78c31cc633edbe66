"""Read and write catalog tables. Files are written to ``output_dir``, or to a shared temporary folder by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from creditroll import schemas
from creditroll.jobs import outputs
from creditroll.jobs.outputs import Outputs
from creditroll.jobs.queries import credits_by_category, profession_report
from creditroll.operators.reshape import union_with_source_label
from creditroll.plans.credits import route_credits
from creditroll.plans.professions import build_professions, compute_link_coverage
from creditroll.plans.queries import people_linked, titles_linked
from creditroll.sources.catalog import Catalog
from creditroll.sources.csv import read_csv, write_report_csv
from creditroll.sources.parquet import read_labelled


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title dump without transformations."""
    return Catalog(spark, data_dir).titles


def raw_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exported id pairs from both crosswalks, including duplicates and nulls."""
    catalog = Catalog(spark, data_dir)
    return union_with_source_label(
        "crosswalk", people=catalog.people_crosswalk, titles=catalog.title_crosswalk
    )


def stored_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the linked titles, overwriting the existing table."""
    return Outputs.at(spark, output_dir).store(
        outputs.LINKED_TITLES, titles_linked(spark, data_dir)
    )


def stored_titles_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the linked titles partitioned by category to enable partition pruning."""
    routed_titles = route_credits(titles_linked(spark, data_dir))
    return Outputs.at(spark, output_dir).store(
        "titles_by_category", routed_titles, ["category"]
    )


def stored_credit_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the credits by category, then count total and linked credits in each category's ``*.parquet`` files."""
    out = Outputs.at(spark, output_dir)
    credits_by_category(spark, data_dir, out.folder)
    stored_credits = read_labelled(
        spark,
        out.path(outputs.CATEGORY_CREDITS),
        schemas.CREDITS,
        "category",
        "*.parquet",
    )
    return stored_credits.groupBy("category").agg(
        count("*").alias("credits"), count("QID").alias("linked")
    )


def published_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the profession report and read it back from CSV."""
    out = Outputs.at(spark, output_dir)
    profession_report(spark, data_dir, out.folder)
    return read_csv(spark, out.csv_path(outputs.PROFESSION_REPORT), schemas.REPORT)


def published_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish link coverage by profession as a single sorted CSV and read it back."""
    coverage = compute_link_coverage(build_professions(people_linked(spark, data_dir)))
    path = Outputs.at(spark, output_dir).csv_path(outputs.PROFESSION_COUNT)
    write_report_csv(coverage, path, [schemas.PROFESSION])
    return read_csv(spark, path, coverage.schema)
