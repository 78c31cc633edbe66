"""Jobs that publish reports from the stored professions and profiles, and export people."""

from pyspark.sql import DataFrame, SparkSession

from creditroll import schemas
from creditroll.jobs import outputs
from creditroll.jobs.outputs import Outputs
from creditroll.plans import reports
from creditroll.plans.linking import select_core_people_columns
from creditroll.session import run_concurrently
from creditroll.sources.csv import read_csv, write_ordered_csv, write_report_csv


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite both reports from the professions and profiles in ``tables_dir``. Return the profession report."""
    out = Outputs(spark, tables_dir)
    return run_concurrently(
        spark,
        lambda: publish_profession_report(out),
        lambda: publish_decade_report(out),
    )[0]


def publish_profession_report(out: Outputs) -> DataFrame:
    """Overwrite and return the profession report."""
    return publish_report(
        out,
        outputs.PROFESSION_REPORT,
        reports.build_profession_report(*_read_report_inputs(out)),
    )


def publish_decade_report(out: Outputs) -> DataFrame:
    """Overwrite and return the decade report, which has one column per observed decade."""
    return publish_report(
        out,
        outputs.DECADE_REPORT,
        reports.build_decade_report(*_read_report_inputs(out)),
    )


def publish_report(out: Outputs, name: str, report: DataFrame) -> DataFrame:
    """Overwrite a report's CSV and Parquet copies. Return the Parquet copy, which distinguishes ``NA`` from null."""
    stored_df = out.store(name, report)
    write_report_csv(stored_df, out.csv_path(name), reports.REPORT_KEY)
    return stored_df


def read_summary_feed(
    spark: SparkSession,
    report_csv: str,
    count_divisor: float = reports.COUNT_DIVISOR,
    adult_divisor: float = reports.ADULT_DIVISOR,
) -> DataFrame:
    """Build the summary page feed from a published profession report."""
    return reports.build_summary_feed(
        read_csv(spark, report_csv, schemas.REPORT), count_divisor, adult_divisor
    )


def export_people(names: DataFrame, out: Outputs) -> DataFrame:
    """Write all people to CSV files sorted by id, then read the export back and return it."""
    people = select_core_people_columns(names)
    path = out.csv_path("people")
    write_ordered_csv(people, path, ["nconst"])
    return read_csv(out.spark, path, people.schema)


def _read_report_inputs(out: Outputs) -> tuple[DataFrame, DataFrame]:
    return out.read(outputs.PROFESSIONS, schemas.PROFESSIONS), out.read(
        outputs.PROFILES, schemas.PROFILES
    )
