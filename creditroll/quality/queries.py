"""Run the data quality checks on a catalog folder."""

from pyspark.sql import DataFrame, SparkSession

from creditroll import schemas
from creditroll.jobs.outputs import Outputs
from creditroll.operators.reshape import union_by_name, union_with_source_label
from creditroll.plans.linking import cast_titles
from creditroll.quality import (
    dumps,
    fields,
    identifiers,
    reconciliation,
    redirects,
    repair,
)
from creditroll.session import run_concurrently
from creditroll.sources.catalog import Catalog
from creditroll.sources.dumps import parse_dump_lines


def dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived dump file for an invalid header, wrong field counts, missing ids and duplicate ids."""
    catalog = Catalog(spark, data_dir)
    return union_with_source_label(
        "dump",
        names=dumps.validate_lines(catalog.name_dump_lines, schemas.NAMES),
        titles=dumps.validate_lines(catalog.title_dump_lines, schemas.TITLES),
    )


def dump_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people added, removed or changed between the archived people dump and the current one."""
    catalog = Catalog(spark, data_dir)
    previous = dumps.get_conflict_free_records(
        parse_dump_lines(catalog.name_dump_lines, schemas.NAMES), "nconst"
    )
    return dumps.diff_snapshots(previous, catalog.names, "nconst")


def title_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles added, removed or changed between the archived title dump and the current one."""
    catalog = Catalog(spark, data_dir)
    previous = dumps.get_conflict_free_records(
        parse_dump_lines(catalog.title_dump_lines, schemas.TITLES), "tconst"
    )
    return dumps.diff_snapshots(previous, catalog.titles, "tconst")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and unparseable values in every column of both dumps."""
    catalog = Catalog(spark, data_dir)
    return union_with_source_label(
        "table_name",
        name_basics=fields.profile_missing_values(catalog.names),
        title_basics=fields.profile_missing_values(catalog.titles),
    )


def list_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lengths of the comma-separated lists, and count those with tokens that distort the reports."""
    catalog = Catalog(spark, data_dir)
    people_audit = fields.audit_list_columns(
        catalog.names, ["primaryProfession", "knownForTitles"]
    )
    return union_by_name(
        [people_audit, fields.audit_list_columns(catalog.titles, ["genres"])]
    )


def dangling_title_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced title ids missing from the title dump, and identify those that match after normalization."""
    catalog = Catalog(spark, data_dir)
    return identifiers.find_dangling_titles(catalog.names, catalog.titles)


def orphan_crosswalk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crosswalk ids that match no catalog record, with the likely reason."""
    catalog = Catalog(spark, data_dir)
    person_ids = catalog.names.select("nconst")
    title_ids = catalog.titles.select("tconst")
    return union_with_source_label(
        "crosswalk",
        people=identifiers.find_orphan_ids(
            catalog.people_crosswalk, person_ids, title_ids
        ),
        titles=identifiers.find_orphan_ids(
            catalog.title_crosswalk, title_ids, person_ids
        ),
    )


def shared_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external ids mapped to multiple records, which make id counts differ from people counts."""
    catalog = Catalog(spark, data_dir)
    return identifiers.shared_ids(catalog.people_crosswalk, catalog.title_crosswalk)


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of person records that share a name and a title, and so may be double-counted."""
    catalog = Catalog(spark, data_dir)
    return identifiers.find_duplicate_names_per_title(catalog.names, catalog.titles)


def routing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credits that category routing drops, writes once or writes twice, by title type."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.reconcile_routing(catalog.names, cast_titles(catalog.titles))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the credit and external-id totals of the two published reports, by profession."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.reconcile_reports(catalog.names, catalog.people_crosswalk)


def catalog_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the people and crosswalks with repaired ids and lists, log every repair, and return the people."""
    return repair.write_repaired_catalog(
        Catalog(spark, data_dir), Outputs.at(spark, output_dir).within("repaired")
    )


def retired_id_redirects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve ids found only in the archived dump or a crosswalk to current records, and write the redirects."""
    catalog = Catalog(spark, data_dir)

    def resolve(
        lines: DataFrame, current: DataFrame, crosswalk: DataFrame
    ) -> DataFrame:
        return redirects.resolve_retired_ids(
            parse_dump_lines(lines, current.schema), current, crosswalk
        )

    names, titles = run_concurrently(
        spark,
        lambda: resolve(
            catalog.name_dump_lines, catalog.names, catalog.people_crosswalk
        ),
        lambda: resolve(
            catalog.title_dump_lines, catalog.titles, catalog.title_crosswalk
        ),
    )
    return redirects.write_redirects(
        union_with_source_label("dump", names=names, titles=titles),
        Outputs.at(spark, output_dir),
    )
