"""Load dumps, deduplicating by id and quarantining invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from creditroll import schemas
from creditroll.jobs import outputs
from creditroll.jobs.outputs import Outputs
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.reshape import union_with_source_label
from creditroll.plans import linking
from creditroll.quality.dumps import deduplicate_with_conflict_flag
from creditroll.session import run_concurrently
from creditroll.sources.crosswalks import find_crosswalk, read_crosswalk
from creditroll.sources.dumps import read_dump
from creditroll.sources.parquet import store
from creditroll.sources.workspace import materialize


@dataclass(frozen=True)
class RawInputs:
    """Paths to the two dumps (each a gzipped file or a directory of them) and the two crosswalks."""

    name_dump: str
    title_dump: str
    people_crosswalk: str
    title_crosswalk: str

    @classmethod
    def locate(cls, spark: SparkSession, inputs: "RawInputs | str") -> "RawInputs":
        """Return ``inputs`` unchanged, or resolve the paths if it is a directory.

        The directory must contain ``name_dump``, ``title_dump``, ``xwalk_people.*`` and ``xwalk_titles.*``.
        """
        if isinstance(inputs, cls):
            return inputs
        people_crosswalk, title_crosswalk = (
            find_crosswalk(spark, f"{inputs}/{name}")
            for name in ("xwalk_people", "xwalk_titles")
        )
        return cls(
            f"{inputs}/name_dump",
            f"{inputs}/title_dump",
            people_crosswalk,
            title_crosswalk,
        )


def read_names(
    spark: SparkSession, dump_path: str, by_header: bool = False
) -> DataFrame:
    """Read a people dump. With ``by_header``, only the core columns are required."""
    return read_dump(
        spark, dump_path, schemas.CORE_NAMES if by_header else schemas.NAMES, by_header
    )


def read_titles(
    spark: SparkSession, dump_path: str, by_header: bool = False
) -> DataFrame:
    """Read a title dump. With ``by_header``, only the core columns are required."""
    return read_dump(
        spark,
        dump_path,
        schemas.CORE_TITLES if by_header else schemas.TITLES,
        by_header,
    )


def read_dumps(
    spark: SparkSession, name_dump: str, title_dump: str, by_header: bool
) -> list[DataFrame]:
    """Read both dumps. Jobs call this first to fail fast on an invalid header before overwriting any output."""
    return run_concurrently(
        spark,
        lambda: read_names(spark, name_dump, by_header),
        lambda: read_titles(spark, title_dump, by_header),
    )


def deduplicate_and_quarantine(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Return one valid record per id (the first column), dropping exact duplicates.

    Records with a null id, and all conflicting records that share an id, are written to ``quarantine_path``
    with a ``reason``. A single aggregation by id identifies both valid records and conflicts.
    """
    key = records.columns[0]
    deduplicated = materialize(deduplicate_with_conflict_flag(records, key), "records")
    conflicts = materialize(
        deduplicated.filter("conflicting").select(key, "conflicting"), "conflicts"
    )
    reason = when(isnull(key), "missing_id").when(
        col("conflicting"), "conflicting_records"
    )
    flagged_records = skew_aware_join(records, conflicts, key, "left").select(
        reason.alias("reason"), *records.columns
    )
    store(flagged_records.filter(isnotnull("reason")).distinct(), quarantine_path)
    return deduplicated.filter(~col("conflicting")).drop("conflicting")


def load_name_dump(
    spark: SparkSession, dump_path: str, output_dir: str, by_header: bool = False
) -> DataFrame:
    """Write the deduplicated people from a dump and quarantine invalid records."""
    return _store_people(
        read_names(spark, dump_path, by_header), Outputs(spark, output_dir)
    )


def load_title_dump(
    spark: SparkSession, dump_path: str, output_dir: str, by_header: bool = False
) -> DataFrame:
    """Write the deduplicated, typed titles from a dump and quarantine invalid records."""
    return _store_titles(
        read_titles(spark, dump_path, by_header), Outputs(spark, output_dir)
    )


def load_dumps(
    spark: SparkSession,
    name_dump: str,
    title_dump: str,
    output_dir: str,
    by_header: bool = False,
) -> DataFrame:
    """Write the people and typed titles from both dumps and return their union, labeled by source."""
    out = Outputs(spark, output_dir)
    names, titles = read_dumps(spark, name_dump, title_dump, by_header)
    stored_tables = run_concurrently(
        spark, lambda: _store_people(names, out), lambda: _store_titles(titles, out)
    )
    names, titles = (
        table.withColumnRenamed(table.columns[0], "record_id")
        for table in stored_tables
    )
    return union_with_source_label("dump", names=names, titles=titles)


def store_linked_people(
    records: DataFrame, crosswalk_path: str, out: Outputs
) -> DataFrame:
    """Write the valid records from a people dump with their external ids."""
    names = deduplicate_and_quarantine(records, out.path(outputs.QUARANTINED_NAMES))
    return out.store(
        outputs.LINKED_PEOPLE,
        linking.link_people(names, read_crosswalk(out.spark, crosswalk_path)),
    )


def store_linked_titles(
    records: DataFrame, crosswalk_path: str, out: Outputs
) -> DataFrame:
    """Cast the valid records from a title dump and write them with their external ids."""
    titles = deduplicate_and_quarantine(records, out.path(outputs.QUARANTINED_TITLES))
    return out.store(
        outputs.LINKED_TITLES,
        linking.link_titles(titles, read_crosswalk(out.spark, crosswalk_path)),
    )


def _store_people(records: DataFrame, out: Outputs) -> DataFrame:
    names = deduplicate_and_quarantine(records, out.path(outputs.QUARANTINED_NAMES))
    return out.store(outputs.LOADED_PEOPLE, linking.select_core_people_columns(names))


def _store_titles(records: DataFrame, out: Outputs) -> DataFrame:
    titles = deduplicate_and_quarantine(records, out.path(outputs.QUARANTINED_TITLES))
    return out.store(outputs.LOADED_TITLES, linking.cast_titles(titles))
