"""A job's output directory and the names of its tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditroll.sources import parquet
from creditroll.sources.upserts import UpsertTable
from creditroll.sources.workspace import create_temporary_folder

LOADED_PEOPLE = "loaded_people"
LOADED_TITLES = "loaded_titles"
LINKED_PEOPLE = "linked_people"
LINKED_TITLES = "linked_titles"
QUARANTINED_NAMES = "quarantine/names"
QUARANTINED_TITLES = "quarantine/titles"
PROFESSIONS = "professions"
PROFESSION_COUNT = "profession_count"
UNKNOWN_PROFESSION = "unknown_profession"
UNKNOWN_FOR = "unknown_for"
CREDITS = "credits"
CATEGORY_CREDITS = "titles"
CATEGORY_PEOPLE = "people"
PROFILES = "profiles"
PROFESSION_REPORT = "profession_report"
DECADE_REPORT = "decade_report"
FEED_REPORT = "feed_report"


@dataclass(frozen=True)
class Outputs:
    """Named tables under one output directory. Each job overwrites only its own tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Outputs":
        """Return the outputs in ``folder``, or in a new shared directory that lasts until the application ends."""
        return cls(spark, folder or create_temporary_folder(spark, "outputs"))

    def within(self, name: str) -> "Outputs":
        """Return outputs scoped to a subdirectory, to avoid overwriting another job's tables of the same name."""
        return Outputs(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name}"

    def csv_path(self, name: str) -> str:
        """Return the path of a table's published CSV."""
        return self.path(f"{name}.csv")

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the stored data."""
        return parquet.store(df, self.path(name), partition_by)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Recursively read a table's files with the given schema."""
        return parquet.read_recursive(self.spark, self.path(name), schema)

    def upsert_table(
        self, name: str, keys: Sequence[str], order: Sequence[str] = ()
    ) -> UpsertTable:
        """Return a table that is updated by batch upserts rather than overwritten."""
        return UpsertTable(self.spark, self.path(name), keys, order=order)
