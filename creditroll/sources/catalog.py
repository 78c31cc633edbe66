"""Access to the raw tables in a catalog directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditroll import schemas
from creditroll.sources.crosswalks import find_crosswalk, read_crosswalk


@dataclass(frozen=True)
class Catalog:
    """Lazy access to the tables in ``folder``, each a file or directory named ``<table>.parquet``.

    The crosswalks may be CSV instead.
    """

    spark: SparkSession
    folder: str

    @property
    def names(self) -> DataFrame:
        """One row per person in the current dump."""
        return self._read("name_basics", schemas.NAMES)

    @property
    def titles(self) -> DataFrame:
        """One row per title in the current dump."""
        return self._read("title_basics", schemas.TITLES)

    @property
    def people_crosswalk(self) -> DataFrame:
        """Many-to-many mapping from person ids to external ids."""
        return read_crosswalk(self.spark, self.crosswalk_path("xwalk_people"))

    @property
    def title_crosswalk(self) -> DataFrame:
        """Many-to-many mapping from title ids to external ids."""
        return read_crosswalk(self.spark, self.crosswalk_path("xwalk_titles"))

    @property
    def name_dump_lines(self) -> DataFrame:
        """The archived text lines of an earlier people dump."""
        return self._read("name_dump_lines", schemas.DUMP_LINES)

    @property
    def title_dump_lines(self) -> DataFrame:
        """The archived text lines of an earlier title dump."""
        return self._read("title_dump_lines", schemas.DUMP_LINES)

    @property
    def name_changes(self) -> DataFrame:
        """Person change events since the current dump; may include duplicate and late-arriving events."""
        return self._read("name_changes", schemas.NAME_CHANGES)

    @property
    def title_changes(self) -> DataFrame:
        """Title change events since the current dump; may include duplicate and late-arriving events."""
        return self._read("title_changes", schemas.TITLE_CHANGES)

    def crosswalk_path(self, table: str) -> str:
        """Return the path of a crosswalk table."""
        return find_crosswalk(self.spark, f"{self.folder}/{table}")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
