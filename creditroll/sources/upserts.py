"""A merge-on-read Parquet table that supports batch upserts without a full rewrite."""

import math
from collections.abc import Callable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from creditroll.operators.ranking import latest_per_key
from creditroll.operators.reshape import union_by_name
from creditroll.sources import files
from creditroll.sources.parquet import read_table, store

_SNAPSHOT, _BATCH = "snapshot", "batch"


class UpsertTable:
    """A single-writer table stored as a snapshot plus versioned batches. Reads return the latest row per key.

    An upsert writes only its own batch. Every ``compact_after`` batches are compacted into a new snapshot to keep
    reads fast. A directory is visible only once its marker exists in ``_commits``, and is immutable after that:
    interrupted writes are invisible, and rewriting a committed version is a no-op. Rows are stored sorted by
    ``order``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 16,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._compact_after = compact_after
        self._order = order
        self._schema: StructType | None = None

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0."""
        base_version, batch_versions = self._parts(None)
        return base_version + len(batch_versions)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist."""
        self.replace(df, 0)

    def replace(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as a full snapshot at ``version``."""
        self._commit(_SNAPSHOT, version, df)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df`` by key at ``version``, which defaults to the next version.

        Keys must be unique and non-null. Returns the batch as stored.
        """
        next_version = self.version + 1
        version = next_version if version is None else version
        if version > next_version:
            raise ValueError(
                f"Version {version} would leave a gap in {self.folder}, whose next is {next_version}."
            )
        self._commit(_BATCH, version, df)
        if len(self._parts(version)[1]) >= self._compact_after:
            self.replace(self.read(version), version)
        return self._read(_BATCH, version)

    def read(
        self,
        version: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Batches are deduplicated; the snapshot is only filtered.

        ``key_filter`` must depend only on the keys. It is applied first, so excluded rows are never shuffled.
        """
        base_version, batch_versions = self._parts(version)
        apply_filter = key_filter or (lambda df: df)
        snapshot = apply_filter(self._read(_SNAPSHOT, base_version))
        if not batch_versions:
            return snapshot
        batches = apply_filter(
            union_by_name(
                self._read(_BATCH, v).withColumn("_version", lit(v))
                for v in batch_versions
            )
        )
        # Ids with long common prefixes sort slowly, so use their hash as the leading key.
        keys = ["_digest", *self.keys]
        hash_col = {"_digest": F.hash(*self.keys)}
        unchanged_df = snapshot.withColumns(hash_col).join(
            batches.withColumns(hash_col), keys, "left_anti"
        )
        latest_df = latest_per_key(batches.withColumns(hash_col), keys, ["_version"])
        return union_by_name([unchanged_df, latest_df]).select(*snapshot.columns)

    def read_with_replaced(self, version: int) -> DataFrame:
        """Like ``read``, but a plain scan without deduplication, so superseded rows may be included."""
        base_version, batch_versions = self._parts(version)
        return union_by_name(
            [
                self._read(_SNAPSHOT, base_version),
                *[self._read(_BATCH, v) for v in batch_versions],
            ]
        )

    def obsolete_paths(self) -> list[str]:
        """Return paths not needed by version 0 or the last two versions, in deletion order for a retention job."""
        base_version, _ = self._parts(max(self.version - 1, 0))
        obsolete = [
            (_SNAPSHOT, v) for v in self._versions(_SNAPSHOT) if 0 < v < base_version
        ]
        obsolete += [(_BATCH, v) for v in self._versions(_BATCH) if v <= base_version]
        return [
            path
            for commit in obsolete
            for path in (self._marker(*commit), self._path(*commit))
        ]

    def _parts(self, version: int | None) -> tuple[int, list[int]]:
        """Return the base snapshot version and subsequent batch versions for ``version`` (default: latest)."""
        max_version = math.inf if version is None else version
        base_version = max(v for v in self._versions(_SNAPSHOT) if v <= max_version)
        committed = takewhile(
            lambda v: v <= max_version
            and files.exists(self.spark, self._marker(_BATCH, v)),
            count(base_version + 1),
        )
        batch_versions = list(committed)
        if version not in (None, base_version + len(batch_versions)):
            raise LookupError(f"{self.folder} has no version {version}.")
        return base_version, batch_versions

    def _versions(self, kind: str) -> list[int]:
        return [
            int(name)
            for name in files.list_child_names(
                self.spark, f"{self.folder}/_commits/{kind}"
            )
        ]

    def _commit(self, kind: str, version: int, df: DataFrame) -> None:
        if not files.exists(self.spark, self._marker(kind, version)):
            output_df = df.sort(*self._order) if self._order else df
            self._schema = store(output_df, self._path(kind, version)).schema
            files.write_marker(self.spark, self._marker(kind, version))

    def _read(self, kind: str, version: int) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(self._path(kind, version)).schema
        return read_table(self.spark, self._path(kind, version), self._schema)

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}-{version:08d}"

    def _marker(self, kind: str, version: int) -> str:
        return f"{self.folder}/_commits/{kind}/{version:08d}"
