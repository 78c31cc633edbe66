"""Corpus table access and the document conventions shared by all operators.

Operators select only the columns they need, so extra input columns never collide with internal ones. Null text is
treated as empty. IDs may be null or duplicated, so results are joined back to rows on the ID and a hash of the text.
"""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from creditroll.operators.sizes import estimate_input_bytes

BROADCAST_SETTING = "spark.creditroll.corpus.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class Corpus:
    """Lazy access to the tables in ``folder``, each a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """One row per document: ``doc_id, text, lang`` and any extra columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id, quality, toxic``, where 1 is the positive class."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from the training data: ``item_id, text``."""
        return self._read("benchmark")

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def row_key() -> Column:
    """Build a join key from the document ID and text hash. Using a struct lets rows with a null ID match."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("row_key")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number strictly between 0 and 1 that is stable across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a file-backed DataFrame if its files fit the size limit. Otherwise the join shuffles both sides."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(df) if estimate_input_bytes(df) <= max_bytes else df


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``, as local mode requires.

    Remote executors need the package installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*paths, str(Path(__file__).resolve().parents[2])])
    )
