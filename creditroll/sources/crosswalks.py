"""Readers for crosswalk exports, which map catalog ids to external ids."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.schemas import CROSSWALK, NULL_TEXT
from creditroll.sources import files

CSV_SUFFIXES = (".csv", ".csv.gz")


def find_crosswalk(spark: SparkSession, base_path: str) -> str:
    """Return the first existing path formed from ``base_path`` and a Parquet or CSV extension."""
    for suffix in (".parquet", *CSV_SUFFIXES):
        if files.exists(spark, base_path + suffix):
            return base_path + suffix
    raise FileNotFoundError(f"No Parquet or CSV crosswalk at {base_path}")


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(imdb, QID)`` pairs as CSV with a header if the path has a CSV extension, otherwise as Parquet.

    Columns are selected by name, so column order and extra columns are ignored. A missing column
    fails here instead of silently producing no matches.
    """
    if path.rstrip("/").endswith(CSV_SUFFIXES):
        df = spark.read.csv(path, header=True, escape='"', nullValue=NULL_TEXT)
    else:
        df = spark.read.parquet(path)
    return df.select(*CROSSWALK.names)
