"""Round-trip CSV I/O: UTF-8, a header row, quotes escaped by doubling and nulls written as ``NA``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from creditroll.schemas import NULL_TEXT
from creditroll.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ordered_csv(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Overwrite ``path`` with globally sorted CSV files (ascending, nulls last). Suitable for any data size."""
    _write_csv(df.orderBy(*map(asc_nulls_last, sort_cols)), path)


def write_report_csv(report: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Overwrite the single sorted CSV file in directory ``path``. Uses one task, so only for aggregated reports.

    The file is staged and then renamed into place, so an interrupted write leaves the old report readable.
    """
    spark = report.sparkSession
    target_files = _list_data_files(spark, path) or ["part-00000.csv"]
    if len(target_files) > 1:
        raise FileExistsError(f"{path} holds several files, so it is not a report.")
    with files.scratch_folder(spark, f"{path}/_new-{uuid.uuid4().hex}") as staging_dir:
        _write_csv(
            report.repartition(1).sortWithinPartitions(*map(asc_nulls_last, sort_cols)),
            staging_dir,
        )
        [staged_file] = _list_data_files(spark, staging_dir)
        files.replace_file(
            spark, f"{staging_dir}/{staged_file}", f"{path}/{target_files[0]}"
        )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by this module. Allows multiline values; fails if a header or row violates the schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
