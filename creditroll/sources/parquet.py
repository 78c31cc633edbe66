"""Parquet table I/O, including readers for directories written by other tools."""

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from creditroll.sources import files

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path``, including stale partitions, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in schema column order. The explicit schema avoids inference from file footers."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_recursive(
    spark: SparkSession, root: str, schema: StructType, pattern: str = "*"
) -> DataFrame:
    """Recursively read files matching ``pattern`` under ``root`` in one scan, resolving columns by name.

    Columns missing from a file are filled with null.
    """
    return spark.read.schema(schema).parquet(
        root, recursiveFileLookup=True, pathGlobFilter=pattern
    )


def widen_schema(schema: StructType) -> StructType:
    """Widen int fields to double so that Spark can read files written with either type."""
    return StructType(
        [
            StructField(f.name, DoubleType()) if f.dataType == IntegerType() else f
            for f in schema
        ]
    )


def cast_to_schema(schema: StructType) -> list[Column]:
    """Cast widened columns back to their schema types; out-of-range values, such as infinity, become null."""
    return [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]


def read_recursive_mixed_types(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Like ``read_recursive``, for files with mixed int and double types. Adds the source directory as ``folder``."""
    return read_recursive(spark, root, widen_schema(schema)).select(
        *cast_to_schema(schema), parent_folder_name().alias("folder")
    )


def parent_folder_name() -> Column:
    """Return the parent directory name of each row's source file."""
    return _percent_decode(
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    )


def group_paths_by_label(
    spark: SparkSession, root: str, label_col: str, pattern: str
) -> dict[str, list[str]]:
    """Group matching files under ``root`` by label, and return the file and directory paths for each label.

    The label comes from a ``<label_col>=Movies`` directory if present, otherwise from the first non-partition path
    segment below the root: ``Movies.parquet``, ``Movies/data_0.parquet`` and ``day=1/Movies.parquet`` all map to
    ``Movies``. A part file with no such segment falls back to its parent directory.
    """
    root_depth = (
        urlsplit(files.to_absolute_uri(spark, root)).path.rstrip("/").count("/")
    )
    groups: dict[str, set[str]] = {}
    for uri in read_recursive(spark, root, StructType(), pattern).inputFiles():
        segments = unquote(uri).split("/")
        name, prefix_len = _resolve_file_group(
            segments, max(urlsplit(uri).path.count("/") - root_depth, 1), label_col
        )
        groups.setdefault(name, set()).add(
            _GLOB_CHARACTER.sub(r"\\\g<0>", "/".join(segments[:prefix_len]))
        )
    return {name: sorted(paths) for name, paths in sorted(groups.items())}


def read_labelled(
    spark: SparkSession, root: str, schema: StructType, label_col: str, pattern: str
) -> DataFrame:
    """Like ``read_recursive``, but prepend ``label_col`` with each row's label from ``group_paths_by_label``."""
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    groups = group_paths_by_label(spark, root, label_col, pattern) or {"": [root]}
    scans = [
        reader.parquet(*paths).select(lit(name).alias(label_col), "*")
        for name, paths in groups.items()
    ]
    return reduce(DataFrame.union, scans)


def _resolve_file_group(
    segments: list[str], relative_depth: int, label_col: str
) -> tuple[str, int]:
    """Return a file's group label and the number of segments in the path prefix exclusive to that group."""
    relative_segments = list(enumerate(segments, start=1))[-relative_depth:]
    for prefix_len, segment in relative_segments:
        if segment.startswith(f"{label_col}="):
            return unquote(segment.partition("=")[2]), prefix_len
    for prefix_len, segment in relative_segments:
        if "=" not in segment and not segment.startswith("part-"):
            return segment.removesuffix(".parquet"), prefix_len
    return segments[-2].rpartition("=")[2], len(segments)


def _percent_decode(segment: Column) -> Column:
    """Percent-decode a path segment, preserving literal plus signs."""
    return when(
        segment.contains("%"), url_decode(replace(segment, lit("+"), lit("%2B")))
    ).otherwise(segment)
