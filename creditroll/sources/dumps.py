"""Readers that load the gzipped TSV dumps as string columns.

Quotes and backslashes are treated as literals. Fields are trimmed; empty, ``NA`` and missing fields become
null and extra fields are ignored. The ``\\N`` marker is preserved because reports distinguish it from null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    btrim,
    col,
    concat_ws,
    element_at,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from creditroll.schemas import NULL_TEXT
from creditroll.sources.files import file_stream_options
from creditroll.sources.workspace import materialize

HEADER_LINE = 1

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "quote": "",
    "header": True,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}


def clean_field(field: Column | str) -> Column:
    """Trim spaces from a raw field, returning null if the result is empty or ``NA``."""
    trimmed = trim(field)
    return when(~trimmed.isin("", NULL_TEXT), trimmed)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def read_dump(
    spark: SparkSession, path: str, schema: StructType, by_header: bool = False
) -> DataFrame:
    """Read a dump file or directory, skipping headers and blank lines.

    Columns are matched to the schema by position. With ``by_header`` they are resolved by name from each file's
    header, which costs an extra pass and fails fast if a column is missing. Gzip is not splittable, so
    each file is read by one task.
    """
    reader = spark.read.options(**_TSV_OPTIONS)
    if not by_header:
        return _clean_records(reader.csv(path, schema))
    header_positions, num_fields = _read_header_positions(spark, path, schema.names)
    raw_df = reader.csv(
        path, ", ".join(f"field{index} string" for index in range(num_fields))
    )
    lines = raw_df.select("_metadata.file_path", array(*raw_df.columns).alias("fields"))
    named_cols = [element_at("fields", col(name)).alias(name) for name in schema.names]
    return _clean_records(
        lines.join(header_positions, "file_path", "left").select(*named_cols)
    )


def read_dump_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream dump files as they arrive in a directory, with the same cleaning as ``read_dump``."""
    return _clean_records(
        spark.readStream.options(
            **_TSV_OPTIONS, **file_stream_options(files_per_batch)
        ).csv(folder, schema)
    )


def parse_dump_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a dump archived as a table of numbered lines, with the same cleaning as ``read_dump``."""
    split_df = lines.filter(col("line_no") != HEADER_LINE).select(
        split("line_text", "\t").alias("fields")
    )
    return _clean_records(
        split_df.select(
            *[
                get("fields", index).alias(name)
                for index, name in enumerate(schema.names)
            ]
        )
    )


def _read_header_positions(
    spark: SparkSession, path: str, columns: list[str]
) -> tuple[DataFrame, int]:
    """Return each column's 1-based header position per ``file_path``, and the maximum position across files."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    # Keep the text of candidate header lines only, to minimize the shuffle.
    numbered_lines = lines.filter(~is_blank("value")).select(
        "_metadata.file_path",
        when(col("value").contains(columns[0]), col("value"))
        .otherwise("")
        .alias("line"),
        monotonically_increasing_id().alias("number"),
    )
    first_occurrences = numbered_lines.groupBy("file_path", "line").agg(
        F.min("number").alias("number")
    )
    header = transform(
        split(min_by("line", "number"), "\t"), lambda name: btrim(name, lit(" \ufeff"))
    )
    position_cols = [
        array_position("header", name).cast("int").alias(name) for name in columns
    ]
    headers = first_occurrences.groupBy("file_path").agg(header.alias("header"))
    header_positions = materialize(
        headers.select("file_path", *position_cols), "layouts"
    )

    missing_checks = [F.min(when(col(name) == 0, col("file_path"))) for name in columns]
    max_position, *invalid_paths = header_positions.agg(
        F.max(array_max(array(*columns))), *missing_checks
    ).first()
    for name, file_path in zip(columns, invalid_paths):
        if file_path:
            raise ValueError(f"The header of {file_path} lacks the column {name}.")
    return header_positions, max_position or 1


def _clean_records(df: DataFrame) -> DataFrame:
    non_blank_df = df.filter(~is_blank(concat_ws("", *df.columns)))
    return non_blank_df.select(*[clean_field(name).alias(name) for name in df.columns])
