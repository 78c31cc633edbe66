"""Validate dump files before loading, and compare two snapshots of a dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from creditroll.sources.dumps import HEADER_LINE, clean_field, is_blank


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each file's header and count its blank, short, long, missing-id and duplicate-id lines."""
    text = col("line_text")
    is_header = col("line_no") == HEADER_LINE
    is_record = ~is_header & ~is_blank(text)
    field_count = regexp_count(text, lit("\t")) + 1
    record_id = clean_field(substring_index(text, "\t", 1))

    file_stats = lines.groupBy("file_name").agg(
        bool_or(is_header & (text == "\t".join(schema.names))).alias("header_ok"),
        count_if(~is_header).alias("line_count"),
        count_if(~is_header & is_blank(text)).alias("blank_lines"),
        count_if(is_record & (field_count < len(schema))).alias("short_lines"),
        count_if(is_record & (field_count > len(schema))).alias("long_lines"),
        count_if(is_record & record_id.isNull()).alias("no_id_lines"),
    )
    # An id that occurs once belongs to one file. Subtracting the count of those ids avoids a join back to the lines.
    id_counts = (
        lines.filter(~is_header)
        .groupBy(record_id.alias("id"))
        .agg(count("*").alias("lines"), F.min("file_name").alias("file_name"))
    )
    unique_counts = (
        id_counts.filter(isnotnull("id") & (col("lines") == 1))
        .groupBy("file_name")
        .count()
    )
    id_line_count = col("line_count") - col("blank_lines") - col("no_id_lines")
    duplicate_count = id_line_count - zeroifnull("count")
    return (
        file_stats.join(unique_counts, "file_name", "left")
        .withColumn("repeated_id_lines", duplicate_count)
        .drop("count")
    )


def deduplicate_with_conflict_flag(records: DataFrame, key: str) -> DataFrame:
    """Keep one record per non-null key and flag ``conflicting`` duplicates. Each task shuffles two records per key."""
    record = struct(*[column for column in records.columns if column != key])
    keyed_records = records.filter(isnotnull(key))
    min_max = keyed_records.groupBy(key).agg(
        F.min(record).alias("low"), F.max(record).alias("high")
    )
    return min_max.select(
        key, "low.*", (col("low") != col("high")).alias("conflicting")
    )


def get_conflict_free_records(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, dropping keys that have conflicting records."""
    return (
        deduplicate_with_conflict_flag(records, key)
        .filter(~col("conflicting"))
        .drop("conflicting")
    )


def diff_snapshots(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the keys added, removed or changed between two snapshots, and the fields that changed."""
    fields = [column for column in current.columns if column != key]
    before = previous.select(key, struct(*fields).alias("before"))
    after = current.select(key, struct(*fields).alias("after"))
    field_diffs = [
        when(~col("before")[field].eqNullSafe(col("after")[field]), field)
        for field in fields
    ]
    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    changed_fields = when(status == "changed", concat_ws(",", *field_diffs))
    return (
        before.join(after, key, "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select(key, status.alias("status"), changed_fields.alias("changed_fields"))
    )
