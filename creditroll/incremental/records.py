"""Merge the edit logs into the people and titles tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from creditroll import schemas
from creditroll.incremental.edits import (
    EDIT_COLUMNS,
    batch_by_arrival_time,
    read_active_records,
    merge_edits,
)
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.reshape import union_by_name
from creditroll.plans.linking import get_external_ids, cast_titles
from creditroll.sources.upserts import UpsertTable
from creditroll.sources.workspace import materialize

NUM_BATCHES = 4


def merge_people(
    table: UpsertTable, name_changes: DataFrame, batches: int = NUM_BATCHES
) -> DataFrame:
    """Merge person edits in arrival order and return the active people with their latest ``change_id``."""
    for batch in batch_by_arrival_time(name_changes, batches):
        merge_edits(table, batch)
    return read_active_records(table).select(*schemas.NAMES.names, "change_id")


def merge_titles(
    table: UpsertTable,
    title_changes: DataFrame,
    crosswalk: DataFrame,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Cast and link raw title edits, merge them in arrival order, and return ``titles_with_status``."""
    linked_edits = skew_aware_join(
        cast_titles(title_changes, *EDIT_COLUMNS),
        get_external_ids(crosswalk, "tconst"),
        "tconst",
        "left",
    )
    for batch in batch_by_arrival_time(materialize(linked_edits, "edits"), batches):
        merge_edits(table, batch)
    return titles_with_status(table)


def titles_with_status(table: UpsertTable) -> DataFrame:
    """Return the active titles, labeled ``inserted``, ``updated`` or ``unchanged`` relative to version 0."""
    attributes = struct("iType", "iYear", "isAdult")
    titles = read_active_records(table)
    baseline = table.read(0).select("tconst", attributes.alias("original"))
    status = when(isnull("original"), "inserted").when(
        col("original") != attributes, "updated"
    )
    # Only edited titles can differ from the baseline, so exclude the rest from the join.
    edited_titles = (
        titles.filter(isnotnull("change_id"))
        .join(baseline, "tconst", "left")
        .withColumn("status", status)
    )
    labeled_titles = union_by_name(
        [titles.filter(isnull("change_id")), edited_titles]
    ).fillna({"status": "unchanged"})
    return labeled_titles.select(*schemas.LINKED_TITLES.names, "status")
