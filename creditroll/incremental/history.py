"""Track a field's history as validity periods (SCD Type 2) for point-in-time reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from creditroll.functions.times import utc_date
from creditroll.incremental.edits import is_delete
from creditroll.operators.periods import build_validity_periods
from creditroll.operators.ranking import latest_per_key
from creditroll.operators.reshape import union_by_name
from creditroll.plans.professions import explode_valid_professions
from creditroll.schemas import PROFESSION


def field_history(
    records: DataFrame, edits: DataFrame, key: str, field: str
) -> DataFrame:
    """Return ``key, version, field, valid_from, valid_to`` for each period in which a record existed with one value.

    ``valid_from`` is null for the initial value in ``records``. ``valid_to`` is exclusive, and null for the current value.
    When a record's edits share a timestamp, only the last to arrive is used.
    """
    state = struct(field)
    edited_keys = edits.select(key).distinct()
    initial_states = records.join(edited_keys, key, "left_semi").select(
        key, state.alias("state")
    )
    edited_states = latest_per_key(edits, [key, "changed_at"], ["change_id"]).select(
        key,
        when(~is_delete(), state).alias("state"),
        col("changed_at").alias("valid_from"),
    )
    periods = build_validity_periods(
        union_by_name([initial_states, edited_states]), key
    ).select(key, "version", "state.*", "valid_from", "valid_to")
    unedited = records.join(edited_keys, key, "left_anti").select(
        key, lit(1).alias("version"), field
    )
    return union_by_name([periods, unedited])


def as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the periods valid at ``timestamp``, at most one per record."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    return history.filter(
        has_started & (isnull("valid_to") | (timestamp < col("valid_to")))
    )


def daily_headcounts(profession_history: DataFrame) -> DataFrame:
    """Return each profession's net change and headcount for every UTC day on which the headcount changed.

    Each period emits +1 on its start date and -1 on its end date. This avoids exploding periods into days
    and limits the running sum to one row per profession and day.
    """
    start_event = struct(utc_date("valid_from").alias("day"), lit(1).alias("step"))
    end_event = struct(
        utc_date("valid_to").alias("day"),
        (-isnotnull("valid_to").cast("int")).alias("step"),
    )
    deltas = explode_valid_professions(profession_history).select(
        PROFESSION, inline(array(start_event, end_event))
    )
    daily_changes = deltas.groupBy(PROFESSION, "day").agg(
        F.sum("step").alias("net_change")
    )
    # The null day holds the baseline headcount from the dump and sorts first.
    headcount = F.sum("net_change").over(Window.partitionBy(PROFESSION).orderBy("day"))
    return daily_changes.withColumn("people", headcount).filter(
        isnotnull("day") & (col("net_change") != 0)
    )
