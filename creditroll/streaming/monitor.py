"""Daily monitoring metrics for the name and title edit feeds, by event date."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from creditroll.functions.times import elapsed, utc_date
from creditroll.incremental.edits import is_delete
from creditroll.jobs.outputs import Outputs
from creditroll.operators.reshape import union_by_name, union_with_source_label
from creditroll.streaming.feeds import CATCH_UP, StreamOptions
from creditroll.streaming.sinks import start_upserts

TABLE = "daily_changes"
_KEY = ["feed", "change_day"]
_NUM_SALTS = 256


def start_monitor(
    name_edits: DataFrame,
    title_edits: DataFrame,
    out: Outputs,
    late_after: timedelta = timedelta(hours=24),
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Count edits, deletes, distinct records and late arrivals per feed and UTC day.

    Late edits update the counts for their event date. Streaming does not support distinct counts, and a set per
    day would grow without bound. Instead, record ids are deduplicated into one extra row per record and day, so
    a day's aggregation state is four counters.
    """

    def to_events(edits: DataFrame, key: str) -> DataFrame:
        return edits.select(
            utc_date("changed_at").alias("change_day"),
            "change_id",
            col(key).alias("record"),
            is_delete().alias("is_delete"),
            (elapsed("changed_at", "received_at") > late_after).alias("is_late"),
        )

    events = union_with_source_label(
        "feed",
        names=to_events(name_edits, "nconst"),
        titles=to_events(title_edits, "tconst"),
    )
    # Streaming deduplication has no map-side combine, so deduplicate on salted keys first to reduce hot-key skew.
    salted = events.select(
        *_KEY, "record", pmod(F.hash("change_id"), lit(_NUM_SALTS)).alias("salt")
    )
    events_and_records = union_by_name(
        [events.drop("record"), salted.dropDuplicates().drop("salt")]
    )
    totals = (
        events_and_records.dropDuplicates([*_KEY, "change_id", "record"])
        .groupBy(*_KEY)
        .agg(
            count("change_id").alias("edits"),
            count_if("is_delete").alias("deletes"),
            count("record").alias("records"),
            count_if("is_late").alias("late_edits"),
        )
    )
    return start_upserts(totals, out, TABLE, _KEY, options)


def read_daily_changes(out: Outputs) -> DataFrame:
    """Read the current counts per feed and day."""
    return out.upsert_table(TABLE, _KEY).read()
