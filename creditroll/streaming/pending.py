"""Match credits for titles missing from the catalog to title edits that are close in event time.

A stream-stream outer join requires a watermark, which would drop late edits and delay unmatched credits. Instead,
both sides are persisted on arrival, partitioned by event-time period. Each batch joins its rows to the other
side's rows in the same and adjacent periods, regardless of their age, and reads no other partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from creditroll.functions.lists import valid_tokens
from creditroll.functions.times import elapsed, period_number
from creditroll.incremental.edits import is_delete
from creditroll.jobs.outputs import Outputs
from creditroll.operators.joins import skew_aware_join, filter_by_batch_keys
from creditroll.operators.reshape import union_by_name, union_with_source_label
from creditroll.sources import files
from creditroll.streaming.feeds import (
    CATCH_UP,
    StreamOptions,
    for_each_materialized_batch,
    start,
)
from creditroll.streaming.sinks import append_batch, read_batches

REFERENCES_TABLE = "unknown_title_sightings"
MATCHES_TABLE = "pending_credit_matches"
_REFERENCE_SCHEMA = "feed string, change_id long, changed_at timestamp, tconst string, nconst string, titleType string, period long"


def start_matching(
    name_edits: DataFrame,
    title_edits: DataFrame,
    titles: DataFrame,
    out: Outputs,
    tolerance: timedelta = timedelta(hours=24),
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Persist both feeds' references to ids missing from ``titles``, and the matches at most ``tolerance`` apart."""
    edits = union_with_source_label(
        "feed", names=name_edits, titles=title_edits
    ).filter(~is_delete())
    edits = edits.select(
        "feed",
        "change_id",
        "changed_at",
        "nconst",
        "knownForTitles",
        "tconst",
        "titleType",
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        references = out.store(
            f"_staging/{REFERENCES_TABLE}",
            _extract_title_references(batch_df, tolerance),
        )
        unknown_references = skew_aware_join(
            references,
            filter_by_batch_keys(titles, references, "tconst"),
            "tconst",
            "left_anti",
        )
        append_batch(
            unknown_references.hint("rebalance", "period"),
            out.path(REFERENCES_TABLE),
            batch_id,
            ["period"],
        )
        candidates = read_nearby(out, references)
        credits, title_upserts = (
            candidates.filter(col("feed") == feed) for feed in ("names", "titles")
        )
        is_current_batch = col("batch") == batch_id
        is_earlier_batch = col("batch") < batch_id
        matches = [
            _join_within_interval(
                credits.filter(is_current_batch),
                title_upserts.filter(is_current_batch | is_earlier_batch),
                tolerance,
            ),
            _join_within_interval(
                credits.filter(is_earlier_batch),
                title_upserts.filter(is_current_batch),
                tolerance,
            ),
        ]
        append_batch(union_by_name(matches), out.path(MATCHES_TABLE), batch_id)

    writer = for_each_materialized_batch(
        edits.dropDuplicates(["feed", "change_id"]), out, MATCHES_TABLE, match_batch
    )
    return start(writer, out, MATCHES_TABLE, options)


def read_pending(out: Outputs) -> DataFrame:
    """Read each pending credit with all title edits matched so far, or with nulls if it is unmatched."""
    credits = read_batches(out, REFERENCES_TABLE, _REFERENCE_SCHEMA).filter(
        col("feed") == "names"
    )
    credits = credits.select(
        col("change_id").alias("name_change_id"), "tconst", "nconst"
    )
    matches = read_batches(
        out,
        MATCHES_TABLE,
        "name_change_id long, tconst string, title_change_id long, iType string",
    )
    joined = credits.join(matches, ["name_change_id", "tconst"], "left")
    return joined.select(
        "name_change_id", "tconst", "title_change_id", "nconst", "iType"
    )


def read_nearby(out: Outputs, sightings: DataFrame) -> DataFrame:
    """Read the stored title references for the periods in ``sightings`` and the adjacent periods.

    Only the distinct period numbers are collected to the driver.
    """
    periods = {
        row.period + offset
        for row in sightings.select("period").distinct().collect()
        for offset in (-1, 0, 1)
    }
    partition_paths = [
        f"{out.path(REFERENCES_TABLE)}/period={period}" for period in sorted(periods)
    ]
    reader = out.spark.read.schema(f"{_REFERENCE_SCHEMA}, batch long").option(
        "basePath", out.path(REFERENCES_TABLE)
    )
    return reader.parquet(
        *[path for path in partition_paths if files.exists(out.spark, path)]
    )


def _extract_title_references(edits: DataFrame, period_length: timedelta) -> DataFrame:
    title_ids = when(col("feed") == "names", valid_tokens("knownForTitles")).otherwise(
        array("tconst")
    )
    edits_with_period = edits.withColumn(
        "period", period_number("changed_at", period_length)
    )
    return edits_with_period.withColumn("tconst", explode(title_ids)).drop(
        "knownForTitles"
    )


def _join_within_interval(
    credits: DataFrame, title_edits: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join credits to edits of the same title made at most ``tolerance`` apart.

    Including the period in the join key avoids pairing every edit of a hot title with all of its credits.
    """
    period = col("period")
    credit_events = credits.select(
        col("change_id").alias("name_change_id"),
        "tconst",
        col("changed_at").alias("listed_at"),
        period,
    )
    title_events = title_edits.select(
        col("change_id").alias("title_change_id"),
        "tconst",
        col("titleType").alias("iType"),
        "changed_at",
        explode(sequence(period - 1, period + 1)).alias("period"),
    )
    matches = skew_aware_join(credit_events, title_events, ["tconst", "period"]).filter(
        F.abs(elapsed("listed_at", "changed_at")) <= tolerance
    )
    return matches.select("name_change_id", "tconst", "title_change_id", "iType")
