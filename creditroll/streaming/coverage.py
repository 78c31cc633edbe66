"""Incrementally maintain link coverage per profession as people are inserted, updated and deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from creditroll.functions.aggregates import count_distinct_if
from creditroll.functions.numbers import percent
from creditroll.incremental.edits import (
    EDIT_COLUMNS,
    is_delete,
    read_active_records,
    merge_edits,
    init_table,
)
from creditroll.jobs.outputs import Outputs
from creditroll.operators.reshape import union_by_name
from creditroll.plans.linking import get_linked_ids, mark_present
from creditroll.plans.professions import explode_professions
from creditroll.schemas import PROFESSION
from creditroll.session import run_concurrently
from creditroll.sources.buckets import BUCKET_COLUMN, build_bucket_filter, with_bucket
from creditroll.streaming.feeds import (
    CATCH_UP,
    StreamOptions,
    for_each_materialized_batch,
    start,
)

TABLE = "live_coverage"
_PEOPLE_TABLE = "live_coverage_people"
_LINKS_TABLE = "live_coverage_links"
_PERSON_KEY = ["nconst", BUCKET_COLUMN]


def start_coverage(
    name_edits: DataFrame,
    names: DataFrame,
    crosswalk: DataFrame,
    out: Outputs,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Compute the initial counts from ``names``, then apply deltas for each batch of edits.

    Each applied edit retracts the person's old record and adds the new one, so unchanged people are not recounted.
    People and linked ids are bucketed, and a batch reads only the affected buckets. The crosswalk is read
    once; use a new output folder when it is replaced.
    """
    people, links = (
        out.upsert_table(name, _PERSON_KEY, order=[BUCKET_COLUMN])
        for name in (_PEOPLE_TABLE, _LINKS_TABLE)
    )
    coverage = out.upsert_table(TABLE, [PROFESSION])
    linked_ids = get_linked_ids(crosswalk, "nconst")
    run_concurrently(
        out.spark,
        lambda: init_table(
            people, with_bucket(names.select("nconst", "primaryProfession"), "nconst")
        ),
        lambda: links.create(with_bucket(linked_ids, "nconst")),
        lambda: coverage.create(
            _sum_coverage_counts(
                _signed_counts(names.withColumn("sign", lit(1)), linked_ids)
            )
        ),
    )

    def update_coverage(edits: DataFrame, batch_id: int) -> None:
        old_version = batch_id
        new_version = batch_id + 1
        bucket_filter = build_bucket_filter(edits)
        applied_edits = merge_edits(people, edits, new_version, bucket_filter)
        old_records = (
            read_active_records(people, old_version)
            .filter(bucket_filter)
            .join(applied_edits, "nconst", "left_semi")
        )
        deltas = [
            old_records.withColumn("sign", lit(-1)),
            applied_edits.filter(~is_delete()).withColumn("sign", lit(1)),
        ]
        affected_links = (
            links.read()
            .filter(bucket_filter)
            .join(applied_edits, "nconst", "left_semi")
            .drop(BUCKET_COLUMN)
        )
        coverage.replace(
            _sum_coverage_counts(
                union_by_name(
                    [
                        coverage.read(old_version),
                        _signed_counts(union_by_name(deltas), affected_links),
                    ]
                )
            ),
            new_version,
        )

    edits = with_bucket(
        name_edits.select("nconst", "primaryProfession", *EDIT_COLUMNS), "nconst"
    )
    return start(
        for_each_materialized_batch(edits, out, TABLE, update_coverage),
        out,
        TABLE,
        options,
    )


def read_coverage(out: Outputs) -> DataFrame:
    """Read the token count ``n``, linked person count ``nQID`` and linked percentage of each profession in use."""
    return out.upsert_table(TABLE, [PROFESSION]).read()


def _signed_counts(people: DataFrame, linked_ids: DataFrame) -> DataFrame:
    tokens = explode_professions(
        mark_present(people, linked_ids, "linked"), "linked", "sign"
    )
    return tokens.groupBy(PROFESSION, "sign").agg(
        (count("*") * col("sign")).alias("n"),
        (count_distinct_if(col("linked"), col("nconst")) * col("sign")).alias("nQID"),
    )


def _sum_coverage_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(PROFESSION).agg(
        F.sum("n").alias("n"), F.sum("nQID").alias("nQID")
    )
    return totals.filter(col("n") > 0).withColumn(
        "linked_percent", percent("nQID", "n")
    )
