"""Route the credits in incoming person edits to category partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditroll.incremental.edits import is_delete
from creditroll.jobs.outputs import Outputs
from creditroll.plans.credits import listings, mentions, route_credits
from creditroll.streaming.feeds import (
    CATCH_UP,
    StreamOptions,
    for_each_materialized_batch,
    start,
)
from creditroll.streaming.sinks import append_batch, read_batches

TABLE = "routed_credits"
_COLUMNS = ("change_id", "tconst", "category", "nconst", "changed_at", "iYear")


def start_routing(
    name_edits: DataFrame,
    typed_titles: DataFrame,
    out: Outputs,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Append one row per edit, known title in its list and title category. Edits are deduplicated by ``change_id``."""
    name_upserts = name_edits.filter(~is_delete()).select(
        "change_id", "changed_at", "nconst", "knownForTitles"
    )

    def route_batch(edits: DataFrame, batch_id: int) -> None:
        referenced_ids = out.store(
            f"_staging/{TABLE}_titles", mentions(edits).select("tconst").distinct()
        )
        titles = typed_titles.join(referenced_ids, "tconst", "left_semi")
        routed = route_credits(listings(edits, titles, "change_id", "changed_at"))
        append_batch(routed.select(*_COLUMNS), out.path(TABLE), batch_id, ["category"])

    return start(
        for_each_materialized_batch(
            name_upserts.dropDuplicates(["change_id"]), out, TABLE, route_batch
        ),
        out,
        TABLE,
        options,
    )


def read_routed(out: Outputs) -> DataFrame:
    """Read all credits routed so far."""
    schema_ddl = "change_id long, tconst string, nconst string, changed_at timestamp, iYear int, category string"
    return read_batches(out, TABLE, schema_ddl).select(*_COLUMNS)
