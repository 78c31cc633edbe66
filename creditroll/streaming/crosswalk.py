"""Incrementally maintain the one-row-per-id crosswalk from a stream of id pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, isnotnull, size
from pyspark.sql.streaming import StreamingQuery

from creditroll.functions.aggregates import concat_distinct
from creditroll.jobs.outputs import Outputs
from creditroll.streaming.feeds import CATCH_UP, StreamOptions
from creditroll.streaming.sinks import start_upserts

TABLE = "collapsed_crosswalk"
_KEY = ["imdb"]


def start_collapse(
    pairs: DataFrame, out: Outputs, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Upsert the ids in each batch. The state per id is its set of external ids, so duplicates have no effect."""
    collapsed = (
        pairs.filter(isnotnull("imdb"))
        .groupBy(*_KEY)
        .agg(
            concat_distinct("QID").alias("QID"),
            size(collect_set("QID")).cast("long").alias("qids"),
        )
    )
    return start_upserts(collapsed, out, TABLE, _KEY, options)


def read_collapsed(out: Outputs) -> DataFrame:
    """Read each id processed so far, with its concatenated external ids and their count."""
    return out.upsert_table(TABLE, _KEY).read()
