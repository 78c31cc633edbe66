"""Backfill the streaming jobs from a catalog folder's logs. Each job runs until caught up and returns its table.

Tables and checkpoints are written to ``output_dir``, which defaults to a temporary shared folder. Rerunning in
the same folder resumes from the checkpoint and processes any new log data.
"""

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs.outputs import Outputs
from creditroll.plans.linking import cast_titles
from creditroll.sources.catalog import Catalog
from creditroll.streaming import coverage, crosswalk, monitor, pending, routing
from creditroll.streaming.feeds import replay


def stream_crosswalk_collapse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the one-row-per-id people crosswalk from a stream of id pairs."""
    log = Catalog(spark, data_dir).people_crosswalk
    out = Outputs.at(spark, output_dir)
    pairs = replay(log, out.path("feeds/xwalk_people"))
    crosswalk.start_collapse(pairs, out).awaitTermination()
    return crosswalk.read_collapsed(out)


def stream_credit_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the credits in incoming person edits and route them to category partitions."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir)
    routing.start_routing(
        _name_feed(catalog, out), cast_titles(catalog.titles), out
    ).awaitTermination()
    return routing.read_routed(out)


def stream_profession_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain link coverage per profession as people are inserted, updated and deleted."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir)
    coverage.start_coverage(
        _name_feed(catalog, out), catalog.names, catalog.people_crosswalk, out
    ).awaitTermination()
    return coverage.read_coverage(out)


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count edits, deletes, distinct records and late arrivals per edit feed and event date."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir)
    feeds = _name_feed(catalog, out), _title_feed(catalog, out)
    monitor.start_monitor(*feeds, out).awaitTermination()
    return monitor.read_daily_changes(out)


def stream_pending_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return credits for titles missing from the dump, with any matching title edits made within a day."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir)
    feeds = _name_feed(catalog, out), _title_feed(catalog, out)
    pending.start_matching(*feeds, catalog.titles, out).awaitTermination()
    return pending.read_pending(out)


def _name_feed(catalog: Catalog, out: Outputs) -> DataFrame:
    return replay(catalog.name_changes, out.path("feeds/name_changes"))


def _title_feed(catalog: Catalog, out: Outputs) -> DataFrame:
    return replay(catalog.title_changes, out.path("feeds/title_changes"))
