"""Test that each streaming job matches the batch result after a worst-case failure and a restart with more input."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from creditroll import schemas
from creditroll.jobs.outputs import Outputs
from creditroll.plans.linking import cast_titles
from creditroll.sources import files
from creditroll.streaming import (
    coverage,
    crosswalk,
    dump_files,
    monitor,
    pending,
    queries,
    routing,
)
from creditroll.streaming.feeds import StreamOptions, read_feed, replay
from tests.catalogs import (
    SCHEMAS,
    messy_tables,
    person,
    read_rows,
    title,
    upsert,
    write_catalog,
    write_dump,
    write_table,
)
from tests.helpers import assert_same_rows, rows, run_sql, settings


class Feeds:
    """Streaming sources that deliver a catalog's logs in two randomly ordered halves."""

    def __init__(self, catalog, folder):
        self._catalog, self._folder = catalog, folder

    def deliver(self, batch_index):
        for table in ("name_changes", "title_changes", "xwalk_people"):
            records = [
                tuple(row.values()) for row in read_rows(self._catalog.folder, table)
            ]
            random.Random(0).shuffle(records)
            write_table(
                self._folder / table / f"{batch_index}.parquet",
                SCHEMAS[table],
                records[batch_index::2],
            )

    def __getitem__(self, table):
        return read_feed(self._catalog.spark, str(self._folder / table), SCHEMAS[table])


@pytest.fixture
def out(spark, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        yield Outputs(spark, f"{tmp_path}/out")


@pytest.fixture
def feeds(messy, tmp_path):
    return Feeds(messy, tmp_path / "feeds")


def delete_first_commit(out):
    """Simulate a crash after the first batch is written but before it is committed to the checkpoint."""
    [commits_dir] = Path(out.folder).glob("_checkpoints/*/commits")
    for name in ("0", ".0.crc"):
        (commits_dir / name).unlink()


def run_with_restart(start_query, feeds, out):
    feeds.deliver(0)
    start_query().awaitTermination()
    delete_first_commit(out)
    feeds.deliver(1)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]


def test_crosswalk_collapse(messy, feeds, out):
    run_with_restart(
        lambda: crosswalk.start_collapse(feeds["xwalk_people"], out), feeds, out
    )
    assert_same_rows(
        crosswalk.read_collapsed(out),
        run_sql(queries.stream_crosswalk_collapse, messy.folder)[1],
    )


def test_credit_routing(messy, feeds, out):
    run_with_restart(
        lambda: routing.start_routing(
            feeds["name_changes"], cast_titles(messy.titles), out
        ),
        feeds,
        out,
    )
    assert_same_rows(
        routing.read_routed(out),
        run_sql(queries.stream_credit_routing, messy.folder)[1],
    )
    assert Path(out.path(routing.TABLE), "category=Movies").is_dir()


def test_daily_changes(messy, feeds, out):
    run_with_restart(
        lambda: monitor.start_monitor(
            feeds["name_changes"], feeds["title_changes"], out
        ),
        feeds,
        out,
    )
    assert_same_rows(
        monitor.read_daily_changes(out),
        run_sql(queries.stream_daily_changes, messy.folder)[1],
    )


def test_pending_credits(messy, feeds, out):
    def start_query():
        return pending.start_matching(
            feeds["name_changes"], feeds["title_changes"], messy.titles, out
        )

    run_with_restart(start_query, feeds, out)
    assert_same_rows(
        pending.read_pending(out),
        run_sql(queries.stream_pending_credits, messy.folder)[1],
    )


def test_profession_coverage_recovers_from_failure_between_table_commits(
    messy, feeds, out, monkeypatch
):
    write_marker = files.write_marker

    def start_query():
        return coverage.start_coverage(
            feeds["name_changes"], messy.names, messy.people_crosswalk, out
        )

    def fail_on_counts_commit(spark, path):
        if path.endswith(f"{coverage.TABLE}/_commits/snapshot/00000001"):
            raise InterruptedError
        write_marker(spark, path)

    feeds.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_marker", fail_on_counts_commit)
        start_query().awaitTermination()
    run_with_restart(start_query, feeds, out)
    assert_same_rows(
        coverage.read_coverage(out),
        run_sql(queries.stream_profession_coverage, messy.folder)[1],
    )


def test_dump_files_are_ingested_exactly_once_regardless_of_modification_time(
    out, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_dump(
        landing_dir / "a.tsv.gz",
        schemas.NAMES,
        [person("nm1", "actor,actor,"), person(None), ""],
    )
    dump_files.start_profession_loader(str(landing_dir), out).awaitTermination()
    delete_first_commit(out)
    write_dump(
        landing_dir / "b.tsv.gz",
        schemas.NAMES,
        [person("nm2", None), person("nm1", "\\N")],
    )
    os.utime(landing_dir / "b.tsv.gz", (86400, 86400))
    dump_files.start_profession_loader(str(landing_dir), out).awaitTermination()
    assert rows(dump_files.read_landed_professions(out)) == rows(
        [("nm1", "actor"), ("nm1", "actor"), ("nm1", ""), ("nm2", None), ("nm1", "\\N")]
    )


def test_processing_time_trigger_ingests_new_files_while_running(spark, out, tmp_path):
    feed_dir = f"{tmp_path}/pairs"

    def append_mapping(external_id):
        spark.createDataFrame([("nm1", external_id)], schemas.CROSSWALK).coalesce(
            1
        ).write.parquet(feed_dir, "append")

    append_mapping("Q2")
    query = crosswalk.start_collapse(
        read_feed(spark, feed_dir, schemas.CROSSWALK), out, StreamOptions("1 second")
    )
    try:
        query.processAllAvailable()
        append_mapping("Q1")
        query.processAllAvailable()
    finally:
        query.stop()
    assert crosswalk.read_collapsed(out).collect() == [("nm1", "Q1 || Q2", 2)]


def test_backfill_runs_in_multiple_batches_and_restores_session_config(
    spark, messy, out
):
    original_conf = spark.conf.getAll
    log_df = messy.people_crosswalk
    query = crosswalk.start_collapse(replay(log_df, out.path("feed")), out)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert len(query.recentProgress) == 3
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbGetCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_crosswalk_collapse,
        queries.stream_credit_routing,
        queries.stream_profession_coverage,
        queries.stream_daily_changes,
        queries.stream_pending_credits,
    ],
)
def test_rerun_with_new_log_records_matches_fresh_run(spark, out, tmp_path, query):
    tables = messy_tables(seed=2)
    initial_logs = {
        name: tables[name][:20]
        for name in ("name_changes", "title_changes", "xwalk_people")
    }
    if query is queries.stream_profession_coverage:
        del initial_logs["xwalk_people"]
    query(spark, write_catalog(tmp_path / "catalog", tables | initial_logs), out.folder)
    full_catalog_dir = write_catalog(tmp_path / "catalog", tables)
    assert_same_rows(
        query(spark, full_catalog_dir, out.folder), run_sql(query, full_catalog_dir)[1]
    )


def test_backfill_ingests_each_log_file_once(spark, out, tmp_path):
    for name in ("a", "a", "b"):
        if not (path := tmp_path / f"log/{name}.parquet").exists():
            write_table(path, schemas.CROSSWALK, [(name, "Q1")])
        replay(spark.read.parquet(f"{tmp_path}/log"), out.path("feed"))
    assert rows(out.read("feed", schemas.CROSSWALK)) == rows([("a", "Q1"), ("b", "Q1")])


def test_late_event_matches_and_scans_only_adjacent_date_partitions(
    spark, small, out, tmp_path, monkeypatch
):
    feeds = Feeds(small, tmp_path)
    read_nearby = pending.read_nearby
    partitions_read = []

    def read_nearby_spy(*args):
        nearby_df = read_nearby(*args)
        partitions_read.append(
            {Path(path).parents[1].name for path in nearby_df.inputFiles()}
        )
        return nearby_df

    monkeypatch.setattr(pending, "read_nearby", read_nearby_spy)
    name_changes = [
        upsert(day, 24 * day + 12, person(f"nm{day}", titles="new"))
        for day in range(12)
    ]
    write_table(tmp_path / "name_changes/0.parquet", schemas.NAME_CHANGES, name_changes)
    for batch_index, title_changes in enumerate(
        [[], [upsert(100, 24 * 2 + 13, title("new"), received=24 * 11 + 13)]]
    ):
        write_table(
            tmp_path / f"title_changes/{batch_index}.parquet",
            schemas.TITLE_CHANGES,
            title_changes,
        )
        pending.start_matching(
            feeds["name_changes"], feeds["title_changes"], small.titles, out
        ).awaitTermination()

    matched_df = (
        pending.read_pending(out).dropna().select("name_change_id", "title_change_id")
    )
    assert rows(matched_df) == rows([(2, 100), (3, 100)])
    assert list(map(len, partitions_read)) == [12, 3]
