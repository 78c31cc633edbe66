"""Test incremental merges with synthetic late, duplicate and out-of-order edits."""

import pytest
from pyspark.sql.functions import col, lit

from creditroll import schemas
from creditroll.functions.categories import MOVIES
from creditroll.incremental import credits, edits, history, queries
from creditroll.incremental.catalog import IncrementalCatalog
from creditroll.jobs.ingest import store_category_credits
from creditroll.jobs.outputs import Outputs
from creditroll.jobs.publish import publish_reports
from creditroll.plans.credits import build_distinct_credits
from creditroll.plans.linking import cast_titles
from creditroll.plans.professions import explode_professions
from creditroll.plans.profiles import build_profiles
from creditroll.sources import files
from creditroll.sources.upserts import UpsertTable
from tests.catalogs import delete, timestamp_at_hour, person, title, upsert
from tests.helpers import read_csv_rows, list_data_files, rows, run_sql

PEOPLE = [person("nm1"), person("nm2"), person("nm3"), person("nm4")]
FIRST_BATCH = [
    upsert(1, 5, person("nm1", "writer")),
    delete(2, 5, person("nm2")),
    delete(3, 1, person("nm3")),
]
SECOND_BATCH = [
    upsert(4, 2, person("nm1", "late")),
    upsert(5, 2, person("nm2", "late")),
    upsert(6, 2, person("nm3", "tied")),
    upsert(7, 2, person("nm3", None)),
    delete(8, 2, person("nm5")),
    upsert(9, 2, person("nm6", "new")),
]


@pytest.mark.parametrize(
    "batches",
    [(FIRST_BATCH, SECOND_BATCH), (SECOND_BATCH, FIRST_BATCH)],
    ids=["in order", "reversed"],
)
def test_merge_keeps_latest_edit_and_is_idempotent(spark, tmp_path, batches):
    table = UpsertTable(spark, str(tmp_path), ["nconst"])
    edits.init_table(table, spark.createDataFrame(PEOPLE, schemas.NAMES))
    for batch in batches:
        edits.merge_edits(table, spark.createDataFrame(batch * 2, schemas.NAME_CHANGES))
    assert edits.merge_edits(
        table, spark.createDataFrame(batches[0], schemas.NAME_CHANGES)
    ).isEmpty()
    assert rows(
        edits.read_active_records(table).select(
            "nconst", "primaryProfession", "change_id"
        )
    ) == rows(
        [
            ("nm1", "writer", 1),
            ("nm3", None, 7),
            ("nm4", "actor", None),
            ("nm6", "new", 9),
        ]
    )


def test_interrupted_upsert_can_be_retried(spark, messy_dir, tmp_path, monkeypatch):
    write_marker = files.write_marker

    def fail_on_second_batch(session, path):
        if path.endswith("batch/00000002"):
            raise InterruptedError
        write_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_marker", fail_on_second_batch)
        queries.titles_upsert(spark, messy_dir, str(tmp_path))
    _, expected = run_sql(queries.titles_upsert, messy_dir)
    assert rows(queries.titles_upsert(spark, messy_dir, str(tmp_path))) == rows(
        expected
    )


def test_credits_refresh_matches_full_rebuild_and_is_idempotent(spark, messy, tmp_path):
    people = edits.apply_edits(messy.names, messy.name_changes, "nconst")
    titles = edits.apply_edits(messy.titles, messy.title_changes, "tconst")
    expected = rows(build_distinct_credits(people, cast_titles(titles)))

    changes = queries.credits_refresh(spark, messy.folder, str(tmp_path))
    table = UpsertTable(spark, f"{tmp_path}/current_credits", credits.CREDIT_KEY)
    assert rows(credits.read_active_credits(table)) == expected
    table.upsert(changes)
    assert rows(credits.read_active_credits(table)) == expected
    assert queries.credits_refresh(spark, messy.folder, str(tmp_path)).isEmpty()


def test_category_reload_can_empty_partition_without_modifying_others(
    spark, small, tmp_path
):
    titles = cast_titles(small.titles)
    table_dir = tmp_path / "titles"
    store_category_credits(small.names, titles, Outputs(spark, str(tmp_path)))
    other_partition_files = list_data_files(table_dir) - list_data_files(
        table_dir / "category=Movies"
    )

    credits.reload_category(
        str(table_dir), MOVIES, small.names, titles.filter(col("iType") != "movie")
    )
    assert (
        list_data_files(table_dir) - list_data_files(table_dir / "category=Movies")
        == other_partition_files
    )
    counts = dict(
        spark.read.parquet(str(table_dir)).groupBy("category").count().collect()
    )
    assert counts == {"TV": 3, "Shorts": 1, "VideoGames": 1, "Videos": 1, "isAdult": 1}


def test_field_history_supports_point_in_time_queries(spark):
    changes = spark.createDataFrame(
        [*FIRST_BATCH, *SECOND_BATCH, upsert(10, 3, person("nm4"))],
        schemas.NAME_CHANGES,
    )
    people = spark.createDataFrame(PEOPLE, schemas.NAMES)
    history_df = history.field_history(people, changes, "nconst", "primaryProfession")

    def get_professions_as_of(hour):
        return dict(
            history.as_of(history_df, lit(timestamp_at_hour(hour)))
            .select("nconst", "primaryProfession")
            .collect()
        )

    assert get_professions_as_of(1) == {"nm1": "actor", "nm2": "actor", "nm4": "actor"}
    assert get_professions_as_of(2) == {
        "nm1": "late",
        "nm2": "late",
        "nm3": None,
        "nm4": "actor",
        "nm6": "new",
    }
    assert get_professions_as_of(5) == {
        "nm1": "writer",
        "nm3": None,
        "nm4": "actor",
        "nm6": "new",
    }
    assert history_df.filter("nconst = 'nm4'").collect() == [
        ("nm4", 1, "actor", None, None)
    ]


def test_incremental_reports_catch_up_after_interruption_and_match_full_rebuild(
    spark, messy, tmp_path, monkeypatch
):
    incremental_catalog = IncrementalCatalog(
        Outputs(spark, str(tmp_path)), messy.people_crosswalk
    )
    write_marker = files.write_marker
    change_logs = (messy.name_changes, messy.title_changes)
    before_cutoff = col("received_at") < lit(timestamp_at_hour(50))

    def fail_on_credits_commit(session, path):
        if path.endswith("credits/_commits/batch/00000001"):
            raise InterruptedError
        write_marker(session, path)

    incremental_catalog.start(messy.names, messy.titles)
    incremental_catalog.publish()
    initial_report = read_csv_rows(tmp_path / "profession_report.csv")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_marker", fail_on_credits_commit)
        incremental_catalog.catch_up(
            *[log.filter(before_cutoff) for log in change_logs], batches=1
        )
    assert read_csv_rows(tmp_path / "profession_report.csv") == initial_report

    incremental_catalog.catch_up(*change_logs, batches=1)
    people = edits.apply_edits(messy.names, messy.name_changes, "nconst")
    titles = cast_titles(edits.apply_edits(messy.titles, messy.title_changes, "tconst"))
    rebuilt_outputs = Outputs(spark, f"{tmp_path}/rebuilt")
    rebuilt_outputs.store("professions", explode_professions(people))
    rebuilt_outputs.store(
        "profiles",
        build_profiles(build_distinct_credits(people, titles), messy.people_crosswalk),
    )
    publish_reports(spark, rebuilt_outputs.folder)
    for report in ("profession_report.csv", "decade_report.csv"):
        assert (
            read_csv_rows(tmp_path / report)
            == read_csv_rows(tmp_path / "rebuilt" / report)
            != initial_report
        )

    incremental_catalog.apply(*change_logs)
    assert spark.read.parquet(f"{tmp_path}/profiles/batch-00000003").isEmpty()


def test_batch_updates_only_affected_profiles(spark, small, tmp_path):
    incremental_catalog = IncrementalCatalog(
        Outputs(spark, str(tmp_path)), small.people_crosswalk
    )
    incremental_catalog.start(small.names, small.titles)
    incremental_catalog.apply(
        spark.createDataFrame([delete(1, 1, person("nm3"))], schemas.NAME_CHANGES),
        spark.createDataFrame(
            [upsert(1, 1, title("tt2", year="1950"))], schemas.TITLE_CHANGES
        ),
    )
    updated_df = spark.read.parquet(f"{tmp_path}/profiles/batch-00000001").select(
        "nconst", "minReleaseYear"
    )
    assert rows(updated_df) == rows([("nm1", 1950), ("nm3", None), ("nm5", 1950)])
