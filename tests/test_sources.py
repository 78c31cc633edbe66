"""Test readers, writers and intermediate storage. All data is synthetic, and any malformed input is intentional."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, lit, raise_error
from pyspark.sql.types import StructType

from creditroll import schemas
from creditroll.sources import buckets, csv, dumps, files, parquet, workspace
from creditroll.sources.crosswalks import find_crosswalk, read_crosswalk
from creditroll.sources.upserts import UpsertTable
from tests.catalogs import EDGE_CASE_NAMES, write_dump, write_table
from tests.helpers import read_csv_rows, list_data_files, physical_plan, rows, settings

EDGE_CASE_LINES = {
    'nm1\t"Bo\t\\N\t\\N\tactor\ttt1': ("nm1", '"Bo', "\\N", "\\N", "actor", "tt1"),
    ' nm2 \t a  "b"\\ \t\t NA \tna\tNA,NA': (
        "nm2",
        'a  "b"\\',
        None,
        None,
        "na",
        "NA,NA",
    ),
    "#3\tshort \x0b": ("#3", "short \x0b", None, None, None, None),
    "nm4\ta\rb\tb\tc\td\te\tsurplus\t": ("nm4", "a\rb", "b", "c", "d", "e"),
    "\tno id": (None, "no id", None, None, None, None),
    " \t \t": None,
    "": None,
}


def test_dump_files_and_archived_lines_parse_to_same_records(spark, tmp_path):
    write_dump(tmp_path / "names.tsv.gz", schemas.NAMES, list(EDGE_CASE_LINES))
    archived = [
        ("names.tsv.gz", line_no, line)
        for line_no, line in enumerate(["header", *EDGE_CASE_LINES], start=1)
    ]
    expected = rows([record for record in EDGE_CASE_LINES.values() if record])
    assert rows(dumps.read_dump(spark, str(tmp_path), schemas.NAMES)) == expected
    assert (
        rows(
            dumps.parse_dump_lines(
                spark.createDataFrame(archived, schemas.DUMP_LINES), schemas.NAMES
            )
        )
        == expected
    )


def test_dump_columns_are_resolved_from_each_file_header(spark, tmp_path):
    def write_dump_file(name, columns, *lines):
        write_dump(tmp_path / name, SimpleNamespace(names=columns.split()), lines)

    write_dump_file("a.tsv.gz", "QID note imdb", "Q1\tx\tnm1", "Q2")
    write_dump_file("b.tsv.gz", "imdb QID", "nm3\tQ3\tsurplus", "QID\timdb")
    actual_df = dumps.read_dump(spark, str(tmp_path), schemas.CROSSWALK, by_header=True)
    assert rows(actual_df) == rows(
        [("nm1", "Q1"), (None, "Q2"), ("nm3", "Q3"), ("QID", "imdb")]
    )

    write_dump_file("c.tsv.gz", "id QID", "imdb\tQID")
    with pytest.raises(ValueError, match="c.tsv.gz lacks the column imdb"):
        dumps.read_dump(spark, str(tmp_path), schemas.CROSSWALK, by_header=True)


def test_csv_crosswalk_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "ids.csv").write_text('label,QID,imdb\n"Lee, Ann",Q1,nm1 \nBo,NA,nm2\n')
    crosswalk_df = read_crosswalk(spark, find_crosswalk(spark, f"{tmp_path}/ids"))
    assert rows(crosswalk_df) == rows([("nm1 ", "Q1"), ("nm2", None)])


def test_missing_crosswalk_or_column_raises(spark, tmp_path):
    write_table(tmp_path / "ids.parquet", schemas.PERSON_IDS, [("nm1", "Q1")])
    with pytest.raises(AnalysisException, match="imdb"):
        read_crosswalk(spark, f"{tmp_path}/ids.parquet")
    with pytest.raises(FileNotFoundError):
        find_crosswalk(spark, f"{tmp_path}/other")


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text() | st.text('",\\\r\n NA#﻿'), min_size=30, max_size=60)
)
@example([*EDGE_CASE_NAMES, '""', '"', '\\"', "\r", "\n", "\t", "a\0b", "x" * 100_000])
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    csv.write_ordered_csv(df, path, ["n"])
    assert rows(csv.read_csv(spark, path, df.schema)) == rows(df.replace("NA", None))


def test_csv_rows_are_sorted_within_and_across_files(spark, tmp_path):
    ids_df = spark.range(500).select(concat(lit("nm"), "id").alias("nconst"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        csv.write_ordered_csv(ids_df, str(tmp_path), ["nconst"])
    rows_per_file = read_csv_rows(tmp_path)
    assert len(rows_per_file) > 1 and all(
        lines[0] == ["nconst"] for lines in rows_per_file
    )
    assert [line[0] for lines in rows_per_file for line in lines[1:]] == sorted(
        f"nm{n}" for n in range(500)
    )


def test_nested_parquet_files_with_mixed_schemas_read_as_one_table(spark, tmp_path):
    file_specs = {
        "new/a.parquet": (
            "tconst string, iType string, iYear int, isAdult int",
            ("tt1", "movie", 1994, 0),
        ),
        "x/old 1+1%/a.parquet": (
            "isAdult double, iYear double, tconst string",
            (1.0, float("inf"), "tt2"),
        ),
        "x/y/k=v/a.parquet": (
            "tconst string, note string, iYear int",
            ("tt3", "extra", 2001),
        ),
    }
    for name, (schema_ddl, record) in file_specs.items():
        write_table(tmp_path / name, StructType.fromDDL(schema_ddl), [record])
    assert rows(
        parquet.read_recursive_mixed_types(spark, str(tmp_path), schemas.TYPED_TITLES)
    ) == rows(
        [
            ("tt1", "movie", 1994, 0, "new"),
            ("tt2", None, None, 1, "old 1+1%"),
            ("tt3", None, 2001, None, "k=v"),
        ]
    )


def test_store_removes_stale_partitions_despite_dynamic_overwrite_mode(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "category string, n int")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        parquet.store(df, str(tmp_path), ["category"])
        assert parquet.store(
            df.filter("n = 2"), str(tmp_path), ["category"]
        ).collect() == [("b", 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_rolling_table_retains_only_latest_version(spark):
    def count_versions():
        return len(
            list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/countdown-*"))
        )

    with workspace.RollingTable("countdown") as table:
        numbers_df = table.replace(spark.range(3))
        numbers_df = table.replace(numbers_df.filter("id > 0"))
        assert (numbers_df.count(), count_versions()) == (2, 1)
    assert count_versions() == 0


def test_report_is_replaced_only_after_successful_write(spark, tmp_path):
    csv.write_report_csv(spark.range(2), str(tmp_path), ["id"])
    with pytest.raises(Exception, match="stopped"):
        csv.write_report_csv(
            spark.range(2).filter(raise_error("stopped").isNull()),
            str(tmp_path),
            ["id"],
        )
    assert read_csv_rows(tmp_path) == [[["id"], ["0"], ["1"]]]
    csv.write_report_csv(spark.range(1), str(tmp_path), ["id"])
    assert csv.read_csv(spark, str(tmp_path), spark.range(1).schema).collect() == [(0,)]
    assert len(list_data_files(tmp_path)) == 1


def test_bucket_filter_is_pushed_down_to_every_file_scan(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["id", buckets.BUCKET_COLUMN],
        order=[buckets.BUCKET_COLUMN],
    )
    table.create(buckets.with_bucket(spark.range(1_000), "id"))
    table.upsert(buckets.with_bucket(spark.range(990, 1_010), "id"))
    filtered_df = table.read().filter(
        buckets.build_bucket_filter(
            buckets.with_bucket(spark.range(0, 2_000, 1_000), "id")
        )
    )
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1_000]
    plan = physical_plan(table.read().filter(buckets.build_bucket_filter(filtered_df)))
    assert plan.count("FileScan") == plan.count(f"In({buckets.BUCKET_COLUMN}") == 3


def make_key_value_df(spark, **values):
    return spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


def test_upserts_retain_all_versions_without_rewriting_initial_files(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.create(make_key_value_df(spark, a=0, b=0))
    initial_files = list_data_files(tmp_path)
    for batch in ({"a": 1, "c": 1}, {"a": 2}, {"b": 3}):
        table.upsert(make_key_value_df(spark, **batch))

    reopened = UpsertTable(spark, str(tmp_path), ["key"])
    assert dict(reopened.read().collect()) == {"a": 2, "b": 3, "c": 1}
    assert dict(reopened.read(1).collect()) == {"a": 1, "b": 0, "c": 1}
    assert initial_files <= list_data_files(tmp_path)
    assert {Path(path).parent.name for path in reopened.read().inputFiles()} == {
        "snapshot-00000002",
        "batch-00000003",
    }
    obsolete = [
        str(Path(path).relative_to(tmp_path)) for path in reopened.obsolete_paths()
    ]
    assert obsolete == [
        "_commits/batch/00000001",
        "batch-00000001",
        "_commits/batch/00000002",
        "batch-00000002",
    ]


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.create(make_key_value_df(spark, a=0))
    make_key_value_df(spark, a=-1, b=-1).write.parquet(f"{tmp_path}/batch-00000001")
    assert dict(table.read().collect()) == {"a": 0}

    table.upsert(make_key_value_df(spark, a=1), version=1)
    table.upsert(make_key_value_df(spark, a=2), version=1)
    table.create(make_key_value_df(spark, z=0))
    assert dict(table.read().collect()) == {"a": 1}


def test_upsert_table_rejects_version_gaps_and_reads_of_missing_versions(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.create(make_key_value_df(spark, a=0))
    with pytest.raises(ValueError, match="gap"):
        table.upsert(make_key_value_df(spark, a=1), version=2)
    with pytest.raises(LookupError, match="no version 1"):
        table.read(1)


def test_table_is_computed_once_and_incomplete_attempt_is_not_read_or_deleted(
    spark, tmp_path
):
    spark.range(99).write.parquet(f"{tmp_path}/attempt-stopped")
    path = workspace.get_or_compute_table(spark, str(tmp_path), lambda: spark.range(3))
    assert (
        workspace.get_or_compute_table(
            spark, str(tmp_path), lambda: pytest.fail("computed again")
        )
        == path
    )
    assert (
        spark.read.parquet(path).count() == 3
        and (tmp_path / "attempt-stopped").exists()
    )
