"""Test the batch jobs end to end, using synthetic dumps with intentionally invalid records."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from creditroll import cli, schemas
from creditroll.incremental.queries import category_reload
from creditroll.jobs import ingest, load, publish, queries, refresh, rollups
from creditroll.sources.parquet import widen_schema
from tests.catalogs import person, small_tables, title, write_dump, write_table
from tests.helpers import read_csv_rows, list_data_files, rows

SUMMARY_ROWS = [
    ("\\N", 1, 1, 1, None, None),
    ("actor", 3, 10, 3, 1989, 2010),
    ("director", 2, 6, 2, 1994, 2021),
    (None, 1, 1, 1, 2000, 2000),
]
INVALID_PEOPLE = [
    person("nm9", "actor", "tt8"),
    person("nm9", "editor", "tt8"),
    person(None, "actor", "tt8"),
]


@pytest.fixture
def input_dir(tmp_path):
    """Write the small catalog as dumps, with one person duplicated across files and three invalid records."""
    base_dir = tmp_path / "input"
    tables = small_tables()
    write_dump(
        base_dir / "name_dump/a.tsv.gz",
        schemas.NAMES,
        tables["name_basics"][:5] + INVALID_PEOPLE[:1],
    )
    write_dump(
        base_dir / "name_dump/b.tsv.gz",
        schemas.NAMES,
        tables["name_basics"][4:] + INVALID_PEOPLE[1:] + [""],
    )
    write_dump(base_dir / "title_dump/a.tsv.gz", schemas.TITLES, tables["title_basics"])
    write_table(
        base_dir / "xwalk_people.parquet", schemas.CROSSWALK, tables["xwalk_people"]
    )
    (base_dir / "xwalk_titles.csv").write_text(
        "\n".join(map(",".join, [("imdb", "QID"), *tables["xwalk_titles"]]))
    )
    return base_dir


def test_invalid_records_are_quarantined_with_reason(spark, input_dir, tmp_path):
    people = load.load_name_dump(spark, f"{input_dir}/name_dump", str(tmp_path))
    assert sorted(row.nconst for row in people.collect()) == [
        f"nm{n}" for n in range(1, 9)
    ]
    reasons = ["conflicting_records", "conflicting_records", "missing_id"]
    expected = [(reason, *record) for reason, record in zip(reasons, INVALID_PEOPLE)]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine/names")) == rows(expected)


def test_title_conflicts_are_detected_in_dropped_columns(spark, tmp_path):
    records = [
        title("tt1", year="1999.0"),
        title("tt2", year="TBA"),
        title("tt3"),
        title("tt3", genres="News"),
    ]
    write_dump(tmp_path / "titles.tsv.gz", schemas.TITLES, records)
    titles = load.load_title_dump(spark, f"{tmp_path}/titles.tsv.gz", str(tmp_path))
    assert rows(titles) == rows([("tt1", "movie", 1999, 0), ("tt2", "movie", None, 0)])


def test_ingest_reports_counts_for_all_outputs_and_rerun_overwrites_them(
    spark, input_dir, tmp_path
):
    def ingest_and_get_counts():
        summary_df = ingest.run_ingest(spark, str(input_dir), f"{tmp_path}/out")
        return {
            name: (row_count, linked_count)
            for name, row_count, linked_count in summary_df.collect()
        }

    assert ingest_and_get_counts() == {
        "unknown_profession": (1, 0),
        "professions": (10, 5),
        "profession_count": (5, 3),
        "unknown_for": (1, 1),
        "titles/TV": (3, 2),
        "titles/VideoGames": (1, 0),
        "titles/Shorts": (1, 0),
        "titles/Videos": (1, 0),
        "titles/Movies": (5, 4),
        "titles/isAdult": (1, 0),
        "people/TV": (2, 2),
        "people/VideoGames": (1, 0),
        "people/Shorts": (1, 0),
        "people/Videos": (1, 0),
        "people/Movies": (3, 3),
        "people/isAdult": (1, 0),
    }

    write_dump(
        input_dir / "title_dump/a.tsv.gz", schemas.TITLES, [title("tt1", "short")]
    )
    rerun_counts = ingest_and_get_counts()
    assert len(rerun_counts) == 16
    assert {
        name for name, (count, _) in rerun_counts.items() if "/" in name and count
    } == {"titles/Shorts", "people/Shorts"}


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    spark, input_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"

    def fail_after_partial_write(*_):
        write_table(
            output_dir / "profiles/part-0.parquet",
            schemas.PERSON_ROLLUP,
            [("nm4", 99, 1, 1)],
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "build_profiles", fail_after_partial_write)
        refresh.run_full_refresh(spark, str(input_dir), str(output_dir))
    assert not list(output_dir.glob("*report*"))
    completed_files = list_data_files(output_dir) - list_data_files(
        output_dir / "profiles"
    )

    assert rows(
        refresh.run_full_refresh(spark, str(input_dir), str(output_dir))
    ) == rows(SUMMARY_ROWS)
    assert completed_files < list_data_files(output_dir)
    assert [
        len(read_csv_rows(output_dir / f"{name}_report.csv")[0])
        for name in ("profession", "decade")
    ] == [11, 11]


def test_refresh_recomputes_only_when_inputs_change(spark, input_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    refresh.run_full_refresh(spark, str(input_dir), output_dir)
    initial_files = list_data_files(output_dir)
    assert rows(refresh.run_full_refresh(spark, str(input_dir), output_dir)) == rows(
        SUMMARY_ROWS
    )
    assert list_data_files(output_dir) == initial_files

    write_dump(
        input_dir / "name_dump/c.tsv.gz",
        schemas.NAMES,
        [person("nm10", "agent", "tt8")],
    )
    expected = [*SUMMARY_ROWS, ("agent", 1, 1, 1, 2020, 2020)]
    assert rows(refresh.run_full_refresh(spark, str(input_dir), output_dir)) == rows(
        expected
    )


def test_folder_rollup_infers_categories_from_paths_and_skips_non_parquet_files(
    spark, tmp_path
):
    credit = ("nm1", "tt1", "movie", 1994, 0, "Q1")
    for name in (
        "TV.parquet",
        "Shorts/part-0.parquet",
        "category=Movies/a.parquet",
        "Videos.parquet.bak",
    ):
        write_table(tmp_path / "credits" / name, schemas.CREDITS, [credit, credit])
    widened_credit = ("nm1", "tt2", "movie", 2001.0, 0.0, "Q1")
    write_table(
        tmp_path / "credits/category=Movies/b.parquet",
        widen_schema(schemas.CREDITS),
        [widened_credit],
    )
    (tmp_path / "credits/notes.txt").write_text("not a table")

    assert rows(
        rollups.roll_up_folder(spark, f"{tmp_path}/credits", str(tmp_path))
    ) == rows(
        [
            ("TV", "nm1", 1, 1, 1994, 1994),
            ("Shorts", "nm1", 1, 1, 1994, 1994),
            ("Movies", "nm1", 2, 1, 1994, 2001),
        ]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "dt=2025-03-01/{}.parquet",
        "{}/data_0.parquet",
        "a [b]=1/category={}/x.parquet",
        "kind={}/part-0.parquet",
    ],
)
def test_folder_rollup_separates_categories_in_any_directory_layout(
    spark, tmp_path, layout
):
    for category in ("Movies", "TV"):
        write_table(
            tmp_path / "k=v" / layout.format(category),
            schemas.CREDITS,
            [("nm1", "tt1", None, 1, 0, None)],
        )
    rollup_df = rollups.roll_up_folder(spark, f"{tmp_path}/k=v/", str(tmp_path))
    assert rows(rollup_df) == rows(
        [("Movies", "nm1", 1, 0, 1, 1), ("TV", "nm1", 1, 0, 1, 1)]
    )


def test_reload_and_review_do_not_modify_linked_tables(
    spark, input_dir, small_dir, tmp_path
):
    output_dir = tmp_path / "out"
    ingest.run_ingest(spark, str(input_dir), str(output_dir))
    ingested_files = list_data_files(output_dir)
    category_reload(spark, small_dir, str(output_dir))
    queries.residual_review(spark, small_dir, str(output_dir))
    assert ingested_files < list_data_files(output_dir)
    with pytest.raises(ValueError, match="no QID"):
        rollups.roll_up_folder(spark, f"{output_dir}/reloaded/titles", str(output_dir))


def test_summary_feed_requires_no_crosswalk_and_does_not_write_profession_report(
    spark, tmp_path
):
    for name, schema in (
        ("name_basics", schemas.NAMES),
        ("title_basics", schemas.TITLES),
    ):
        write_table(tmp_path / f"{name}.parquet", schema, small_tables()[name])
    feed = queries.summary_feed(spark, str(tmp_path), str(tmp_path))
    assert rows([row[:3] for row in feed.collect()]) == rows(
        [(a, str(b), str(c)) for a, b, c, *_ in SUMMARY_ROWS]
    )
    assert not list(tmp_path.glob("profession_report*"))


def test_interrupted_refresh_with_different_inputs_does_not_affect_report_or_rerun(
    spark, input_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    output_dir = tmp_path / "out"
    original_inputs = load.RawInputs.locate(spark, str(input_dir))
    write_dump(
        tmp_path / "other.tsv.gz", schemas.NAMES, [person("nm10", "agent", "tt8")]
    )
    refresh.run_full_refresh(spark, original_inputs, str(output_dir))
    initial_report = read_csv_rows(output_dir / "profession_report.csv")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "write_report_csv", raise_interrupted)
        refresh.run_full_refresh(
            spark,
            replace(original_inputs, name_dump=f"{tmp_path}/other.tsv.gz"),
            str(output_dir),
        )
    assert read_csv_rows(output_dir / "profession_report.csv") == initial_report
    assert rows(
        refresh.run_full_refresh(spark, original_inputs, str(output_dir))
    ) == rows(SUMMARY_ROWS)


def test_jobs_resolve_columns_by_header_and_preserve_outputs_on_missing_column(
    spark, input_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    reversed_schema = StructType(schemas.NAMES.fields[::-1])
    write_dump(
        input_dir / "name_dump/c.tsv.gz",
        reversed_schema,
        [person("nm10", "agent", "tt8")[::-1]],
    )
    expected = [*SUMMARY_ROWS, ("agent", 1, 1, 1, 2020, 2020)]
    assert rows(
        refresh.run_full_refresh(spark, str(input_dir), output_dir, by_header=True)
    ) == rows(expected)

    initial_files = list_data_files(output_dir)
    write_dump(
        input_dir / "title_dump/b.tsv.gz",
        StructType(schemas.TITLES.fields[:5]),
        [title("tt10")[:5]],
    )
    for command in ("ingest", "refresh"):
        with pytest.raises(ValueError, match="startYear"):
            cli.main([command, str(input_dir), output_dir, "--by-header"])
    assert list_data_files(output_dir) == initial_files


def test_legacy_infinities_become_nulls(spark, tmp_path):
    schema = StructType.fromDDL(
        "nconst string, content int, minReleaseYear double, maxReleaseYear double"
    )
    legacy_rows = [
        ("nm1", 2, 1994.0, 2000.0),
        ("nm2", 1, float("inf"), float("-inf")),
        ("nm3", 1, None, None),
    ]
    write_table(tmp_path / "rollup.parquet", schema, legacy_rows)
    assert rows(rollups.import_legacy_rollup(spark, str(tmp_path))) == rows(
        [
            ("nm1", 2, 1994, 2000, False),
            ("nm2", 1, None, None, True),
            ("nm3", 1, None, None, False),
        ]
    )


def test_cli_runs_jobs_and_queries(spark, input_dir, small_dir, tmp_path, capsys):
    cli.main(["refresh", str(input_dir), f"{tmp_path}/out"])
    cli.main(["publish", f"{tmp_path}/out"])
    cli.main(["feed", f"{tmp_path}/out/profession_report.csv"])
    assert "people_size" in capsys.readouterr().out

    cli.main(
        [
            "query",
            "unknown_profession",
            small_dir,
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    for table in ("out/unknown_profession", "saved"):
        assert spark.read.parquet(f"{tmp_path}/{table}").collect() == [("nm3", None)]
    with pytest.raises(SystemExit):
        cli.main(["query", "title_reach", small_dir, f"{tmp_path}/out"])
    cli.main(["list"])
    assert "title_reach: Per title" in capsys.readouterr().out
