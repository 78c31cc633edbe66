"""Test the core tables and both reports against hand-calculated values for the small catalog."""

from pyspark.sql.functions import col

from creditroll.jobs import queries as jobs
from creditroll.operators.reshape import sum_columns_by_key
from creditroll.plans import decades, reports
from creditroll.plans import queries as plans
from creditroll.plans.professions import explode_professions
from creditroll.recipes.rows import titles_in_release_order
from creditroll.schemas import FLAGS, PROFESSION, REPORT
from tests.catalogs import person, title, write_catalog
from tests.helpers import read_csv_rows, rows

PROFESSION_REPORT = [
    ("\\N", "1", 1, 1, 1, None, None, 0, 0, 1, 0, 0, 0),
    ("\\N", "Summary", 1, 1, 1, None, None, 0, 0, 1, 0, 0, 0),
    ("actor", "2", 2, 6, 2, 1989, 2010, 1, 0, 0, 0, 3, 1),
    ("actor", "4", 1, 4, 1, 1994, 2000, 0, 1, 0, 1, 1, 0),
    ("actor", "Summary", 3, 10, 3, 1989, 2010, 1, 1, 0, 1, 4, 1),
    ("director", "2", 1, 2, 1, 2021, 2021, 0, 0, 0, 0, 0, 0),
    ("director", "4", 1, 4, 1, 1994, 2000, 0, 1, 0, 1, 1, 0),
    ("director", "Summary", 2, 6, 2, 1994, 2021, 0, 1, 0, 1, 1, 0),
    (None, "1", 1, 1, 1, 2000, 2000, 0, 1, 0, 0, 0, 0),
    (None, "Summary", 1, 1, 1, 2000, 2000, 0, 1, 0, 0, 0, 0),
]

DECADE_COLUMNS = [
    "decade_1980",
    "decade_1990",
    "decade_2000",
    "decade_2010",
    "decade_2020",
    "decade_NA",
]
DECADE_REPORT = [
    ("\\N", "1", 1, 0, 0, None, None, None, None, None, 1),
    ("\\N", "Summary", 1, 0, 0, None, None, None, None, None, 1),
    ("actor", "2", 4, 1, 2, 2, 3, None, 1, None, None),
    ("actor", "4", 4, 1, 1, None, 2, 1, None, None, 1),
    ("actor", "Summary", 8, 2, 3, 2, 5, 1, 1, None, 1),
    ("director", "2", 2, 0, 0, None, None, None, None, 1, 1),
    ("director", "4", 4, 1, 1, None, 2, 1, None, None, 1),
    ("director", "Summary", 6, 1, 1, None, 2, 1, None, 1, 2),
    (None, "1", 1, 0, 0, None, None, 1, None, None, None),
    (None, "Summary", 1, 0, 0, None, None, 1, None, None, None),
]


def test_profession_coverage(spark, small_dir):
    assert rows(jobs.profession_coverage(spark, small_dir)) == rows(
        [
            ("\\N", 1, 0, 0.0),
            ("actor", 4, 2, 50.0),
            ("director", 2, 1, 50.0),
            ("writer", 2, 1, 50.0),
            (None, 1, 0, 0.0),
        ]
    )


def test_category_rollups(spark, small_dir):
    assert rows(jobs.person_category_rollup(spark, small_dir)) == rows(
        [
            ("Movies", "nm1", 1, 1, 1994, 1994),
            ("Movies", "nm2", 1, 1, 1994, 1994),
            ("Movies", "nm6", 2, 1, 1989, 1994),
            ("Shorts", "nm1", 1, 0, None, None),
            ("TV", "nm1", 2, 1, 1999, 2000),
            ("TV", "nm5", 1, 1, 2000, 2000),
            ("VideoGames", "nm3", 1, 0, None, None),
            ("Videos", "nm2", 1, 0, 2010, 2010),
            ("isAdult", "nm2", 1, 0, 2010, 2010),
        ]
    )


def test_profiles(spark, small_dir):
    assert rows(jobs.person_profile(spark, small_dir)) == rows(
        [
            (
                "nm1",
                4,
                1994,
                2000,
                False,
                True,
                False,
                True,
                True,
                False,
                "1994,1999,2000,NA",
                "Q10 || Q9",
            ),
            (
                "nm2",
                2,
                1994,
                2010,
                True,
                False,
                False,
                False,
                True,
                True,
                "1994,2010",
                None,
            ),
            ("nm3", 1, None, None, False, False, True, False, False, False, "NA", None),
            (
                "nm5",
                1,
                2000,
                2000,
                False,
                True,
                False,
                False,
                False,
                False,
                "2000",
                None,
            ),
            (
                "nm6",
                2,
                1989,
                1994,
                False,
                False,
                False,
                False,
                True,
                False,
                "1989,1994",
                "Q60",
            ),
            (
                "nm7",
                2,
                2021,
                2021,
                False,
                False,
                False,
                False,
                False,
                False,
                "2021,NA",
                None,
            ),
        ]
    )


def test_residual_review(spark, small_dir):
    expected = [
        ("unknown_for", "tt8", "movie", 2020, 0),
        ("unknown_profession", "nm3", None, None, None),
    ]
    assert rows(jobs.residual_review(spark, small_dir)) == rows(expected)


def test_profession_report_and_csv_output(spark, small_dir, tmp_path):
    assert rows(jobs.profession_report(spark, small_dir, str(tmp_path))) == rows(
        PROFESSION_REPORT
    )
    expected_csv_rows = [
        ["NA" if value is None else str(value) for value in row]
        for row in PROFESSION_REPORT
    ]
    assert read_csv_rows(tmp_path / "profession_report.csv") == [
        [REPORT.names, *expected_csv_rows]
    ]


def test_decade_report_and_csv_output(spark, small_dir, tmp_path):
    report_df = jobs.profession_decade_report(spark, small_dir, str(tmp_path))
    actual_df = report_df.select(
        PROFESSION, "content", "credits", "in_wikidata", "anyFilm", *DECADE_COLUMNS
    )
    assert rows(actual_df) == rows(DECADE_REPORT)
    [[header, *lines]] = read_csv_rows(tmp_path / "decade_report.csv")
    assert header[13:] == DECADE_COLUMNS
    assert [line[:2] for line in lines] == [
        [row[0] or "NA", row[1]] for row in DECADE_REPORT
    ]


def test_title_counts_sort_as_strings_and_out_of_range_decades_appear_only_in_csv(
    spark, tmp_path
):
    people = [
        person("nm1", titles="tt0,tt1"),
        person("nm2", titles=",".join(f"tt{n}" for n in range(10))),
    ]
    data_dir = write_catalog(
        tmp_path, {"name_basics": people, "title_basics": [title("tt0", year="1874")]}
    )
    report_df = jobs.profession_decade_report(spark, data_dir, f"{tmp_path}/out")
    [[header, *lines]] = read_csv_rows(tmp_path / "out/decade_report.csv")
    assert [line[1] for line in lines] == ["10", "2", "Summary"]
    assert (
        header[13:] == ["decade_1870", "decade_NA"]
        and "decade_1870" not in report_df.columns
    )


def test_summary_feed_scales_markers_by_given_divisors(spark, small_dir):
    feed_df = jobs.summary_feed(spark, small_dir, count_divisor=2, adult_divisor=4)
    by_profession = {row[0]: tuple(row[1:]) for row in feed_df.collect()}
    assert by_profession["actor"] == ("3", "10", 1989, 2010, "1", 1.5, 5.0, 0.25)
    assert by_profession[None] == ("1", "1", 2000, 2000, "0", 0.5, 0.5, None)


def test_histogram_from_profiles_has_observed_decades(spark, small):
    histogram_df = decades.decade_histogram(
        decades.explode_profile_years(plans.catalog_profiles(small))
    )
    assert histogram_df.columns == ["nconst", *DECADE_COLUMNS]
    assert rows(histogram_df) == rows(
        plans.person_decade_histogram(spark, small.folder, columns=None)
    )


def test_titles_with_null_year_sort_last(spark, small_dir):
    ordered_ids = [
        row.tconst for row in titles_in_release_order(spark, small_dir).collect()
    ]
    assert ordered_ids == [
        "tt7",
        "tt1",
        "tt3",
        "tt2",
        "tt5",
        "tt8",
        "tt9",
        "tt4",
        "tt6",
    ]


def test_detail_rows_sum_to_summary_regardless_of_partitioning(messy):
    professions_df = explode_professions(messy.names)
    profiles_df = plans.catalog_profiles(messy)
    columns = [PROFESSION, "people", "credits", *FLAGS]
    details_df = reports.build_profession_report(professions_df, profiles_df).filter(
        col("content") != "Summary"
    )
    repartitioned_report_df = reports.build_profession_report(
        professions_df.repartition(7), profiles_df.repartition(3)
    )
    summaries_df = repartitioned_report_df.filter(col("content") == "Summary")
    assert rows(sum_columns_by_key(details_df.select(*columns), PROFESSION)) == rows(
        summaries_df.select(*columns)
    )
