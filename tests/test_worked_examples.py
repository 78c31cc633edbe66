"""Check queries against hand-computed results on a small synthetic dataset, independently of their reference SQL."""

from datetime import date

import pytest

from creditroll import schemas
from creditroll.incremental import queries as incremental
from creditroll.insights import queries as insights
from creditroll.plans import queries as plans
from creditroll.quality import queries as quality
from creditroll.recipes import joins, totals, values
from creditroll.recipes import rows as row_recipes
from creditroll.schemas import MISSING
from creditroll.streaming import queries as streaming
from tests.catalogs import (
    delete,
    format_dump_line,
    person,
    title,
    upsert,
    write_catalog,
)
from tests.helpers import assert_same_rows, list_data_files, rows, settings


def make_archived_lines(schema, *lines):
    formatted_lines = [
        line if isinstance(line, str) else format_dump_line(line)
        for line in (schema.names, *lines)
    ]
    return [
        ("a.tsv.gz", line_number, line)
        for line_number, line in enumerate(formatted_lines, start=1)
    ]


TABLES = {
    "name_basics": [
        person("nm1", "actor,writer", "tt1,tt2", "Ann Lee", born="1950"),
        person("nm2", "actor,actor", "tt1,tt1, TT3", "ANN  LEE", born="c. 1950"),
        person("nm3", "writer", "tt2,tt9", "Bo"),
        person("nm4", None, MISSING, "Cy"),
    ],
    "title_basics": [
        title("tt1", "movie", "1990"),
        title("tt2", "tvSeries", "2004.0", adult="1", genres="Drama,News"),
        title("tt3", "movie", MISSING),
    ],
    "xwalk_people": [
        ("nm1", "Q1"),
        ("nm1", "Q1"),
        ("NM3/", "Q3"),
        ("nm8", "Q1"),
        ("tt1", None),
    ],
    "xwalk_titles": [("tt1", "Q3"), ("tt2", "Q2")],
    "name_dump_lines": make_archived_lines(
        schemas.NAMES,
        format_dump_line(
            person("nm1", "actor,writer", "tt1,tt2", "Ann Lee", born="1950")
        )
        + "\t",
        person("nm3", "editor", "tt2,tt9", "Bob"),
        person("nm7", None, MISSING, "Cy"),
        person("nm7", None, MISSING, "Cy"),
        "nm6\tAnn Lee\t1950",
        "\tno id",
        " \t",
    ),
    "title_dump_lines": make_archived_lines(
        schemas.TITLES, title("tt1", "movie", "1991")
    ),
    "name_changes": [
        upsert(1, 12, person("nm3", "actor", "tt2,tt5"), received=36),
        upsert(1, 12, person("nm3", "actor", "tt2,tt5"), received=36),
        upsert(3, 11, person("nm3", "editor", "tt6"), received=36),
        delete(2, 24, person("nm2")),
    ],
    "title_changes": [
        upsert(1, 36, title("tt5", "short")),
        upsert(2, 37, title("tt5", "video")),
        upsert(3, 1, title("tt1", "movie", "1990.0")),
        upsert(4, 2, title("tt3", "movie", "1980")),
    ],
}
FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)

# Each case is (query, columns to select, expected rows). An empty column string selects all columns.
CASES = [
    (
        quality.dump_validation,
        "",
        [
            ("names", "a.tsv.gz", True, 7, 1, 2, 1, 1, 2),
            ("titles", "a.tsv.gz", True, 1, 0, 0, 0, 0, 0),
        ],
    ),
    (
        quality.dump_edition_diff,
        "",
        [("nm3", "changed", "primaryName,primaryProfession")]
        + [
            ("nm2", "added", None),
            ("nm4", "added", None),
            ("nm6", "removed", None),
            ("nm7", "removed", None),
        ],
    ),
    (
        quality.title_edition_diff,
        "",
        [
            ("tt1", "changed", "startYear"),
            ("tt2", "added", None),
            ("tt3", "added", None),
        ],
    ),
    (
        quality.list_field_audit,
        "column_name list_length row_count with_repeat with_padding",
        [
            ("primaryProfession", 0, 1, 0, 0),
            ("primaryProfession", 1, 1, 0, 0),
            ("primaryProfession", 2, 2, 1, 0),
        ]
        + [
            ("knownForTitles", 0, 1, 0, 0),
            ("knownForTitles", 2, 2, 0, 0),
            ("knownForTitles", 3, 1, 1, 1),
        ]
        + [("genres", 1, 2, 0, 0), ("genres", 2, 1, 0, 0)],
    ),
    (
        quality.dangling_title_references,
        "",
        [(" TT3", 1, 1, "nm2", "tt3"), ("tt9", 1, 1, "nm3", None)],
    ),
    (
        quality.orphan_crosswalk_ids,
        "imdb qids reason",
        [("NM3/", 1, "misspelled"), ("nm8", 1, "unknown"), ("tt1", 0, "wrong_kind")],
    ),
    (
        quality.shared_external_ids,
        "",
        [("Q1", 2, 0, "nm1", "nm8"), ("Q3", 1, 1, "NM3/", "tt1")],
    ),
    (quality.duplicate_person_candidates, "", [("ann lee", "tt1", 2, "nm1", "nm2", 1)]),
    (
        quality.routing_reconciliation,
        "",
        [
            (True, "movie", 3, 0, 3, 0),
            (True, "tvSeries", 2, 0, 0, 2),
            (False, None, 2, 2, 0, 0),
        ],
    ),
    (
        quality.report_reconciliation,
        "",
        [("actor", 6, 4, 1, 1, 1, 2, False), ("writer", 4, 4, 0, 1, 1, 2, False)],
    ),
    (
        quality.catalog_repair,
        "",
        [
            ("nm1", "actor,writer", "tt1,tt2", "Q1", 0),
            ("nm2", "actor", "tt1,tt3", None, 2),
        ]
        + [("nm3", "writer", "tt2", "Q3", 1), ("nm4", None, MISSING, None, 0)],
    ),
    (
        quality.retired_id_redirects,
        "retired_id current_id evidence candidates",
        [
            ("nm7", "nm4", "record", 1),
            ("nm8", "nm1", "external_id", 1),
            ("nm6", "nm1", "label", 1),
        ]
        + [("NM3/", None, None, 0), ("tt1", None, None, 0)],
    ),
    (
        insights.title_link_coverage,
        "iType decade titles linked listed linked_percent",
        [
            ("movie", "1990", 1, 1, 1, 100.0),
            ("movie", "NA", 1, 0, 0, 0.0),
            ("movie", "Summary", 2, 1, 1, 50.0),
        ]
        + [
            ("tvSeries", "2000", 1, 1, 1, 100.0),
            ("tvSeries", "Summary", 1, 1, 1, 100.0),
        ],
    ),
    (
        insights.title_reach,
        "",
        [("tt1", 2, 1, 1, 2, "actor"), ("tt2", 2, 1, 1, 2, "writer")],
    ),
    (
        insights.genre_decade_report,
        "",
        [
            ("Drama", "1990", 1, 2, 2),
            ("Drama", "2000", 1, 2, 2),
            ("Drama", "NA", 1, 0, 0),
        ]
        + [
            ("Drama", "Summary", 3, 4, 3),
            ("News", "2000", 1, 2, 2),
            ("News", "Summary", 1, 2, 2),
        ],
    ),
    (
        insights.profession_category_matrix,
        "knownForProfession titles TV Shorts Movies isAdult",
        [("actor", 2, 1, None, 1, 1), ("writer", 2, 1, None, 1, 1)],
    ),
    (insights.profession_pairs, "", [("actor", "writer", 1, 2, 2, 0.75)]),
    (insights.unlinked_people_worklist, "", [("nm2", 1, 1, 1, 1), ("nm3", 1, 1, 1, 2)]),
    (
        incremental.titles_upsert,
        "tconst iType status",
        [("tt1", "movie", "unchanged"), ("tt2", "tvSeries", "unchanged")]
        + [("tt3", "movie", "updated"), ("tt5", "video", "inserted")],
    ),
    (
        incremental.profession_daily_headcount,
        "",
        [("actor", FIRST, 1, 3), ("actor", SECOND, -1, 2), ("writer", FIRST, -1, 1)],
    ),
    (
        streaming.stream_crosswalk_collapse,
        "",
        [("nm1", "Q1", 1), ("NM3/", "Q3", 1), ("nm8", "Q1", 1), ("tt1", None, 0)],
    ),
    (
        streaming.stream_credit_routing,
        "change_id tconst category",
        [(1, "tt2", "TV"), (1, "tt2", "isAdult")],
    ),
    (
        streaming.stream_profession_coverage,
        "",
        [("actor", 2, 1, 50.0), ("writer", 1, 1, 100.0), (None, 1, 0, 0.0)],
    ),
    # The 24-hour threshold is inclusive: a 24-hour gap is on time and matches; a 25-hour gap is late and does not.
    (
        streaming.stream_daily_changes,
        "",
        [("names", FIRST, 2, 0, 1, 1), ("names", SECOND, 1, 1, 1, 0)]
        + [("titles", FIRST, 2, 0, 2, 0), ("titles", SECOND, 2, 0, 1, 0)],
    ),
    (
        streaming.stream_pending_credits,
        "",
        [(1, "tt5", 1, "nm3", "short"), (3, "tt6", None, "nm3", None)],
    ),
    (
        plans.profession_members,
        "",
        [("nm1", "actor", 2, 1990, 2004, "Q1"), ("nm1", "writer", 2, 1990, 2004, "Q1")]
        + [("nm2", "actor", 2, 1990, 1990, None)] * 2
        + [("nm3", "writer", 2, 2004, 2004, None)],
    ),
    (
        plans.profession_summary,
        "",
        [
            ("actor", 2, 6, 2, 1990, 2004, 1, 1, 0, 0, 3, 0),
            ("writer", 2, 4, 2, 1990, 2004, 2, 2, 0, 0, 1, 0),
        ],
    ),
    (
        plans.profession_by_credit_count,
        "content people credits anyFilm",
        [(2, 2, 6, 3), (2, 2, 4, 1)],
    ),
    (
        plans.profession_decades,
        "content decade_1980 decade_1990 decade_2000 decade_NA",
        [(6, None, 3, 1, 2), (4, None, 1, 2, 1)],
    ),
    (
        plans.profession_decades_by_credit_count,
        "content decade_1990 decade_NA",
        [(2, 3, 2), (2, 1, 1)],
    ),
    (row_recipes.movies, "tconst", [("tt1",), ("tt3",)]),
    (row_recipes.television_titles, "tconst", [("tt2",)]),
    (row_recipes.credited_people, "nconst", [("nm1",), ("nm2",), ("nm3",)]),
    (row_recipes.dated_titles, "tconst", [("tt1",), ("tt2",)]),
    (row_recipes.title_genres, "genre", [("Drama",)] * 3 + [("News",)]),
    (
        row_recipes.distinct_person_professions,
        "nconst",
        [("nm1",), ("nm1",), ("nm2",), ("nm3",), ("nm4",)],
    ),
    (row_recipes.title_labels, "iType", [("movie",), ("tvSeries",), ("movie",)]),
    (
        row_recipes.people_without_life_dates,
        "",
        [(*record[:2], *record[4:]) for record in TABLES["name_basics"]],
    ),
    (
        row_recipes.people_with_title_counts,
        "birthYear content",
        [(1950, 2), (None, 2), (None, 2), (None, None)],
    ),
    (
        row_recipes.title_types_by_decade,
        "decade_1990 decade_2000 decade_NA",
        [(1, None, 1), (None, 1, None)],
    ),
    (
        row_recipes.record_directory,
        "iType",
        [(None,)] * 4 + [("movie",), ("tvSeries",), ("movie",)],
    ),
    (
        joins.title_mention_counts,
        "tconst mentions",
        [("tt1", 3), ("tt2", 2), ("tt3", None)],
    ),
    (joins.people_with_external_id, "nconst QID", [("nm1", "Q1")]),
    (joins.people_missing_from_crosswalk, "nconst", [("nm2",), ("nm3",), ("nm4",)]),
    (joins.unlisted_titles_by_type, "", [("movie", 2, 1), ("tvSeries", 1, None)]),
    (totals.titles_per_type, "", [("movie", 2), ("tvSeries", 1)]),
    (totals.id_sets_per_type, "", [("movie", 1), ("tvSeries", 1)]),
    (totals.id_sets_per_profession, "", [("actor", 2), ("writer", 2), (None, 1)]),
    (
        totals.credited_people_per_profession,
        "",
        [("actor", 2), ("writer", 2), (None, 0)],
    ),
    (totals.minutes_per_type, "", [("movie", 0), ("tvSeries", 0)]),
    (totals.year_span_per_type, "", [("movie", 1990, 1990), ("tvSeries", 2004, 2004)]),
    (totals.types_per_year, "", [(1990, "movie"), (2004, "tvSeries"), (None, "movie")]),
    (
        totals.titles_per_type_and_decade,
        "decade titles years",
        [
            ("1990", 1, 1),
            ("NA", 1, 0),
            ("Summary", 2, 1),
            ("2000", 1, 1),
            ("Summary", 1, 1),
        ],
    ),
    (totals.flags_per_title_count, "", [(2, 2, 2, 0, 0, 2, 0)]),
    (
        totals.decades_per_birth_decade,
        "born decade_1990 decade_NA",
        [("1950", 1, None), ("NA", 1, 2)],
    ),
    (values.life_dates, "birthYear", [("1950",), ("c. 1950",), (None,), (None,)]),
    (
        values.title_numbers,
        "",
        [("tt1", 1990.0, None), ("tt2", 2004.0, None), ("tt3", None, None)],
    ),
    (values.title_count_labels, "content", [("2",)] * 3 + [(None,)]),
    (values.year_readability, "kind", [("numeric",), ("numeric",), ("marked",)]),
    (values.finite_years, "year", [(1990.0,), (2004.0,), (None,)]),
    (values.adult_share_per_type, "", [("movie", 0.0), ("tvSeries", 100.0)]),
    (
        values.formatted_mention_counts,
        "",
        [("tt1", "3"), ("tt2", "2"), (" TT3", "1"), ("tt9", "1")],
    ),
    (
        values.release_decades,
        "tconst decade",
        [("tt1", 1990), ("tt2", 2000), ("tt3", None)],
    ),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    "query, columns, expected", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_returns_expected_rows(spark, worked_dir, query, columns, expected):
    assert_same_rows(query(spark, worked_dir).select(columns.split() or "*"), expected)


def test_missing_value_profile_for_birth_year(spark, worked_dir):
    profile_df = quality.missing_value_profile(spark, worked_dir).filter(
        "column_name = 'birthYear'"
    )
    assert profile_df.collect() == [("name_basics", "birthYear", 4, 0, 2, 1, 2, 7)]


def test_career_span_percentiles_and_title_rank_tie_breaking(spark, tmp_path):
    """Ten actor-writers have career spans of 1 to 10 years; an eleventh person is only a writer."""
    people = [
        person(f"nm{n}", "actor,writer" if n <= 10 else "writer", f"tt0,tt{n}")
        for n in range(1, 12)
    ]
    titles = [title(f"tt{n}", year=str(2000 + n)) for n in range(12)]
    catalog_dir = write_catalog(
        tmp_path, {"name_basics": people, "title_basics": titles}
    )
    assert rows(insights.career_span_by_profession(spark, catalog_dir)) == rows(
        [("actor", 10, 5.5, 5, 9, 10), ("writer", 11, 6.0, 6, 10, 11)]
    )
    ranked_df = (
        insights.top_titles_by_profession(spark, catalog_dir)
        .filter("knownForProfession = 'actor'")
        .sort("title_rank")
    )
    assert [row.tconst for row in ranked_df.collect()] == [
        f"tt{n}" for n in (0, 1, 10, 2, 3, 4, 5, 6, 7, 8)
    ]


def test_catalog_repair_logs_every_change_and_is_idempotent(
    spark, worked_dir, tmp_path
):
    repaired_df = quality.catalog_repair(spark, worked_dir, f"{tmp_path}/once").drop(
        "dropped_tokens"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/once/repaired/repair_log")) == rows(
        [
            ("name_basics", "nm2", "primaryProfession", 1, "actor", None, "repeated"),
            ("name_basics", "nm2", "knownForTitles", 1, "tt1", None, "repeated"),
            ("name_basics", "nm2", "knownForTitles", 2, " TT3", "tt3", "wrong_case"),
            ("name_basics", "nm3", "knownForTitles", 1, "tt9", None, "dangling"),
            ("xwalk_people", "Q3", "imdb", None, "NM3/", "nm3", "misspelled"),
        ]
    )
    rerun_df = quality.catalog_repair(
        spark, f"{tmp_path}/once/repaired", f"{tmp_path}/twice"
    )
    assert rows(rerun_df.drop("dropped_tokens")) == rows(repaired_df)
    assert spark.read.parquet(f"{tmp_path}/twice/repaired/repair_log").isEmpty()

    files_before = list_data_files(tmp_path / "once")
    with pytest.raises(ValueError, match="own input"):
        quality.catalog_repair(spark, f"{tmp_path}/once/repaired/", f"{tmp_path}/once")
    assert list_data_files(tmp_path / "once") == files_before


def test_redirects_count_placeholder_id_candidates_without_join_explosion(
    spark, tmp_path
):
    """Joining the retired ids to every person sharing the placeholder id would produce 400 million rows."""
    num_ids = 20_000
    people = [person(f"nm{n}") for n in range(num_ids + 1)]
    crosswalk = [
        (f"{prefix}{n}", "Q0") for n in range(num_ids) for prefix in ("nm", "old")
    ]
    crosswalk += [
        ("old0", "Q1"),
        ("nm0", "Q1"),
        (f"nm{num_ids}", "Q1"),
        ("single", "Q2"),
        ("nm1", "Q2"),
    ]
    catalog_dir = write_catalog(
        tmp_path, {"name_basics": people, "xwalk_people": crosswalk}
    )
    counts_df = (
        quality.retired_id_redirects(spark, catalog_dir, catalog_dir)
        .groupBy("candidates")
        .count()
    )
    assert dict(counts_df.collect()) == {num_ids: num_ids - 1, num_ids + 1: 1, 1: 1}
    assert spark.read.parquet(f"{catalog_dir}/redirects").collect() == [
        ("names", "single", "nm1", "external_id", 1)
    ]
    assert spark.read.parquet(f"{catalog_dir}/unresolved_ids").count() == num_ids
