"""Test estimates against exact results on a synthetic catalog large enough to exceed every sketch's capacity."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from creditroll.sketches import estimates, queries
from tests.catalogs import (
    messy_tables,
    person,
    read_rows,
    read_title_sets,
    title,
    parse_int,
    write_catalog,
)
from tests.helpers import rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(0)
    tables = messy_tables(seed=2)
    size = 40_000
    tables["title_basics"] += [
        title(f"x{n}", year=str(int(rng.triangular(1950, 2025, 2020))))
        for n in range(size)
    ]
    ranges = {
        "actor": range(size),
        "writer": range(size // 2),
        "editor": range(size // 3, size),
        "agent": range(300),
    }
    for index in range(25_000):
        profession = rng.choice(list(ranges))
        title_ids = [*rng.choices(ranges[profession], k=3), int(rng.paretovariate(0.5))]
        tables["name_basics"].append(
            person(f"p{index}", profession, ",".join(f"x{n}" for n in title_ids))
        )
    return write_catalog(tmp_path_factory.mktemp("sketches"), tables)


@pytest.fixture(scope="module")
def listings(data_dir):
    """Return ``(person, title, year)`` tuples grouped by profession."""
    years = {
        row["tconst"]: parse_int(row["startYear"])
        for row in read_rows(data_dir, "title_basics")
    }
    title_sets = read_title_sets(data_dir)
    credits_by_profession = defaultdict(list)
    for row in read_rows(data_dir, "name_basics"):
        professions = set((row["primaryProfession"] or "").split(",")) - {"", "\\N"}
        for profession, tconst in itertools.product(
            professions, title_sets[row["nconst"]]
        ):
            credits_by_profession[profession].append(
                (row["nconst"], tconst, years[tconst])
            )
    return credits_by_profession


def test_reach_is_within_five_percent_and_stored_sketches_are_mergeable(
    spark, data_dir, listings, tmp_path
):
    groups = defaultdict(list)
    for profession, entries in listings.items():
        for entry in entries:
            for decade in (
                "Summary",
                "NA" if entry[2] is None else str(entry[2] // 10 * 10),
            ):
                groups[profession, decade].append(entry)

    estimated = queries.approx_profession_reach(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in estimated) == sorted(groups)
    for row in estimated:
        people, titles, _ = zip(*groups[row[:2]])
        assert row.credits == len(people)
        assert row[3:] == pytest.approx(
            (len(set(people)), len(set(titles))), rel=0.05, abs=2
        )

    sketches_df = spark.read.parquet(f"{tmp_path}/reach_summaries")
    merged_estimates = {
        row[:2]: row
        for row in estimates.estimate_reach(sketches_df.union(sketches_df)).collect()
    }
    assert all(
        merged_estimates[row[:2]][3:] == pytest.approx(row[3:], rel=0.03)
        for row in estimated
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, listings):
    years = {
        profession: [year for *_, year in entries if year is not None]
        for profession, entries in listings.items()
    }
    estimated = queries.approx_year_quantiles(spark, data_dir).collect()
    assert {row[0]: row.credits for row in estimated} == {
        name: len(values) for name, values in years.items() if values
    }
    for profession, count, *quantiles in estimated:
        for probability, estimate in zip([0.1, 0.5, 0.9], quantiles):
            assert estimate in years[profession]
            assert (
                sum(year < estimate for year in years[profession])
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(year <= estimate for year in years[profession])
                >= (probability - 0.01) * count - 1
            )


def test_frequent_titles_include_all_heavy_hitters_and_exclude_rare_titles(
    spark, data_dir
):
    fields = [row["knownForTitles"] for row in read_rows(data_dir, "name_basics")]
    counts = Counter(
        token
        for field in fields
        if field not in (None, "\\N")
        for token in field.split(",")
    )
    total = counts.total()
    reported = {
        row.tconst: row
        for row in queries.approx_frequent_titles(spark, data_dir).collect()
    }
    assert {token for token, count in counts.items() if count > 0.001 * total} <= set(
        reported
    )
    for token, row in reported.items():
        assert counts[token] >= 0.0005 * total and row.total_mentions == total
        assert abs(row.approx_mentions - counts[token]) <= 0.0005 * total


def test_jaccard_similarity_is_within_five_percentage_points_for_every_pair(
    spark, data_dir, listings
):
    titles = {
        profession: {tconst for _, tconst, _ in entries}
        for profession, entries in listings.items()
    }
    pairs = itertools.combinations(sorted(titles), 2)
    exact = {
        (a, b): len(titles[a] & titles[b]) / len(titles[a] | titles[b])
        for a, b in pairs
    }
    estimated = queries.approx_profession_overlap(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    assert {(a, b): similarity for a, b, similarity in estimated} == pytest.approx(
        exact, abs=0.05
    )


@pytest.mark.parametrize(
    "query", [queries.approx_frequent_titles, queries.approx_profession_overlap]
)
def test_empty_catalog_returns_no_estimates(spark, empty_dir, query):
    assert not rows(query(spark, empty_dir))
