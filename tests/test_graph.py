"""Test graph metrics against brute force, with tuning parameters chosen to exercise every strategy."""

import random
from collections import defaultdict

import pytest

from creditroll.graph import collaborators, distance, influence, queries, related
from creditroll.plans.credits import listings
from creditroll.sources.catalog import Catalog
from tests.catalogs import write_catalog_from_title_lists
from tests.helpers import assert_same_rows, rows, shuffled_rows


@pytest.fixture(scope="module")
def lists():
    """Return title lists by person: short, long, duplicated and exhaustive, with one hot title in a third of them."""
    rng = random.Random(0)
    titles = [f"tt{n}" for n in range(80)]
    samples = [
        set(rng.sample(titles, rng.choice([0, 1, 1, 2, 2, 3, 5]))) for _ in range(70)
    ]
    samples = [
        title_ids | {"tt0"} if n % 3 == 0 else title_ids
        for n, title_ids in enumerate(samples)
    ]
    samples += [
        set(titles),
        set(titles[30:70]),
        set(titles[30:70]),
        set(rng.sample(titles, 20)),
        *samples[:10],
    ]
    return {f"nm{n}": title_ids for n, title_ids in enumerate(samples)}


@pytest.fixture(scope="module")
def casts(lists):
    people_by_title = defaultdict(set)
    for nconst, title_ids in lists.items():
        for tconst in title_ids:
            people_by_title[tconst].add(nconst)
    return people_by_title


@pytest.fixture(scope="module")
def catalog(spark, lists, tmp_path_factory):
    return Catalog(
        spark, write_catalog_from_title_lists(tmp_path_factory.mktemp("graph"), lists)
    )


@pytest.mark.parametrize("head_titles, few_tails", [(1, 0), (1, 3), (3, 64)])
def test_collaborator_counts_match_brute_force(
    catalog, lists, casts, head_titles, few_tails
):
    expected = []
    for nconst, title_ids in lists.items():
        collaborator_ids = [
            other for tconst in title_ids for other in casts[tconst] - {nconst}
        ]
        expected.append(
            (nconst, len(title_ids), len(set(collaborator_ids)), len(collaborator_ids))
        )
    counts_df = collaborators.count_collaborators(
        catalog.names, catalog.titles, head_titles, few_tails
    )
    assert rows(counts_df) == rows(expected)


@pytest.mark.parametrize("short_list", [1, 10, 100])
def test_related_titles_match_brute_force(catalog, casts, short_list):
    expected = []
    for tconst, cast in casts.items():
        scored = [
            (
                other,
                len(cast & other_cast),
                len(cast & other_cast) / len(cast | other_cast),
            )
            for other, other_cast in casts.items()
        ]
        top_matches = sorted(
            (s for s in scored if s[0] != tconst and s[1] >= 2),
            key=lambda s: (-s[2], s[0]),
        )[:3]
        expected += [
            (tconst, rank, *match) for rank, match in enumerate(top_matches, start=1)
        ]
    assert rows(
        related.find_related_titles(catalog.names, catalog.titles, 3, short_list)
    ) == rows(expected)


@pytest.mark.parametrize("iterations", [0, 3, 4])
def test_influence_matches_naive_pagerank(catalog, lists, casts, iterations):
    neighbours = {**lists, **casts}
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in neighbours[node])
            for node in scores
        }
    ranked_df = influence.rank_titles(
        listings(catalog.names, catalog.titles), iterations
    )
    assert_same_rows(
        ranked_df,
        [(tconst, len(cast), scores[tconst]) for tconst, cast in casts.items()],
    )


def test_degrees_of_separation_count_hops_and_are_null_when_unreachable(
    spark, tmp_path
):
    chain = {f"nm{n}": {f"tt{n}", f"tt{n + 1}"} for n in range(6)}
    others = {"fan1": {"tt0"}, "fan2": {"tt0"}, "island": {"tt99"}, "idle": set()}
    expected = [(f"nm{n}", n, f"tt{n}") for n in range(6)]
    expected += [
        ("fan1", 0, "tt0"),
        ("fan2", 0, "tt0"),
        ("island", None, None),
        ("idle", None, None),
    ]
    assert rows(
        queries.degrees_of_separation(
            spark, write_catalog_from_title_lists(tmp_path, chain | others)
        )
    ) == rows(expected)


def test_near_duplicate_long_lists_are_not_expanded_into_pairs(spark, tmp_path):
    """Each person has the same six titles, plus one shared with exactly one other person."""
    size = 30_000
    common_titles = {f"hit{n}" for n in range(6)}
    catalog = Catalog(
        spark,
        write_catalog_from_title_lists(
            tmp_path, {f"nm{n}": common_titles | {f"tt{n // 2}"} for n in range(size)}
        ),
    )
    counts_df = collaborators.count_collaborators(
        catalog.names, catalog.titles, head_titles=2
    )
    assert counts_df.groupBy("collaborators").count().collect() == [(size - 1, size)]


def test_shuffle_scales_linearly_with_distinct_long_lists_of_popular_titles(
    spark, tmp_path
):
    rng = random.Random(0)
    popular_titles = [f"tt{n}" for n in range(100)]
    shuffle_totals = []
    for size in (1_000, 4_000):
        title_lists = {
            f"nm{n}": set(rng.sample(popular_titles, 12)) for n in range(size)
        }
        catalog = Catalog(
            spark, write_catalog_from_title_lists(tmp_path / str(size), title_lists)
        )
        with shuffled_rows(spark) as collaborators_shuffle:
            counts = collaborators.count_collaborators(
                catalog.names, catalog.titles, few_tails=8
            ).collect()
        with shuffled_rows(spark) as related_shuffle:
            assert (
                related.find_related_titles(
                    catalog.names, catalog.titles, short_list=8
                ).count()
                == 500
            )
        shuffle_totals.append((collaborators_shuffle.total, related_shuffle.total))
        for row in counts[:100]:
            assert (
                row.collaborators
                == sum(
                    bool(title_lists[row.nconst] & other)
                    for other in title_lists.values()
                )
                - 1
            )
    assert all(larger < 5 * smaller for smaller, larger in zip(*shuffle_totals))


def test_bfs_writes_each_person_once(catalog):
    listings_df = listings(catalog.names, catalog.titles.select("tconst"))
    distances_df = distance.distances_from(
        listings_df, distance.most_listed_title(listings_df)
    )
    written_df = catalog.spark.read.parquet(*distances_df.inputFiles())
    assert written_df.count() == distances_df.select("nconst").distinct().count() > 50
