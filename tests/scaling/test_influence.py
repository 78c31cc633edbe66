"""Test that PageRank iterations do not reshuffle the edges."""

import pytest

from creditroll.graph.influence import rank_titles
from tests.helpers import shuffled_rows


def test_iterations_do_not_reshuffle_edges(spark):
    num_edges = 100_000
    edges_df = spark.range(num_edges).selectExpr(
        "concat('nm', id DIV 2) AS nconst", "concat('tt', id % 1000) AS tconst"
    )
    with shuffled_rows(spark) as shuffle:
        ranked = rank_titles(edges_df, iterations=4).collect()
    assert [(row.people, row.score) for row in ranked] == [
        (100, pytest.approx(11.76131875))
    ] * 1000
    assert shuffle.total < 2 * num_edges
