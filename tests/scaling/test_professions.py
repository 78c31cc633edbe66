"""Compare matrix-based and join-based profession scoring."""

from creditroll.learning.professions import predict_professions
from tests.helpers import physical_plan


def test_matrix_scoring_avoids_joins_and_matches_join_scoring(messy):
    matrix_scored_df = predict_professions(messy.names, messy.titles)
    assert "Join" not in physical_plan(matrix_scored_df)
    join_scored_df = predict_professions(messy.names, messy.titles, matrix_cells=0)
    assert "Join" in physical_plan(join_scored_df)
    for actual, expected in zip(
        sorted(matrix_scored_df.collect()),
        sorted(join_scored_df.collect()),
        strict=True,
    ):
        assert (
            actual[:-1] == expected[:-1]
            and abs(actual.confidence - expected.confidence) < 1e-8
        )
