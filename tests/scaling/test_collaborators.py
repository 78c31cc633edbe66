"""Test that collaborator counting prunes title subsets that no two people share."""

from creditroll.graph.queries import collaborator_counts
from tests.catalogs import write_catalog_from_title_lists
from tests.helpers import shuffled_rows


def test_unshared_title_pairs_are_not_expanded_into_larger_subsets(spark, tmp_path):
    """Model people as points on a 23x23 grid and titles as lines of eight slopes, so two people share at most one title."""
    grid_size = 23
    points = [(x, y) for x in range(grid_size) for y in range(grid_size)]
    title_lists = {
        f"nm{x}x{y}": {f"tt{slope}x{(y + slope * x) % grid_size}" for slope in range(8)}
        for x, y in points
    }
    with shuffled_rows(spark) as shuffle:
        result = collaborator_counts(
            spark, write_catalog_from_title_lists(tmp_path, title_lists)
        ).collect()
    assert [row.collaborators for row in result] == [8 * (grid_size - 1)] * len(
        title_lists
    )
    assert shuffle.total < 100 * len(title_lists)
