"""Test that the number of decade histograms summed per task stays bounded."""

from creditroll.recipes.totals import decades_per_birth_decade
from tests.scaling.tasks import assert_task_count_scales_with_people


def test_histogram_sum_task_count_scales_with_people(spark, tmp_path):
    assert_task_count_scales_with_people(spark, tmp_path, decades_per_birth_decade)
