"""Test that the number of people per task stays bounded in the genre report."""

from creditroll.insights.queries import genre_decade_report
from tests.scaling.tasks import assert_task_count_scales_with_people


def test_genre_report_task_count_scales_with_people(spark, tmp_path):
    assert_task_count_scales_with_people(spark, tmp_path, genre_decade_report)
