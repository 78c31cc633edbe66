"""Test that the number of credits per task stays bounded in the category rollup."""

from creditroll.plans import credits
from creditroll.plans.queries import person_credits
from tests.scaling.tasks import assert_task_count_scales_with_people


def test_category_rollup_task_count_scales_with_people(spark, tmp_path):
    def build_rollup(session, data_dir):
        return credits.roll_up_people(
            credits.route_credits(person_credits(session, data_dir))
        )

    assert_task_count_scales_with_people(spark, tmp_path, build_rollup)
