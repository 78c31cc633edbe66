"""Assertion helper for checking that shuffle partition counts scale with the number of people."""

import re

from creditroll.operators.sizes import TASK_BYTES_SETTING
from tests.catalogs import write_catalog_from_title_lists
from tests.helpers import physical_plan, settings


def assert_task_count_scales_with_people(spark, base_dir, query):
    """Assert that 4x the people more than doubles the partition count of every shuffle keyed on nconst."""
    partition_counts = []
    for size in (2_000, 8_000):
        data_dir = write_catalog_from_title_lists(
            base_dir / str(size),
            {f"nm{n}": {f"tt{n}", f"tt{n + 1}"} for n in range(size)},
        )
        with settings(
            spark,
            {TASK_BYTES_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
        ):
            plan = physical_plan(query(spark, data_dir))
        partition_counts.append(
            [
                int(count)
                for count in re.findall(
                    r"hashpartitioning\([^)]*nconst[^)]*, (\d+)\)", plan
                )
            ]
        )
    assert min(partition_counts[1]) > 2 * max(partition_counts[0])
