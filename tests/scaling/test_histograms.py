"""Test that the number of decade histograms built per task stays bounded."""

from pyspark.sql.functions import spark_partition_id

from creditroll.operators.sizes import TASK_BYTES_SETTING, estimate_input_bytes
from creditroll.plans.credits import build_distinct_credits
from creditroll.plans.linking import cast_titles
from creditroll.plans.queries import person_decade_histogram
from creditroll.sources.catalog import Catalog
from tests.catalogs import write_catalog_from_title_lists
from tests.helpers import physical_plan, settings
from tests.scaling.tasks import assert_task_count_scales_with_people


def test_histogram_task_count_scales_with_people(spark, tmp_path):
    assert_task_count_scales_with_people(spark, tmp_path, person_decade_histogram)


def test_no_partial_aggregation_before_shuffle_by_person(spark, small_dir):
    post_shuffle, _, pre_shuffle = physical_plan(
        person_decade_histogram(spark, small_dir)
    ).partition("hashpartitioning(nconst")
    assert "HashAggregate" in post_shuffle and "HashAggregate" not in pre_shuffle


def test_partition_size_stays_bounded_with_skewed_title(spark, as_if_large, tmp_path):
    max_partition_sizes = []
    min_tasks = max(32, spark.sparkContext.defaultParallelism + 1)
    for num_tasks in (min_tasks, 4 * min_tasks):
        title_lists = {f"nm{n}": ["tt0", f"tt{n + 1}"] for n in range(100 * num_tasks)}
        catalog = Catalog(
            spark,
            write_catalog_from_title_lists(tmp_path / str(num_tasks), title_lists),
        )
        task_bytes = estimate_input_bytes(catalog.names) // num_tasks
        with settings(
            spark,
            {TASK_BYTES_SETTING: str(task_bytes), "spark.sql.shuffle.partitions": "1"},
        ):
            credits_df = build_distinct_credits(
                catalog.names, cast_titles(catalog.titles)
            )
            partition_sizes = [
                row["count"]
                for row in credits_df.groupBy(spark_partition_id()).count().collect()
            ]
        assert sum(partition_sizes) == 2 * len(title_lists)
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]
