"""Jobs that build or import per-person rollups."""

from pyspark.sql import DataFrame, SparkSession

from creditroll import schemas
from creditroll.jobs.outputs import CATEGORY_PEOPLE, Outputs
from creditroll.plans.credits import roll_up_people
from creditroll.plans.profiles import repair_legacy_rollup
from creditroll.sources.parquet import (
    group_paths_by_label,
    cast_to_schema,
    read_labelled,
    read_recursive,
    widen_schema,
)

CREDIT_FILES = "*.parquet"


def roll_up_folder(spark: SparkSession, credits_dir: str, output_dir: str) -> DataFrame:
    """Aggregate the ``*.parquet`` credit files under ``credits_dir`` to one row per category and person.

    A file's category is inferred from its name or path. Credits stored without a ``QID`` column raise
    ``ValueError``, because all their titles would count as unlinked.
    """
    for category, paths in group_paths_by_label(
        spark, credits_dir, "category", CREDIT_FILES
    ).items():
        if (
            "QID"
            not in spark.read.parquet(
                *paths, recursiveFileLookup=True, pathGlobFilter=CREDIT_FILES
            ).columns
        ):
            raise ValueError(
                f"The {category} credits under {credits_dir} have no QID column."
            )
    return store_rollups(credits_dir, Outputs(spark, output_dir))


def store_rollups(credits_dir: str, out: Outputs) -> DataFrame:
    """Overwrite the rollups from linked credit files, partitioned by category. All categories share one shuffle."""
    raw_df = read_labelled(
        out.spark, credits_dir, widen_schema(schemas.CREDITS), "category", CREDIT_FILES
    )
    credits_df = raw_df.select("category", *cast_to_schema(schemas.CREDITS))
    return out.store(CATEGORY_PEOPLE, roll_up_people(credits_df), ["category"])


def import_legacy_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read and repair a legacy rollup that stores years as floats and missing years as infinities."""
    return repair_legacy_rollup(
        read_recursive(spark, path, widen_schema(schemas.PERSON_ROLLUP))
    )
