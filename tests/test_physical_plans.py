"""Test the scans and shuffle counts of expensive steps with automatic broadcast joins disabled."""

import re

import pytest

from creditroll.insights.queries import title_link_coverage
from creditroll.operators.joins import sample_for_hot_keys
from creditroll.plans import credits, queries, reports
from creditroll.recipes.rows import television_titles
from creditroll.schemas import CREDITS, PROFESSIONS, PROFILES
from tests.helpers import physical_plan, settings


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def shuffle_keys(df):
    """Return the partitioning keys of each hash shuffle in the physical plan."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", physical_plan(df))
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in shuffles)


def columns_read(df):
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*?)>", physical_plan(df))),
        )
    )


def test_credits_query_prunes_unused_columns(spark, small_dir):
    required_columns = {
        "nconst",
        "knownForTitles",
        "tconst",
        "titleType",
        "startYear",
        "isAdult",
        "imdb",
        "QID",
    }
    assert columns_read(queries.person_credits(spark, small_dir)) == required_columns


def test_histogram_prunes_title_columns_to_key_and_year(spark, small_dir):
    required_columns = {"nconst", "knownForTitles", "tconst", "startYear"}
    assert (
        columns_read(queries.person_decade_histogram(spark, small_dir))
        == required_columns
    )


def test_title_type_filter_is_pushed_down(spark, small_dir):
    assert "PushedFilters: [In(titleType" in physical_plan(
        television_titles(spark, small_dir)
    )


def test_profiles_shuffle_credits_once_by_title_and_once_by_person(small):
    assert shuffle_keys(queries.catalog_profiles(small)) == [
        "imdb",
        "nconst",
        "tconst",
        "tconst",
    ]


def test_category_rollup_shuffles_once_without_expand(spark):
    rollup_df = credits.roll_up_people(
        credits.route_credits(spark.createDataFrame([], CREDITS))
    )
    assert shuffle_keys(rollup_df) == ["nconst"]
    assert "Expand" not in physical_plan(rollup_df)


def test_profession_report_shuffles_each_input_once_and_expands_only_for_subtotals(
    spark,
):
    inputs = [spark.createDataFrame([], schema) for schema in (PROFESSIONS, PROFILES)]
    report_df = reports.build_profession_report(*inputs)
    assert [keys for keys in shuffle_keys(report_df) if "nconst" in keys] == [
        "nconst",
        "nconst",
    ]
    assert physical_plan(report_df).count("Expand") == 1


def test_decade_report_joins_inputs_once(spark):
    inputs = [spark.createDataFrame([], schema) for schema in (PROFESSIONS, PROFILES)]
    plan = physical_plan(reports.build_decade_report(*inputs, decades=[1990, None]))
    assert (plan.count("Join"), plan.count("Scan")) == (1, 2)


def test_no_broadcast_is_planned_above_explode(spark, small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        for df in (
            credits.find_unreferenced_titles(small.titles, small.names),
            title_link_coverage(spark, small.folder),
        ):
            lines = physical_plan(df).splitlines()
            depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
            [explode_index] = [
                index for index, line in enumerate(lines) if "Generate" in line
            ]
            ancestors = [
                lines[n]
                for n in range(explode_index)
                if depths[n] < min(depths[n + 1 : explode_index + 1])
            ]
            assert "Join" in "".join(ancestors) and "BroadcastExchange" not in "".join(
                ancestors
            )


def test_hot_key_sampling_uses_fixed_seed(spark):
    assert re.search(
        r"Sample 0.0, 0.01, false, 0\b",
        physical_plan(sample_for_hot_keys(spark.range(10))),
    )
