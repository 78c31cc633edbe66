"""Entry points for running the incremental jobs on a catalog directory.

Tables are written to ``output_dir``, or to a shared temporary directory by default. Existing tables are reused.
"""

from pyspark.sql import DataFrame, SparkSession

from creditroll.functions.categories import MOVIES, Category
from creditroll.incremental import credits, edits, history, records
from creditroll.incremental.catalog import IncrementalCatalog
from creditroll.jobs import outputs
from creditroll.jobs.ingest import store_category_credits
from creditroll.jobs.outputs import Outputs
from creditroll.plans.credits import build_distinct_credits
from creditroll.plans.linking import link_titles, cast_titles
from creditroll.sources.catalog import Catalog
from creditroll.sources.parquet import read_table


def people_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the people table, merge edits in batches, and return the updated table."""
    catalog = Catalog(spark, data_dir)
    table = Outputs.at(spark, output_dir).upsert_table("current_people", ["nconst"])
    edits.init_table(table, catalog.names)
    return records.merge_people(table, catalog.name_changes)


def titles_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the linked titles table, merge raw edits in batches, and return each title with its status."""
    catalog = Catalog(spark, data_dir)
    table = Outputs.at(spark, output_dir).upsert_table("current_titles", ["tconst"])
    edits.init_table(table, link_titles(catalog.titles, catalog.title_crosswalk))
    return records.merge_titles(table, catalog.title_changes, catalog.title_crosswalk)


def credits_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the credits table, apply person and title edits, and return the changed rows."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir)
    titles = cast_titles(catalog.titles)
    table = out.upsert_table("current_credits", credits.CREDIT_KEY)
    credits.init_credits_table(table, build_distinct_credits(catalog.names, titles))
    changes = credits.credit_changes(
        credits.read_active_credits(table),
        titles,
        catalog.name_changes,
        catalog.title_changes,
    )
    return table.upsert(changes).select(*changes.columns)


def catalog_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply both edit logs to the catalog tables, republish the reports, and return the profession report."""
    catalog = Catalog(spark, data_dir)
    incremental_catalog = IncrementalCatalog(
        Outputs.at(spark, output_dir).within("live"), catalog.people_crosswalk
    )
    incremental_catalog.start(catalog.names, catalog.titles)
    return incremental_catalog.catch_up(catalog.name_changes, catalog.title_changes)


def category_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: Category = MOVIES,
) -> DataFrame:
    """Write credits partitioned by category, rebuild one partition from edited titles, and return the full table."""
    catalog = Catalog(spark, data_dir)
    out = Outputs.at(spark, output_dir).within("reloaded")
    path = out.path(outputs.CATEGORY_CREDITS)
    stored_credits = store_category_credits(
        catalog.names, cast_titles(catalog.titles), out
    )
    updated_titles = cast_titles(
        edits.apply_edits(catalog.titles, catalog.title_changes, "tconst")
    )
    credits.reload_category(path, category, catalog.names, updated_titles)
    return read_table(spark, path, stored_credits.schema).select(
        "category", "nconst", "tconst", "iYear"
    )


def profession_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each person's profession list as validity periods."""
    catalog = Catalog(spark, data_dir)
    periods = history.field_history(
        catalog.names, catalog.name_changes, "nconst", "primaryProfession"
    )
    return Outputs.at(spark, output_dir).store("profession_history", periods)


def profession_daily_headcount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profession history and return the daily headcount changes per profession."""
    return history.daily_headcounts(profession_history(spark, data_dir, output_dir))
