"""Incrementally update stored credits, recomputing only the rows affected by edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from creditroll.functions.categories import Category
from creditroll.incremental.edits import is_delete, get_latest_edits
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.reshape import union_by_name
from creditroll.operators.sieves import KeyBloomFilter
from creditroll.plans.credits import build_distinct_credits, build_matched_credits
from creditroll.plans.linking import cast_titles
from creditroll.sources.parquet import store
from creditroll.sources.upserts import UpsertTable
from creditroll.sources.workspace import materialize

CREDIT_KEY = ["nconst", "tconst"]
_TITLE_ATTRIBUTES = ("iType", "iYear", "isAdult")


def credit_changes(
    credits: DataFrame,
    titles: DataFrame,
    name_changes: DataFrame,
    title_changes: DataFrame,
) -> DataFrame:
    """Return the inserts, deletes and updates (``action``) that apply the edits to the distinct credits.

    ``titles`` are the typed titles the credits were built from. Credits of edited people are rebuilt from their
    title lists; all other credits can only change through a title edit. Delete rows contain the old attributes.
    """
    edited_people = get_latest_edits(name_changes, "nconst").select(
        "nconst", "knownForTitles", "change_type"
    )
    edited_people = materialize(edited_people, "people")
    edited_titles = materialize(_edited_titles(title_changes), "titles")
    current_titles = union_by_name(
        [titles.join(edited_titles, "tconst", "left_anti"), edited_titles]
    )

    old_credits = _pack_attributes(credits, CREDIT_KEY, "before")
    rebuilt_credits = _pack_attributes(
        build_distinct_credits(edited_people.filter(~is_delete()), current_titles),
        CREDIT_KEY,
        "after",
    )
    person_diff = old_credits.join(edited_people, "nconst", "left_semi").join(
        rebuilt_credits, CREDIT_KEY, "full"
    )
    title_diff = skew_aware_join(
        old_credits, _pack_attributes(edited_titles, ["tconst"], "after"), "tconst"
    ).join(edited_people, "nconst", "left_anti")

    action = (
        when(isnull("before"), "insert")
        .when(isnull("after"), "delete")
        .otherwise("update")
    )
    return (
        union_by_name([person_diff, title_diff])
        .filter(~col("before").eqNullSafe(col("after")))
        .withColumn("shown", coalesce("after", "before"))
        .select(*CREDIT_KEY, action.alias("action"), "shown.*")
    )


def init_credits_table(table: UpsertTable, credits: DataFrame) -> None:
    """Initialize a table of distinct credits that the output of ``credit_changes`` can be upserted into directly."""
    table.create(credits.withColumn("action", lit("insert")))


def read_active_credits(
    table: UpsertTable,
    version: int | None = None,
    key_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Read the non-deleted credits, optionally pruned by a Bloom filter."""
    return (
        table.read(version, key_filter).filter(col("action") != "delete").drop("action")
    )


def reload_category(
    path: str, category: Category, people: DataFrame, titles: DataFrame
) -> None:
    """Rebuild one category partition of the credits at ``path``, leaving the other partitions unchanged.

    Writes directly to the partition directory, as dynamic partition overwrite keeps stale rows if it is now empty.
    """
    store(
        build_matched_credits(people, titles.filter(category.matches)),
        f"{path}/category={category.name}",
    )


def _edited_titles(title_changes: DataFrame) -> DataFrame:
    """Return each edited title's latest state. Deleted titles keep their credits, with null attributes like unknown titles."""
    latest = cast_titles(get_latest_edits(title_changes, "tconst"), "change_type")
    return latest.select(
        "tconst",
        *[when(~is_delete(), col(name)).alias(name) for name in _TITLE_ATTRIBUTES],
    )


def _pack_attributes(df: DataFrame, keys: list[str], struct_name: str) -> DataFrame:
    """Pack the title attributes into a struct, which after an outer join is null only for unmatched rows."""
    return df.select(*keys, struct(*_TITLE_ATTRIBUTES).alias(struct_name))
