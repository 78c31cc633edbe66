"""Referential integrity checks and duplicate detection for ids and records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from creditroll.functions.lists import marker_to_null
from creditroll.functions.numbers import to_int
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.reshape import union_with_source_label
from creditroll.plans.credits import distinct_mentions, mentions
from creditroll.sources.workspace import materialize


def find_dangling_titles(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Find unmatched title references, and the title id that each matches once trimmed and lowercased, if any."""
    title_ids = titles.select("tconst")
    unmatched = skew_aware_join(mentions(names), title_ids, "tconst", "left_anti")
    token_stats = unmatched.groupBy(col("tconst").alias("token")).agg(
        count("*").alias("mentions"),
        count_distinct("nconst").alias("people"),
        F.min("nconst").alias("first_nconst"),
    )
    return _lookup_id(token_stats, lower(trim("token")), title_ids, "repaired_tconst")


def find_orphan_ids(
    crosswalk: DataFrame, valid_ids: DataFrame, other_entity_ids: DataFrame
) -> DataFrame:
    """Find crosswalk ids missing from ``valid_ids``, with the likely reason. Both id tables must have one column."""
    id_stats = (
        crosswalk.filter(isnotnull("imdb"))
        .groupBy("imdb")
        .agg(count("*").alias("row_count"), count_distinct("QID").alias("qids"))
    )
    orphans = id_stats.join(valid_ids.toDF("imdb"), "imdb", "left_anti")
    enriched = _lookup_id(orphans, col("imdb"), other_entity_ids, "other_kind")
    enriched = _lookup_id(
        enriched, translate(lower("imdb"), " /", ""), valid_ids, "respelled"
    )
    reason = when(isnotnull("other_kind"), "wrong_kind").when(
        isnotnull("respelled"), "misspelled"
    )
    return enriched.select(
        *orphans.columns, reason.otherwise("unknown").alias("reason")
    )


def shared_ids(people_crosswalk: DataFrame, title_crosswalk: DataFrame) -> DataFrame:
    """Find external ids mapped to two or more catalog ids, within one crosswalk or across both."""
    mappings = (
        union_with_source_label(
            "crosswalk", people=people_crosswalk, titles=title_crosswalk
        )
        .dropna()
        .distinct()
    )
    id_stats = mappings.groupBy("QID").agg(
        count_if(col("crosswalk") == "people").alias("people"),
        count_if(col("crosswalk") == "titles").alias("titles"),
        F.min("imdb").alias("first_imdb"),
        F.max("imdb").alias("last_imdb"),
    )
    return id_stats.filter(col("people") + col("titles") >= 2)


def find_duplicate_names_per_title(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Count people who share a title and name, ignoring case and extra spaces. Groups are never expanded into pairs."""
    name_key = regexp_replace(trim(lower(marker_to_null("primaryName"))), " {2,}", " ")
    people = names.withColumns({"name_key": name_key, "born": to_int("birthYear")})
    groups = (
        distinct_mentions(people, "name_key", "born")
        .groupBy("name_key", "tconst")
        .agg(
            count("*").alias("people"),
            F.min("nconst").alias("first_nconst"),
            F.max("nconst").alias("last_nconst"),
            count_distinct("born").alias("birth_years"),
        )
    )
    duplicates = materialize(groups.filter(col("people") >= 2), "namesakes").filter(
        col("name_key") != ""
    )
    return skew_aware_join(
        duplicates, titles.select("tconst"), "tconst", "left_semi"
    ).select(*groups.columns)


def _lookup_id(
    df: DataFrame, join_key: Column, ids: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, set to ``join_key`` if it is in ``ids`` and null otherwise. ``ids`` must be unique."""
    return df.join(ids.toDF(output_column), join_key == col(output_column), "left")
