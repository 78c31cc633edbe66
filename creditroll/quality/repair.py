"""Repair issues found by the quality checks: malformed ids, and empty, duplicate and dangling list tokens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    posexplode,
    sort_array,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from creditroll.functions.lists import marker_to_null, tokens
from creditroll.jobs.outputs import Outputs
from creditroll.operators.joins import skew_aware_join, sample_for_hot_keys
from creditroll.operators.reshape import union_by_name, union_with_source_label
from creditroll.plans.linking import attach_external_ids
from creditroll.schemas import MISSING
from creditroll.session import run_concurrently
from creditroll.sources import files
from creditroll.sources.catalog import Catalog
from creditroll.sources.workspace import materialize

LOG_TABLE = "repair_log"
_PROFESSIONS, _TITLES = _LISTS = ("primaryProfession", "knownForTitles")


def write_repaired_catalog(catalog: Catalog, out: Outputs) -> DataFrame:
    """Overwrite the repaired catalog and its log, and return each person's lists, ids and ``dropped_tokens``.

    Titles are copied unchanged so that the output is a complete catalog folder that the reports can run on. The log
    has ``table_name, record_id, column_name, position, old_value, new_value, reason`` for each value that changed.
    """
    if files.to_absolute_uri(out.spark, out.folder) == files.to_absolute_uri(
        out.spark, catalog.folder
    ):
        raise ValueError(f"The repair would replace its own input in {out.folder}.")
    title_ids = catalog.titles.select("tconst")
    validated_tokens, person_fixes, title_fixes = run_concurrently(
        out.spark,
        lambda: materialize(validate_tokens(catalog.names, title_ids), "tokens"),
        lambda: materialize(
            normalize_crosswalk_ids(
                catalog.people_crosswalk, catalog.names.select("nconst")
            ),
            "people-ids",
        ),
        lambda: materialize(
            normalize_crosswalk_ids(catalog.title_crosswalk, title_ids), "title-ids"
        ),
    )

    def write_crosswalk(name: str, fixes: DataFrame) -> DataFrame:
        return out.store(
            f"{name}.parquet",
            fixes.select(coalesce("respelled", "imdb").alias("imdb"), "QID"),
        )

    repair_log = union_with_source_label(
        "table_name",
        name_basics=validated_tokens.filter(isnotnull("reason")).withColumnRenamed(
            "nconst", "record_id"
        ),
        xwalk_people=_build_id_repair_log(person_fixes),
        xwalk_titles=_build_id_repair_log(title_fixes),
    )
    people, crosswalk, repair_log, *_ = run_concurrently(
        out.spark,
        lambda: out.store(
            "name_basics.parquet", _with_repaired_lists(catalog.names, validated_tokens)
        ),
        lambda: write_crosswalk("xwalk_people", person_fixes),
        lambda: out.store(LOG_TABLE, repair_log),
        lambda: write_crosswalk("xwalk_titles", title_fixes),
        lambda: out.store("title_basics.parquet", catalog.titles),
    )
    dropped_counts = (
        repair_log.filter(isnull("new_value"))
        .groupBy(col("record_id").alias("nconst"))
        .count()
    )
    enriched = attach_external_ids(people, crosswalk, "nconst").join(
        dropped_counts, "nconst", "left"
    )
    return enriched.select(
        "nconst", *_LISTS, "QID", zeroifnull("count").alias("dropped_tokens")
    )


def validate_tokens(names: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Return each token of both lists with its ``new_value`` (null if dropped) and the ``reason`` for any change."""
    old_value = col("old_value")
    new_value = col("new_value")
    trimmed = col("trimmed")
    professions = _explode_list_tokens(names, _PROFESSIONS).withColumn(
        "new_value", lower(trimmed)
    )
    title_tokens = _explode_list_tokens(names, _TITLES)
    id_lookup = _resolve_id_variants(
        title_tokens.select("trimmed"), lower(trimmed), title_ids
    ).toDF("trimmed", "new_value")
    titles = skew_aware_join(
        title_tokens,
        id_lookup,
        "trimmed",
        "left",
        _explode_list_tokens(sample_for_hot_keys(names), _TITLES),
    )

    first_position = F.min("position").over(
        Window.partitionBy("nconst", "column_name", "new_value")
    )
    is_duplicate = col("position") > col("first")
    reason = (
        when(trimmed.isNull(), "empty")
        .when(new_value.isNull(), "dangling")
        .when(is_duplicate, "repeated")
        .when(new_value != trimmed, "wrong_case")
        .when(new_value != old_value, "padded")
    )
    return (
        union_by_name([professions, titles])
        .withColumn("first", first_position)
        .withColumns({"new_value": when(~is_duplicate, new_value), "reason": reason})
        .drop("trimmed", "first")
    )


def normalize_crosswalk_ids(crosswalk: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Add ``respelled``: the valid id an unknown ``imdb`` matches after lowercasing and removing spaces and slashes."""
    id_lookup = _resolve_id_variants(
        crosswalk.select("imdb"), translate(lower("imdb"), " /", ""), valid_ids
    ).toDF("imdb", "respelled")
    return skew_aware_join(
        crosswalk, id_lookup.filter(col("imdb") != col("respelled")), "imdb", "left"
    )


def _explode_list_tokens(names: DataFrame, column: str) -> DataFrame:
    exploded = posexplode(tokens(marker_to_null(column))).alias("position", "old_value")
    trimmed = when(~trim("old_value").isin("", MISSING), trim("old_value"))
    return names.select(
        "nconst", lit(column).alias("column_name"), exploded
    ).withColumn("trimmed", trimmed)


def _resolve_id_variants(
    raw_ids: DataFrame, normalized_id: Column, valid_ids: DataFrame
) -> DataFrame:
    """Map each distinct raw id to a valid id by exact match, then by ``normalized_id``; null if neither matches."""
    [column] = raw_ids.columns
    with_exact = raw_ids.distinct().join(
        valid_ids.toDF("exact"), col(column) == col("exact"), "left"
    )
    with_variant = with_exact.join(
        valid_ids.toDF("variant"), normalized_id == col("variant"), "left"
    )
    return materialize(
        with_variant.select(column, coalesce("exact", "variant").alias("known")),
        "spellings",
    )


def _with_repaired_lists(names: DataFrame, validated_tokens: DataFrame) -> DataFrame:
    def rebuild_list(column: str) -> Column:
        is_retained = (col("column_name") == column) & isnotnull("new_value")
        sorted_tokens = sort_array(
            collect_list(when(is_retained, struct("position", "new_value")))
        )
        return nullif(array_join(sorted_tokens["new_value"], ","), lit("")).alias(
            column
        )

    repaired_lists = validated_tokens.groupBy("nconst").agg(
        struct(*map(rebuild_list, _LISTS)).alias("mended")
    )
    updates = {
        name: when(isnotnull(name), coalesce(col("mended")[name], lit(MISSING)))
        for name in _LISTS
    }
    return (
        names.join(repaired_lists, "nconst", "left")
        .withColumns(updates)
        .select(*names.columns)
    )


def _build_id_repair_log(fixes: DataFrame) -> DataFrame:
    """Build log rows for repaired crosswalk ids, using the external id as ``record_id``."""
    return fixes.filter(isnotnull("respelled")).select(
        col("QID").alias("record_id"),
        lit("imdb").alias("column_name"),
        col("imdb").alias("old_value"),
        col("respelled").alias("new_value"),
        lit("misspelled").alias("reason"),
    )
