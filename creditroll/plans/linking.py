"""Type casting and external id linking for catalog records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from creditroll.functions.aggregates import concat_distinct
from creditroll.functions.numbers import to_int
from creditroll.schemas import CORE_NAMES


def collapse_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Aggregate to one row per ``imdb`` value, with its external ids sorted and concatenated in ``QID``.

    Equal id sets produce identical strings, so reports can count sets by counting ``QID`` values.
    """
    return crosswalk.groupBy("imdb").agg(concat_distinct("QID").alias("QID"))


def get_external_ids(crosswalk: DataFrame, key: str) -> DataFrame:
    """Return the collapsed ``QID`` for each linked catalog id, with the id column renamed to ``key``."""
    return collapse_crosswalk(
        crosswalk.dropna(subset=["imdb", "QID"])
    ).withColumnRenamed("imdb", key)


def attach_external_ids(
    records: DataFrame, crosswalk: DataFrame, key: str
) -> DataFrame:
    """Add the collapsed ``QID`` to records with a unique ``key``. No records are dropped or duplicated."""
    return records.join(get_external_ids(crosswalk, key), key, "left")


def mark_present(records: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each record's key is in ``keys_df``, which must be distinct."""
    return records.join(
        keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    ).fillna({flag_col: False})


def get_linked_ids(crosswalk: DataFrame, key: str) -> DataFrame:
    """Return the distinct catalog ids that have an external id, in a column named ``key``."""
    return (
        crosswalk.dropna(subset=["imdb", "QID"])
        .select(col("imdb").alias(key))
        .distinct()
    )


def mark_linked(records: DataFrame, crosswalk: DataFrame, key: str) -> DataFrame:
    """Add a ``linked`` flag for records that have an external id. This is cheaper than attaching the ids."""
    return mark_present(records, get_linked_ids(crosswalk, key), "linked")


def cast_titles(titles: DataFrame, *keep: str) -> DataFrame:
    """Cast raw titles to ``tconst, iType, iYear, isAdult``, plus the ``keep`` columns. Invalid numbers become null."""
    return titles.select(
        "tconst",
        col("titleType").alias("iType"),
        to_int("startYear").alias("iYear"),
        to_int("isAdult").alias("isAdult"),
        *keep,
    )


def select_core_people_columns(raw_people: DataFrame) -> DataFrame:
    """Select the raw people columns that the catalog retains."""
    return raw_people.select(*CORE_NAMES.names)


def link_people(raw_people: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return every person with their external ids."""
    return attach_external_ids(
        select_core_people_columns(raw_people), crosswalk, "nconst"
    )


def link_titles(titles: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return every title with typed columns and its external ids."""
    return attach_external_ids(cast_titles(titles), crosswalk, "tconst")
