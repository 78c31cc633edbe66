"""The bridge table between people and their professions, and external id coverage per profession."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from creditroll.functions.aggregates import count_distinct_if
from creditroll.functions.lists import valid_tokens
from creditroll.functions.numbers import percent
from creditroll.operators.reshape import explode_delimited
from creditroll.schemas import MISSING, PROFESSION, PROFESSIONS


def filter_missing_profession(people: DataFrame) -> DataFrame:
    """Return people whose entire profession field equals the missing-value marker. Nulls do not match."""
    return people.filter(col("primaryProfession") == MISSING)


def explode_professions(people: DataFrame, *keep: str) -> DataFrame:
    """Explode each person's profession list, keeping duplicates. A null list yields one null token."""
    return explode_delimited(
        people.select("nconst", "primaryProfession", *keep),
        "primaryProfession",
        PROFESSION,
    )


def explode_valid_professions(df: DataFrame) -> DataFrame:
    """Explode ``primaryProfession`` into distinct professions, excluding empty tokens, missing markers and nulls."""
    return df.withColumn(PROFESSION, explode(valid_tokens("primaryProfession"))).drop(
        "primaryProfession"
    )


def build_professions(linked_people: DataFrame) -> DataFrame:
    """Build the professions table: one row per profession token, with the person's external ids."""
    return explode_professions(linked_people, "QID").select(*PROFESSIONS.names)


def compute_link_coverage(professions: DataFrame) -> DataFrame:
    """Count tokens (``n``) and distinct linked people (``nQID``) per profession, with their ratio as a percentage."""
    counts = professions.groupBy(PROFESSION).agg(
        count("*").alias("n"),
        count_distinct_if(col("QID").isNotNull(), col("nconst")).alias("nQID"),
    )
    return counts.withColumn("per_nQID", percent("nQID", "n", digits=2))
