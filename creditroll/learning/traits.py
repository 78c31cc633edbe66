"""Represent each person as a bag of string features (traits), which the classifiers count or hash."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    least,
    listagg,
    lit,
    zeroifnull,
)

from creditroll.functions.lists import tokens
from creditroll.functions.numbers import decade_label, to_int
from creditroll.plans.credits import group_by_person, listings
from creditroll.plans.linking import cast_titles

# Feature hashing keeps the model size fixed regardless of the data's cardinality.
NUM_FEATURES = 4096


def trait(name: str, value: Column) -> Column:
    """Format a trait as ``name=value``. A null value becomes a separate trait."""
    return concat_ws("=", lit(name), value.cast("string"))


def with_career_traits(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``traits`` from a person's birth and death years and their titles' count, types, decades and genres."""
    title_traits = concat_ws(
        ",",
        trait("type", col("iType")),
        trait("decade", decade_label("iYear")),
        "genres",
    )
    listings_df = listings(
        names,
        cast_titles(titles, "genres").select("tconst", title_traits.alias("described")),
    )
    careers = group_by_person(listings_df).agg(
        count("*").alias("titles"),
        array_distinct(tokens(listagg("described", ","))).alias("of_titles"),
    )
    person_traits = array(
        trait("titles", least(zeroifnull("titles"), lit(5))),
        trait("born", decade_label(to_int("birthYear"), width=50)),
        trait("dead", to_int("deathYear").isNotNull()),
    )
    traits = concat(person_traits, coalesce("of_titles", array()))
    return names.join(careers, "nconst", "left").select(
        *names.columns, traits.alias("traits")
    )


def with_features(people: DataFrame) -> DataFrame:
    """Add ``features``, a sparse binary vector of each person's hashed ``traits``."""
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(people)
