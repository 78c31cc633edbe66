"""Predict a title's release year from its credited people's birth years and their other titles' release years."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from creditroll.functions.numbers import to_int
from creditroll.learning.holdout import is_train, subset
from creditroll.plans.credits import listings, get_referenced_title_ids
from creditroll.plans.linking import cast_titles
from creditroll.sources.workspace import materialize

# A birth year more than this many years before the lower release-year quantile is treated as a data entry error.
_MAX_LIFESPAN_YEARS = 100


def predict_years(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each referenced title's ``iYear``, if known, and its ``predicted_year``.

    To avoid target leakage, a title's features exclude its own year and use release years from training titles only.
    """
    titles_df = cast_titles(titles).join(
        get_referenced_title_ids(names), "tconst", "left_semi"
    )
    titles_df = materialize(
        titles_df.select("tconst", subset("tconst", "iYear").alias("subset"), "iYear"),
        "titles",
    )
    year_stats = [
        F.min("iYear"),
        F.max("iYear"),
        percentile_approx("iYear", [0.002, 0.5, 0.998]),
    ]
    min_year, max_year, quantiles = (
        titles_df.filter(is_train()).agg(*year_stats).first()
    )
    if min_year is None:
        return titles_df.withColumn("predicted_year", lit(None).cast("double"))

    # Centre years on the median and clip them to the outer quantiles so that outliers cannot distort the fit.
    lower, median, upper = map(float, quantiles)
    labelled = titles_df.withColumn(
        "label", when(is_train(), _clamp(col("iYear"), lower, upper) - median)
    )
    birth_year = to_int("birthYear")
    people = names.withColumn(
        "born",
        when(
            birth_year.between(lower - _MAX_LIFESPAN_YEARS, upper), birth_year - median
        ),
    )
    features_df = materialize(
        _aggregate_year_signals(listings(people, labelled, "born")), "evidence"
    )
    features_df = features_df.withColumn("features", _build_features())

    model = LinearRegression(regParam=1e-3, solver="normal").fit(
        features_df.filter(is_train())
    )
    predicted_year = _clamp(
        col("prediction") + median, float(min_year), float(max_year)
    )
    return model.transform(features_df).select(
        *titles_df.columns, predicted_year.alias("predicted_year")
    )


def _aggregate_year_signals(labelled_listings: DataFrame) -> DataFrame:
    """Return, per title, the median and mean of its people's leave-one-out career years, and their mean birth year."""
    person_window = Window.partitionBy("nconst")
    other_year_sum = F.sum("label").over(person_window) - zeroifnull("label")
    other_title_count = count("label").over(person_window) - isnotnull("label").cast(
        "int"
    )
    return (
        labelled_listings.withColumn(
            "career", try_divide(other_year_sum, other_title_count)
        )
        .groupBy("tconst", "subset", "iYear", "label")
        .agg(
            percentile_approx("career", 0.5, 100).alias("median_career"),
            avg("career").alias("mean_career"),
            avg("born").alias("born"),
        )
    )


def _build_features() -> Column:
    """Build a vector of signals and non-null indicators. Birth year gets its own weight when it is the only signal."""
    career_year = col("mean_career")
    birth_year = col("born")
    signals = [
        career_year,
        col("median_career") - career_year,
        birth_year - career_year,
        when(career_year.isNull(), birth_year),
    ]
    return array_to_vector(
        array(
            *map(zeroifnull, signals),
            *[s.isNotNull().cast("double") for s in signals[1:]]
        )
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
