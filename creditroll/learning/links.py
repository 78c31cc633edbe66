"""Predict which people are likely to have an external id."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, avg, col, lit, substring_index

from creditroll.learning.holdout import is_train, subset
from creditroll.learning.traits import trait, with_career_traits, with_features
from creditroll.plans.linking import mark_linked
from creditroll.sources.workspace import materialize


def predict_links(
    names: DataFrame, titles: DataFrame, people_crosswalk: DataFrame
) -> DataFrame:
    """Return each person's ``linked`` flag and the link ``probability`` predicted from only their record and titles.

    An unlinked person with a high probability most likely has an id that is missing from the crosswalk. The model
    is a logistic regression, so its probabilities need no further calibration.
    """
    main_profession = trait("profession", substring_index("primaryProfession", ",", 1))
    people = mark_linked(
        with_career_traits(names, titles), people_crosswalk, "nconst"
    ).withColumns(
        {
            "subset": subset("nconst", "linked"),
            "traits": array_append("traits", main_profession),
        }
    )
    output_cols = ["nconst", "subset", "linked"]
    people = with_features(materialize(people.select(*output_cols, "traits"), "people"))

    train_df = people.filter(is_train()).withColumn(
        "label", col("linked").cast("double")
    )
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return people.select(
            *output_cols,
            lit(0.5 if positive_rate is None else positive_rate).alias("probability")
        )

    model = LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=20, tol=1e-4
    ).fit(train_df)
    return model.transform(people).select(
        *output_cols, vector_to_array("probability")[1].alias("probability")
    )
