"""Cluster people by the category distribution of their titles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt

from creditroll.functions.categories import CATEGORIES, Category
from creditroll.plans.credits import listings
from creditroll.session import run_concurrently
from creditroll.sources.workspace import materialize

NUM_RESTARTS = 4


def segment_people(
    names: DataFrame,
    typed_titles: DataFrame,
    k: int = 8,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Return the ``titles`` count, ``segment`` and ``distance`` to the centroid for each person who lists a title.

    There are few distinct category distributions, so k-means is fitted on those, weighted by person count. This
    makes it cheap to run several restarts and keep the lowest-cost model.
    """
    share_cols = [f"{category.name}_share" for category in categories]
    share_aggs = [
        avg(category.matches.cast("int")).alias(share)
        for category, share in zip(categories, share_cols)
    ]
    per_person = (
        listings(names, typed_titles)
        .groupBy("nconst")
        .agg(count("*").alias("titles"), *share_aggs)
    )
    people = materialize(per_person, "people")
    points = materialize(
        people.groupBy(*share_cols).agg(count("*").alias("people")), "mixes"
    )
    if len(points.take(2)) < 2:
        return people.select(
            "nconst", "titles", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    features = array_to_vector(array(*share_cols))
    points = points.withColumn("features", features)
    estimators = [
        KMeans(k=k, seed=seed, weightCol="people", predictionCol="segment")
        for seed in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        names.sparkSession,
        *[lambda kmeans=kmeans: kmeans.fit(points) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    means = [
        (F.sum(col(share) * col("people")) / F.sum("people")).alias(f"mean_{share}")
        for share in share_cols
    ]
    centroids = best_model.transform(points).groupBy("segment").agg(*means)
    clustered = best_model.transform(people.withColumn("features", features)).join(
        broadcast(centroids), "segment"
    )
    distance = sqrt(
        sum((col(share) - col(f"mean_{share}")) ** 2 for share in share_cols)
    )
    return clustered.select("nconst", "titles", "segment", distance.alias("distance"))
