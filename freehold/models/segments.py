"""Cluster homes into segments by size, room counts and age."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    ln,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from freehold.models.learning import MAX_ITERATIONS, warn_if_not_converged
from freehold.operators.execution import materialize

# Homes outside these ranges are treated as data entry errors and excluded.
PLAUSIBLE_RANGES = {
    "bedrooms": (0, 20),
    "bathrooms": (0, 20),
    "year_built": (1800, 2026),
}

_FEATURE_COLUMNS = ["log_size", *PLAUSIBLE_RANGES]


def segment_homes(homes: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each valid home's k-means ``segment`` (1-based) and its standardized ``distance`` to the centroid."""
    valid_homes = homes.filter(isnotnull("size_sqm"))
    for column, bounds in PLAUSIBLE_RANGES.items():
        valid_homes = valid_homes.filter(col(column).between(*bounds))
    points = _standardize(
        materialize(
            valid_homes.select(
                "property_id", ln("size_sqm").alias("log_size"), *PLAUSIBLE_RANGES
            )
        )
    )
    features = array_to_vector(array(*_FEATURE_COLUMNS))

    # Deduplicate identical feature vectors into weighted points so that k-means iterates over far fewer rows.
    weighted_points = materialize(
        points.groupBy(*_FEATURE_COLUMNS).agg(count("*").cast("double").alias("homes"))
    )
    if weighted_points.isEmpty():
        return points.select(
            "property_id", lit(1).alias("segment"), lit(0.0).alias("distance")
        )
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="homes",
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        solver="row",
    )
    model = k_means.fit(weighted_points.withColumn("features", features))
    warn_if_not_converged("the segments", model.summary.numIter)

    def assign_segments(df: DataFrame) -> DataFrame:
        return model.transform(df.withColumn("features", features)).withColumn(
            "segment", col("prediction") + 1
        )

    weighted_means = (
        (F.sum(col(feature) * col("homes")) / F.sum("homes")).alias(f"mean_{feature}")
        for feature in _FEATURE_COLUMNS
    )
    # Broadcast the centroids, which have only one row per segment.
    centroids = broadcast(
        assign_segments(weighted_points).groupBy("segment").agg(*weighted_means)
    )
    distance = sqrt(
        reduce(
            add,
            (
                (col(feature) - col(f"mean_{feature}")) ** 2
                for feature in _FEATURE_COLUMNS
            ),
        )
    )
    return (
        assign_segments(points)
        .join(centroids, "segment")
        .select("property_id", "segment", distance.alias("distance"))
    )


def _standardize(points: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. Constant features are set to 0."""
    feature_stats = points.agg(
        *(
            struct(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(
                _FEATURE_COLUMNS, feature_stats, strict=True
            )
        }
    )
