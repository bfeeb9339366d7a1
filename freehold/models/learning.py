"""Linear models over categorical features (``traits``, a string array) and numeric features (``measures``, a vector).

Categorical features are encoded as sparse vectors, with one weight per training category, and fitted with an
iterative solver. Missing or unseen categories contribute nothing, so every row gets a prediction.
"""

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    floor,
    lit,
    signum,
    transform,
    when,
)

from freehold.functions.cleaning import amenity_set, fold
from freehold.functions.parsing import ColumnOrName

MAX_ITERATIONS = 1000

# The largest vocabulary size that CountVectorizer accepts.
_MAX_VOCAB_SIZE = 2**31 - 1

# exp(x) is a finite, positive double whenever abs(x) is at most this value.
_MAX_EXPONENT = 700.0


def categorical_feature(name: str, *values: ColumnOrName) -> Column:
    """Build a ``name=value`` feature token from one value, or a feature cross from several."""
    return concat_ws("=", lit(name), *values)


def home_categorical_features(*extra_features: Column) -> Column:
    """Build a home's categorical features, including ``extra_features``. Size, price and listing date are excluded."""
    features = array(
        categorical_feature("country", fold("country_code")),
        categorical_feature("city", fold("country_code"), fold("city")),
        categorical_feature("type", fold("property_type")),
        categorical_feature("bedrooms", "bedrooms"),
        categorical_feature("bathrooms", "bathrooms"),
        categorical_feature("floors", floor(col("floor_number") / 5)),
        categorical_feature("decade", floor(col("year_built") / 10)),
        *extra_features,
    )
    return concat(
        features,
        transform(
            amenity_set("amenities"),
            lambda amenity: categorical_feature("amenity", amenity),
        ),
    )


def clamped_exp(value: Column) -> Column:
    """Return ``exp(value)``, clamping the exponent so the result is finite and positive. Nulls are preserved."""
    return exp(
        when(F.abs(value) > _MAX_EXPONENT, signum(value) * _MAX_EXPONENT).otherwise(
            value
        )
    )


def warn_if_not_converged(name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"The fit of {name} has not converged after {iterations} iterations.",
            stacklevel=2,
        )


def predict_amount(train_df: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Fit a linear regression on ``train_df`` and add the predicted ``label`` to ``rows`` as column ``name``.

    All training rows are used, with Huber loss limiting the influence of data entry errors. Predictions
    are null if ``train_df`` is empty. ``train_df`` is scanned several times.
    """
    count, min_label, max_label, mean_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label"), avg("label")
    ).first()
    if min_label == max_label:
        return rows.withColumn(name, lit(min_label).cast("double"))
    encoder = _build_feature_pipeline().fit(train_df)
    # Weak regularization, worth a fraction of one training row, shrinks rare categories and barely affects common ones.
    regression = LinearRegression(
        loss="huber",
        regParam=1 / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
        predictionCol=name,
    )
    model = regression.fit(
        encoder.transform(train_df.withColumn("label", col("label") - mean_label))
    )
    warn_if_not_converged(name, model.summary.totalIterations)
    return model.transform(encoder.transform(rows)).select(
        *rows.columns, (col(name) + mean_label).alias(name)
    )


def predict_probability(train_df: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Fit a binary logistic regression on ``train_df`` and add P(``label`` = 1) to ``rows`` as column ``name``."""
    count, positive_count = train_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, count):
        return rows.withColumn(name, lit((positive_count + 1) / (count + 2)))
    encoder = _build_feature_pipeline().fit(train_df)
    regression = LogisticRegression(
        regParam=2 / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        probabilityCol="_chances",
    )
    model = regression.fit(encoder.transform(train_df))
    warn_if_not_converged(name, model.summary.totalIterations)
    return model.transform(encoder.transform(rows)).select(
        *rows.columns, vector_to_array("_chances")[1].alias(name)
    )


def _build_feature_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            CountVectorizer(
                inputCol="traits",
                outputCol="_traits",
                vocabSize=_MAX_VOCAB_SIZE,
                binary=True,
            ),
            VectorAssembler(inputCols=["_traits", "measures"], outputCol="features"),
        ]
    )


def measures(*values: Column) -> Column:
    """Build a numeric feature vector in which each value (0 if null) is followed by a missing-value indicator."""
    pairs = (
        (coalesce(value, lit(0.0)), value.isNull().cast("double")) for value in values
    )
    return array_to_vector(array(*(item for pair in pairs for item in pair)))
