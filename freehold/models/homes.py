"""Per-home models: sale price, size imputation, and the probability of a quick deal."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    datediff,
    isnotnull,
    lit,
    ln,
    log1p,
    year,
)

from freehold.functions.cleaning import fold
from freehold.functions.parsing import has_text
from freehold.models.learning import (
    clamped_exp,
    home_categorical_features,
    measures,
    predict_amount,
    predict_probability,
    categorical_feature,
)
from freehold.operators.execution import materialize
from freehold.star.records import SALE, with_closing_date, join_homes

# Properties whose id is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def predict_home_prices(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Return a hedonic ``predicted_price`` for each sale of a home of known size, from its listing, currency and year.

    Asking price and commission are excluded to avoid target leakage. A property's sales in the same
    currency and year are averaged into one training example, so frequently traded properties cannot
    dominate the fit. With no training data, every predicted price is 1.
    """
    sales = deals.filter(
        (col("transaction_type") == SALE) & has_text("currency_code")
    ).select(
        "stg_id",
        "property_id",
        "currency_code",
        col("sale_price_local").alias("sale_price"),
        "transaction_date",
    )
    homes_with_size = homes.filter(isnotnull("size_sqm")).drop(
        "stg_id", "currency_code"
    )
    currency = col("currency_code")
    categorical_features = home_categorical_features(
        categorical_feature("currency", currency),
        categorical_feature("market", currency, year("transaction_date")),
    )
    features_df = materialize(
        join_homes(sales, homes_with_size).select(
            *sales.drop("transaction_date").columns,
            (col("property_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            categorical_features.alias("traits"),
            "size_sqm",
        )
    )
    train_groups = features_df.filter(~col("held_out")).groupBy(
        "property_id", "traits", "size_sqm"
    )
    size_features = measures(ln("size_sqm"))
    predictions = predict_amount(
        materialize(
            train_groups.agg(
                avg(ln("sale_price")).alias("label"), size_features.alias("measures")
            )
        ),
        features_df.withColumn("measures", size_features),
        "log_price",
    )
    predicted_price = clamped_exp(coalesce("log_price", lit(0.0))).alias(
        "predicted_price"
    )
    return predictions.select(
        "stg_id",
        "property_id",
        "currency_code",
        "sale_price",
        "held_out",
        predicted_price,
    )


def estimate_sizes(homes: DataFrame) -> DataFrame:
    """Predict each home's ``estimated_size`` from its other fields. It is null only if there is no training data."""
    features_df = materialize(
        homes.select(
            "property_id",
            "size_sqm",
            (isnotnull("size_sqm") & (col("property_id") % HOLDOUT_MODULUS == 0)).alias(
                "held_out"
            ),
            home_categorical_features(
                categorical_feature("layout", fold("property_type"), "bedrooms")
            ).alias("traits"),
            # A numeric room count lets the model extrapolate to unseen layouts.
            measures(log1p(col("bedrooms") + col("bathrooms"))).alias("measures"),
        )
    )
    train_df = features_df.filter(isnotnull("size_sqm") & ~col("held_out")).withColumn(
        "label", ln("size_sqm")
    )
    predictions = predict_amount(train_df, features_df, "log_size")
    return predictions.select(
        "property_id",
        "size_sqm",
        "held_out",
        clamped_exp(col("log_size")).alias("estimated_size"),
    )


def predict_quick_deal_probability(
    deals: DataFrame,
    homes: DataFrame,
    start_date: date = date(2020, 1, 1),
    holdout_start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 9, 30),
) -> DataFrame:
    """Predict the ``probability`` that a home is sold or let within 90 days, using features known at listing time.

    Deal data must extend 90 days past ``end_date``. In addition to the home's categorical features, the
    model uses the asking price premium over similar homes.
    """
    listings = with_closing_date(
        homes.filter(col("listing_date").between(start_date, end_date)), deals
    )
    years_from_cutoff = datediff("listing_date", lit(holdout_start_date)) / 365
    features_df = materialize(
        listings.select(
            "property_id",
            (datediff("closed_on", "listing_date") <= 90)
            .eqNullSafe(True)
            .alias("closed_in_90_days"),
            (col("listing_date") >= holdout_start_date).alias("held_out"),
            home_categorical_features(
                categorical_feature("currency", fold("currency_code"))
            ).alias("traits"),
            measures(ln("size_sqm"), years_from_cutoff).alias("measures"),
            ln("asking_price").alias("label"),
        )
    )
    is_train = ~col("held_out")
    price_predictions = predict_amount(
        features_df.filter(is_train & isnotnull("label")), features_df, "usual"
    )
    # The asinh transform is roughly linear for small premiums and logarithmic beyond about 20%.
    premium_features = measures(asinh(5 * (col("label") - col("usual"))))
    labeled_df = price_predictions.withColumns(
        {"measures": premium_features, "label": col("closed_in_90_days").cast("double")}
    )
    predictions = predict_probability(
        labeled_df.filter(is_train), labeled_df, "probability"
    )
    return predictions.select(
        "property_id", "closed_in_90_days", "held_out", "probability"
    )
