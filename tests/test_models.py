"""Evaluate the models on held-out rows, and check that they handle dirty input and have no target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from freehold.crosscheck import expand_references
from freehold.models import learning, queries
from freehold.models.forecast import (
    DAMPING_CANDIDATES,
    select_best_damping,
    forecast_year,
)
from freehold.models.homes import (
    estimate_sizes,
    predict_quick_deal_probability,
    predict_home_prices,
)
from freehold.star.records import read_deals, read_homes
from tests.compare import assert_matches_sql, run_sql
from tests.rows import listing, transaction, values, write_tables

# Maps each model to its prediction column and the reference SQL for all its other columns.
SCORED_ROWS = {
    "sale_price_model": (
        "predicted_price",
        """SELECT deal.stg_id, property_id, deal.currency_code, sale_price_local AS sale_price,
                  property_id % 5 = 0 AS held_out
           FROM $valid_deals AS deal JOIN $first_listings USING (property_id)
           WHERE transaction_type = 'Sale' AND deal.currency_code <> '' AND size_sqm > 0""",
    ),
    "impute_missing_sizes": (
        "estimated_size",
        """SELECT property_id, if(size_sqm > 0, size_sqm, NULL) AS size_sqm,
                  (size_sqm > 0 AND property_id % 5 = 0) IS TRUE AS held_out
           FROM $first_listings""",
    ),
    "quick_deal_model": (
        "probability",
        """SELECT property_id, (closed_on - listing_date <= 90) IS TRUE AS closed_in_90_days,
                  year(listing_date) = 2025 AS held_out
           FROM $listing_spells WHERE listing_date <= DATE '2025-09-30'""",
    ),
}


def median_log_error(predicted, actual) -> float:
    return float(np.median(np.abs(np.log(predicted / actual))))


@pytest.mark.parametrize("name", SCORED_ROWS)
def test_every_dirty_row_gets_a_valid_prediction(spark, messy_dir, name):
    prediction_col, sql = SCORED_ROWS[name]
    result_df = getattr(queries, name)(spark, messy_dir)
    assert_matches_sql(
        result_df.drop(prediction_col), expand_references(sql), messy_dir
    )
    assert all(
        0 < value < (1 if prediction_col == "probability" else np.inf)
        for value in values(result_df, prediction_col)
    )


def test_price_model_outperforms_median_baseline(spark, data_dir):
    scored_pdf = queries.sale_price_model(spark, data_dir).toPandas()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    baseline = holdout_pdf.currency_code.map(
        train_pdf.groupby("currency_code").sale_price.median()
    ).fillna(train_pdf.sale_price.median())
    assert median_log_error(
        holdout_pdf.predicted_price, holdout_pdf.sale_price
    ) <= 0.25 * median_log_error(baseline, holdout_pdf.sale_price)


def test_price_model_distinguishes_high_cardinality_cities_and_similar_currency_codes(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    city_log_prices = rng.normal(12, 1, 3000)
    currency_offsets = {"GBP": 0.0, "GBPX": 4.6, "gbp": -2.0}
    homes = [
        (key, key // 10, rng.choice(list(currency_offsets))) for key in range(30_000)
    ]
    listings = [
        listing(property_id=str(key), city=f"City {city}") for key, city, _ in homes
    ]
    prices = [
        np.exp(city_log_prices[city] + currency_offsets[code] + rng.normal(0, 0.05))
        for _, city, code in homes
    ]
    sales = [
        transaction(
            property_id=str(key), currency_code=code, sale_price_local=f"{price:.2f}"
        )
        for (key, _, code), price in zip(homes, prices, strict=True)
    ]
    scored_df = queries.sale_price_model(
        spark, write_tables(tmp_path, stg_listings=listings, stg_transactions=sales)
    )
    holdout_pdf = scored_df.filter("held_out").toPandas()
    baseline = holdout_pdf.groupby("currency_code").sale_price.transform("median")
    assert median_log_error(
        holdout_pdf.predicted_price, holdout_pdf.sale_price
    ) <= 0.1 * median_log_error(baseline, holdout_pdf.sale_price)


def test_warns_when_fit_does_not_converge(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(learning, "MAX_ITERATIONS", 2)
    with pytest.warns(UserWarning, match="not converged"):
        queries.impute_missing_sizes(spark, messy_dir)


def test_selects_damping_with_lowest_backtest_error(spark):
    def select_damping_for(deals_in_month) -> float:
        rows = [
            ("UK", date(2021 + step // 12, step % 12 + 1, 1), deals_in_month(step))
            for step in range(48)
        ]
        monthly_df = spark.createDataFrame(
            rows, "country_code string, month_start date, actual_deals bigint"
        )
        return select_best_damping(monthly_df, 2024)

    assert select_damping_for(lambda step: 100 + 10 * step) == max(DAMPING_CANDIDATES)
    assert select_damping_for(lambda step: 100 + 10 * min(step, 35)) == min(
        DAMPING_CANDIDATES
    )


def test_size_imputation_outperforms_median_baseline(spark, data_dir):
    scored_pdf = queries.impute_missing_sizes(spark, data_dir).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    baseline = scored_pdf[~scored_pdf.held_out].size_sqm.median()
    assert median_log_error(
        holdout_pdf.estimated_size, holdout_pdf.size_sqm
    ) <= 0.3 * median_log_error(baseline, holdout_pdf.size_sqm)


def test_quick_deal_model_meets_auc_threshold(spark, data_dir):
    holdout_pdf = (
        queries.quick_deal_model(spark, data_dir).filter("held_out").toPandas()
    )
    positive_scores, negative_scores = (
        holdout_pdf.probability[holdout_pdf.closed_in_90_days == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.72


def test_holdout_labels_do_not_leak_into_models(spark, messy_dir):
    deals_df = read_deals(spark, messy_dir)
    homes_df = read_homes(spark, messy_dir)
    holdout_scale = when(col("property_id") % 5 == 0, 3).otherwise(1)
    train_homes_df = homes_df.filter(col("listing_date") < date(2025, 1, 1))
    prediction_pairs = {
        "predicted_price": (
            predict_home_prices(deals_df, homes_df),
            predict_home_prices(
                deals_df.withColumn(
                    "sale_price_local", col("sale_price_local") * holdout_scale
                ),
                homes_df.drop("asking_price"),
            ),
        ),
        "estimated_size": (
            estimate_sizes(homes_df),
            estimate_sizes(
                homes_df.withColumn("size_sqm", col("size_sqm") * holdout_scale)
            ),
        ),
        "probability": (
            predict_quick_deal_probability(deals_df, homes_df),
            predict_quick_deal_probability(
                deals_df.join(train_homes_df, "property_id", "semi"), homes_df
            ),
        ),
    }
    for prediction_col, (original_df, perturbed_df) in prediction_pairs.items():
        key_col = original_df.columns[0]
        assert values(perturbed_df, prediction_col, by=key_col) == pytest.approx(
            values(original_df, prediction_col, by=key_col), rel=1e-4
        )


def test_models_handle_minimal_training_data(spark, tmp_path):
    listings = [listing(property_id="5"), listing(property_id="6", size_sqm=None)]
    input_dir = write_tables(
        tmp_path, stg_listings=listings, stg_transactions=[transaction(property_id="5")]
    )
    assert values(queries.impute_missing_sizes(spark, input_dir), "estimated_size") == [
        None,
        None,
    ]
    assert values(queries.sale_price_model(spark, input_dir), "predicted_price") == [
        1.0
    ]
    assert values(
        queries.property_segments(spark, input_dir), "segment", "distance"
    ) == [(1, 0.0)]
    assert all(
        0 < probability < 1
        for probability in values(
            queries.quick_deal_model(spark, input_dir), "probability"
        )
    )


def get_points_and_segments(spark, input_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    sql = """SELECT property_id, ln(size_sqm), bedrooms, bathrooms, year_built FROM $first_listings
             WHERE size_sqm > 0 AND bedrooms BETWEEN 0 AND 20 AND bathrooms BETWEEN 0 AND 20
               AND year_built BETWEEN 1800 AND 2026"""
    features_pdf = (
        run_sql(expand_references(sql), input_dir)
        .to_pandas()
        .set_index("property_id")
        .sort_index()
    )
    points_pdf = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).fillna(0)
    return (
        points_pdf,
        queries.property_segments(spark, input_dir)
        .toPandas()
        .set_index("property_id")
        .sort_index(),
    )


def test_segments_converge_with_low_within_cluster_variance(spark, data_dir):
    points_pdf, segments_pdf = get_points_and_segments(spark, data_dir)
    centroids = points_pdf.groupby(segments_pdf.segment).mean()
    nearest_segment = (
        np.linalg.norm(
            points_pdf.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (nearest_segment == segments_pdf.segment).mean() >= 0.97
    assert (segments_pdf.distance**2).sum() <= 0.27 * (points_pdf**2).to_numpy().sum()


def test_segment_distances_are_measured_to_exact_centroids(spark, messy_dir):
    points_pdf, segments_pdf = get_points_and_segments(spark, messy_dir)
    assert list(segments_pdf.index) == list(points_pdf.index)
    expected = np.linalg.norm(
        points_pdf - points_pdf.groupby(segments_pdf.segment).transform("mean"), axis=1
    )
    assert list(segments_pdf.distance) == pytest.approx(list(expected), abs=1e-9)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    sql = "SELECT country_code, month_start, count(*) AS deals FROM $valid_deals GROUP BY ALL"
    deal_counts = {
        (row["country_code"], row["month_start"]): row["deals"]
        for row in run_sql(expand_references(sql), data_dir).to_pylist()
    }
    rows = queries.monthly_deal_forecast(spark, data_dir).collect()
    assert len(rows) == 5 * 12 and all(
        row.actual_deals == deal_counts.get(row[:2], 0) for row in rows
    )
    naive_error = sum(
        abs(
            row.actual_deals
            - deal_counts.get((row.country_code, row.month_start.replace(year=2024)), 0)
        )
        for row in rows
    )
    assert (
        sum(abs(row.actual_deals - row.forecast_deals) for row in rows)
        < 0.8 * naive_error
    )


def test_forecast_requires_two_years_of_history_and_has_no_lookahead(spark):
    months = [date(2022 + offset // 12, offset % 12 + 1, 15) for offset in range(36)]
    history = {
        "steady": months * 4,
        "short": months[:23],
        "ended": months[:24],
        "": months,
        None: months,
    }
    rows = [(country, day) for country, days in history.items() for day in days]
    forecasts = [
        forecast_year(
            spark.createDataFrame(
                input_rows, "country_code string, transaction_date date"
            )
        )
        for input_rows in (
            rows,
            rows + [("steady", date(2025, 1, 5))] * 50 + [("short", date(2025, 1, 5))],
        )
    ]
    history_only, with_future_data = (
        values(forecast_df, "country_code", "month_start", "forecast_deals")
        for forecast_df in forecasts
    )
    assert history_only == with_future_data
    assert [row[:2] for row in history_only] == [
        (country, date(2025, month, 1))
        for country in ("ended", "steady")
        for month in range(1, 13)
    ]
    assert all(0 <= row[2] < 0.5 for row in history_only[:12]) and all(
        3.5 < row[2] < 4.5 for row in history_only[12:]
    )
