"""Tests for the models, using held-out data and injected anomalies."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterworks.models.anomalies import compute_anomaly_scores
from meterworks.models.bill_forecast import forecast_bills
from meterworks.models.regression import fit_median_regression
from meterworks.models.seasonality import fit_seasonal_baselines
from meterworks.models.usage_forecast import forecast_week
from meterworks.operators.billing import compute_net_bills
from meterworks.queries import leaks_sql, models, models_sql
from tests.compare import collect_sorted_rows, run_sql, stored_plans
from tests.tables import (
    RUN_TIME,
    bill_row,
    fact_row,
    make_facts_df,
    make_inputs,
    january,
)


def make_net_bills(spark, rows):
    return compute_net_bills(make_inputs(spark, billing_reads=rows)["billing_reads"])


def error_ratio(forecast_df, agg_func):
    return forecast_df.selectExpr(
        f"{agg_func}(abs(predicted - actual)) / {agg_func}(abs(baseline - actual))"
    ).first()[0]


def test_median_regression_is_robust_to_outliers(spark):
    df = spark.range(2000).selectExpr(
        "id / 1000 AS x", "0.2 + 0.5 * id / 1000 + IF(id % 10 = 0, 50, 0) AS y"
    )
    fitted_rows = df.select("x", fit_median_regression(df, ["x"], "y")).collect()
    assert all(
        estimate == pytest.approx(0.2 + 0.5 * x, abs=0.02)
        for x, estimate in fitted_rows
    )


def test_seasonal_fit_matches_least_squares(spark):
    rng = random.Random(1)
    months = [1, 2, 3, 5, 8, 9, 9, 12]
    amounts = [rng.randint(1000, 9000) for _ in months]
    rows = [
        bill_row(1, datetime(2015 + i, month, 5), amounts[i])
        for i, month in enumerate(months)
    ]
    rows += [bill_row(2, datetime(2023, month, 5), 700) for month in range(1, 7)]
    rows += [bill_row(3, datetime(2023, month, 5), 700) for month in range(1, 6)]
    angles = np.array(months) * np.pi / 6
    (intercept, sin_coef, cos_coef), (rss,), *_ = np.linalg.lstsq(
        np.c_[np.ones(8), np.sin(angles), np.cos(angles)], amounts
    )
    seasonal_fit, constant_fit = collect_sorted_rows(
        fit_seasonal_baselines(make_net_bills(spark, rows), month=3, deviations=2)
    )
    assert seasonal_fit[3:7] == pytest.approx(
        (
            intercept,
            np.hypot(sin_coef, cos_coef),
            np.sqrt(rss / 8),
            intercept + sin_coef,
        )
    )
    assert constant_fit[3:] == pytest.approx((700, 0, 0, 700, 700))


def test_bill_forecast_outperforms_mean_baseline(spark, sample_dir):
    assert error_ratio(models.next_bill_forecast(spark, sample_dir), "avg") < 0.8


def test_bill_forecast_does_not_leak_target_or_future_amounts(spark):
    def get_predictions(factor):
        rows = [
            bill_row(
                meter_id,
                datetime(2023, month, 5),
                100 * meter_id * (month % 5 + 2) * (factor if month >= 11 else 1),
            )
            for meter_id in range(1, 6)
            for month in range(1, 13)
        ]
        forecast_df = forecast_bills(
            make_net_bills(spark, rows).repartition(factor), datetime(2023, 10, 1)
        )
        return collect_sorted_rows(
            forecast_df.where("month(meter_reading_time) <= 11"),
            "meter_id",
            "meter_reading_time",
            "predicted",
        )

    assert get_predictions(1) == get_predictions(7)


def test_usage_forecast_outperforms_mean_baseline(spark, sample_dir):
    assert error_ratio(models.daily_usage_forecast(spark, sample_dir), "median") < 0.85


def test_usage_forecast_learns_weekend_pattern_without_data_leakage(spark):
    def get_predictions(factor):
        rows = [
            fact_row(
                meter_id,
                january(day, 23),
                (20 if day % 7 in (6, 0) else 400) * (factor if day >= 24 else 1),
                86400,
            )
            for meter_id in range(1, 4)
            for day in range(1, 31)
        ]
        return collect_sorted_rows(
            forecast_week(make_facts_df(spark, rows), date(2024, 1, 24)),
            "reading_date",
            "predicted",
        )

    forecast = get_predictions(1)
    assert forecast == get_predictions(9)
    assert len(forecast) == 21
    assert all(
        predicted == pytest.approx(20 if day.weekday() >= 5 else 400, rel=0.05)
        for day, predicted in forecast
    )


def test_load_shape_clusters_are_compact_with_correct_centroid_distances(
    spark, sample_dir
):
    clusters = models.load_shape_clusters(spark, sample_dir).toPandas()
    meters = clusters.merge(
        run_sql(models_sql.MEAN_DAILY_PROFILES, sample_dir).to_pandas(),
        how="outer",
        validate="1:1",
    )
    hourly_means = np.stack(meters.means)
    load_shapes = hourly_means / hourly_means.sum(axis=1, keepdims=True)
    assert set(meters.segment) == {0, 1, 2, 3}
    centroids = np.stack(
        [load_shapes[meters.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(load_shapes[:, None] - centroids, axis=2)
    assert list(meters.peak_hour) == list(hourly_means.argmax(axis=1))
    assert list(meters.distance) == pytest.approx(
        distances[meters.index, meters.segment]
    )
    assert (distances.argmin(axis=1) == meters.segment).mean() >= 0.95
    assert (meters.distance**2).sum() < 0.4 * (
        (load_shapes - load_shapes.mean(axis=0)) ** 2
    ).sum()


def test_detects_injected_anomalies_but_ignores_district_wide_spike(spark):
    rng = random.Random(2)
    anomaly_factors = {(1, 10): 10, (2, 11): 0, (3, 12): 0.1, (4, 15): -1}
    heat_wave_factors = {(meter_id, 17): 5 for meter_id in range(1, 21)}
    rows = [
        fact_row(
            meter_id,
            january(day, 23),
            round(50 * meter_id * rng.uniform(0.8, 1.2) * factor),
            86400,
        )
        for meter_id in range(1, 21)
        for day in range(1, 31)
        for factor in [(anomaly_factors | heat_wave_factors).get((meter_id, day), 1)]
    ]
    anomalies_df = compute_anomaly_scores(make_facts_df(spark, rows)).where(
        "finding != 'normal'"
    )
    assert collect_sorted_rows(
        anomalies_df, "headend_meter_id", F.day("reading_date"), "finding"
    ) == [
        ("1", 10, "surge"),
        ("2", 11, "no_flow"),
        ("3", 12, "drop"),
        ("4", 15, "reverse_flow"),
    ]


def test_anomaly_scoring_handles_irregular_intervals_and_single_meter_district(spark):
    rows = [
        fact_row(
            meter_id,
            january(day, 23),
            500 if day == 17 else 100,
            86400,
            regionalstructuregrouping=f"D{meter_id > 1}",
        )
        for meter_id in range(1, 9)
        for day in range(2, 23)
    ]
    rows += [
        fact_row(2, january(1, 23), 0, 0),
        fact_row(2, january(25, 23), 300, 3 * 86400),
        fact_row(2, january(26), 0, 3600),
    ]
    rows += [
        fact_row(3, january(23, 22), -50, 82800),
        fact_row(4, january(24, 23), 4000, 2 * 86400),
    ]
    scored_rows = compute_anomaly_scores(make_facts_df(spark, rows)).collect()
    assert len(scored_rows) == len(rows) and all(
        row.anomaly_score >= 0 for row in scored_rows
    )
    anomalies = {
        (row.headend_meter_id, row.finding)
        for row in scored_rows
        if row.finding != "normal"
    }
    assert anomalies == {("3", "reverse_flow"), ("4", "surge")}


def test_leak_risk_training_window_is_pushed_down_to_scan(spark, messy_dir):
    with stored_plans(spark) as plans:
        models.leak_risk_model(spark, messy_dir, training_weeks=1)
    assert "GreaterThan(reading_datetime,2024-01-09T22:59:59)" in "".join(plans)


def test_leak_risk_ranks_accounts_with_future_leaks_higher(spark, sample_dir):
    week_ago = RUN_TIME - timedelta(weeks=1)
    ranked_accounts = models.leak_risk_model(spark, sample_dir, week_ago).toPandas()
    alerts = run_sql(leaks_sql.LEAK_ALERT_BACKFILL, sample_dir).to_pandas()
    has_future_leak = ranked_accounts.contractaccount.isin(
        alerts[alerts.run_date > week_ago.date()].contractaccount
    )
    risk_scores = ranked_accounts.risk.to_numpy()
    assert (
        risk_scores[has_future_leak][:, None] > risk_scores[~has_future_leak]
    ).mean() > 0.8
    assert list(ranked_accounts.risk_rank) == list(
        ranked_accounts.risk.rank(method="min", ascending=False)
    )
