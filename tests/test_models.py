"""Test model accuracy on held-out data, absence of data leakage, and valid output on edge cases."""

from collections import Counter
from datetime import datetime, time, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.entities import EMPLOYEES, EVENTS, ORDERS
from packhouse.models import customer_value, forecast, outliers, shipping, themes
from packhouse.operators.history import EMPLOYEE_HISTORY, first_versions
from packhouse.queries import models
from packhouse.queries.fulfilment import SHIPPED_ORDERS_SQL
from packhouse.queries.inputs import RUN_TIME, Inputs
from packhouse.queries.kpis import KPI_THROUGHPUT_SQL
from packhouse.queries.models import FIRST_NEW_ORDER_DAY, FORECAST_START
from packhouse.queries.operations import HUB_SCORECARD_SQL
from packhouse.queries.silver import SILVER_ORDERS_SQL
from tests.support import (
    assert_same_rows,
    at,
    day,
    employee,
    event,
    create_df,
    order,
    records,
    run_sql,
    values,
)

HOUR = timedelta(hours=1)


def shipped_orders(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Return the training and test orders, labelled with ``late`` and ``actual_hours``."""
    train_orders, test_orders = [], []
    for row in run_sql(data_dir, SHIPPED_ORDERS_SQL):
        row |= {"late": None, "actual_hours": None}
        if ship_time := row["ship_time"]:
            hours = (ship_time - datetime.combine(row["order_date"], time.min)) / HOUR
            row["late"] = ship_time > datetime.combine(
                row["promised_ship_date"], time.min
            )
            row["actual_hours"] = hours if 0 <= hours <= 720 else None
        (
            train_orders if row["order_date"] < FIRST_NEW_ORDER_DAY else test_orders
        ).append(row)
    return train_orders, test_orders


def only(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def select_non_null_rows(rows: list[dict], *columns: str) -> np.ndarray:
    """Return one float array per column, excluding rows where the first column is null."""
    return np.array(
        [
            [row[name] for name in columns]
            for row in rows
            if row[columns[0]] is not None
        ],
        dtype=float,
    ).T


def test_late_shipment_risk_beats_base_rate(spark, sample_dir):
    late, risk = select_non_null_rows(
        records(models.late_shipment_model(spark, sample_dir)),
        "late",
        "late_probability",
    )
    base_rate = select_non_null_rows(shipped_orders(sample_dir)[0], "late").mean()
    assert len(late) >= 1000
    assert np.mean((risk - late) ** 2) <= 0.8 * np.mean((base_rate - late) ** 2)


def test_predicted_hours_beat_median_baseline(spark, sample_dir):
    actual, predicted = select_non_null_rows(
        records(models.ship_time_model(spark, sample_dir)),
        "actual_hours",
        "predicted_hours",
    )
    median_hours = np.median(
        select_non_null_rows(shipped_orders(sample_dir)[0], "actual_hours")
    )
    assert len(actual) >= 1000
    assert np.mean(abs(predicted - actual)) <= 0.92 * np.mean(
        abs(median_hours - actual)
    )


@pytest.mark.parametrize(
    ("leads", "channels"),
    [(range(8, 21), 1), (range(12, 17), 200)],
    ids=["long_leads", "many_channels"],
)
def test_models_beat_baselines_with_long_lead_times_and_many_channels(
    spark, leads, channels
):
    rng = Random(0)
    orders = []
    shipments = []
    train_labels = []
    channel_hours = [
        330 * rng.lognormvariate(0, 0.3 * (channels > 1)) for _ in range(channels)
    ]
    for order_id in range(4000):
        placed_at = at("01-01") + timedelta(days=order_id % 180)
        channel = rng.randrange(channels)
        lead_days = rng.choice(leads)
        hours = channel_hours[channel] * rng.lognormvariate(0, 0.1)
        dates = {
            "order_date": placed_at.date(),
            "promised_ship_date": placed_at.date() + timedelta(days=lead_days),
        }
        orders.append(order(order_id, order_channel=f"shop {channel}", **dates))
        shipments.append(
            event(order_id, "ship", placed_at + hours * HOUR, order_id=order_id)
        )
        train_labels += [(hours > 24 * lead_days, hours)] * (
            placed_at.date() < FIRST_NEW_ORDER_DAY
        )
    tables, (train_late, train_hours) = (
        create_df(spark, ORDERS, orders),
        create_df(spark, EVENTS, shipments),
    ), np.array(train_labels).T

    late, risk = select_non_null_rows(
        records(shipping.late_shipment_risk(*tables, FIRST_NEW_ORDER_DAY)),
        "late",
        "late_probability",
    )
    assert np.mean((risk - late) ** 2) <= 0.5 * np.mean((train_late.mean() - late) ** 2)
    if channels > 1:
        predictions = records(shipping.hours_to_ship(*tables, FIRST_NEW_ORDER_DAY))
        actual, predicted = select_non_null_rows(
            predictions, "actual_hours", "predicted_hours"
        )
        assert np.mean(abs(predicted - actual)) <= 0.5 * np.mean(
            abs(np.median(train_hours) - actual)
        )


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "highest"),
    [(models.late_shipment_model, 1), (models.ship_time_model, 720)],
)
def test_every_new_order_has_prediction_in_range(spark, request, data, query, highest):
    data_dir = request.getfixturevalue(data)
    predictions_df = query(spark, data_dir)
    *fact_cols, prediction_col = predictions_df.columns
    rows = records(predictions_df)
    assert_same_rows(
        only(rows, *fact_cols), only(shipped_orders(data_dir)[1], *fact_cols)
    )
    assert all(0 <= row[prediction_col] <= highest for row in rows)


@pytest.mark.parametrize("model", [shipping.late_shipment_risk, shipping.hours_to_ship])
def test_predictions_are_independent_of_future_data_and_partitioning(
    spark, odd_dir, model
):
    inputs = Inputs(spark, odd_dir)
    orders_df = inputs.clean(ORDERS)
    events_df = inputs.clean(EVENTS)
    train_events_df = events_df.join(
        orders_df.filter(F.col("order_date") < FIRST_NEW_ORDER_DAY),
        "order_id",
        "left_semi",
    )
    with_future_df = model(orders_df, events_df, FIRST_NEW_ORDER_DAY)
    without_future_df = model(
        orders_df.drop("status").repartition(5), train_events_df, FIRST_NEW_ORDER_DAY
    )
    assert_same_rows(
        with_future_df.drop("late", "actual_hours"),
        without_future_df.drop("late", "actual_hours"),
    )


def test_forecast_beats_recent_mean_without_data_leakage(spark, sample_dir):
    hourly_counts = Counter(
        {
            row["hour"]: row["events_per_hour"]
            for row in run_sql(sample_dir, KPI_THROUGHPUT_SQL)
        }
    )
    rows = values(
        models.throughput_forecast(spark, sample_dir),
        "hour",
        "actual_events",
        "forecast_events",
    )
    hours, actual, predicted = map(list, zip(*rows, strict=True))
    assert hours == [FORECAST_START + HOUR * offset for offset in range(336)]
    assert actual == [hourly_counts[hour] for hour in hours]

    recent_mean = np.mean(
        [hourly_counts[FORECAST_START - HOUR * lag] for lag in range(1, 673)]
    )
    assert np.linalg.norm(np.subtract(predicted, actual)) <= 0.7 * np.linalg.norm(
        recent_mean - np.array(actual)
    )

    train_df = (
        Inputs(spark, sample_dir)
        .clean(EVENTS)
        .filter(F.col("event_time").cast("date") < FORECAST_START.date())
    )
    without_future_df = forecast.forecast_throughput(
        train_df, at("01-01 00:00"), FORECAST_START
    )
    assert [
        count for _, count in values(without_future_df, "hour", "forecast_events")
    ] == predicted


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_forecast_covers_every_hour_with_sparse_or_empty_training_data(
    spark, request, data
):
    predicted = values(
        models.throughput_forecast(spark, request.getfixturevalue(data)),
        "forecast_events",
    )
    assert len(predicted) == 336
    assert all(0 <= count < np.inf for count in predicted)


def compute_squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_value_cluster_inertia_is_close_to_best_kmeans_restart(spark, sample_dir):
    *features, labels = select_non_null_rows(
        records(models.customer_value_clusters(spark, sample_dir)),
        "recency_days",
        "orders",
        "revenue",
        "cluster",
    )
    log_features = np.log1p(features).T
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = compute_squared_distances(points, labels)
    assigned_distances = distances[np.arange(len(points)), labels.astype(int)]

    def compute_kmeans_inertia(seed: int) -> float:
        trial_labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(60):
            trial_labels = compute_squared_distances(points, trial_labels).argmin(
                axis=1
            )
        return compute_squared_distances(points, trial_labels).min(axis=1).sum()

    assert set(labels) == set(range(5))
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 1.05 * min(
        map(compute_kmeans_inertia, range(20))
    )


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_clusters_cover_every_buyer_and_are_independent_of_partitioning(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    rfm_sql = f"""
    SELECT customer_id, greatest(DATE '{RUN_TIME.date()}' - max(order_date), 0) AS recency_days,
           count(*) AS orders, sum(order_value) AS revenue
    FROM ({SILVER_ORDERS_SQL}) GROUP BY customer_id
    """
    clustered_df = models.customer_value_clusters(spark, data_dir)
    assert_same_rows(
        clustered_df.filter("cluster BETWEEN 0 AND 4").drop("cluster"),
        run_sql(data_dir, rfm_sql),
    )
    repartitioned_df = Inputs(spark, data_dir).clean(ORDERS).repartition(5)
    assert_same_rows(
        customer_value.value_clusters(repartitioned_df, RUN_TIME.date()), clustered_df
    )


def create_employee_dimension(spark, rows: list[dict]):
    return first_versions(
        EMPLOYEE_HISTORY, create_df(spark, EMPLOYEES, rows), day("07-01")
    )


def test_injected_outliers_rank_first_despite_normal_volume(spark):
    """Picker 0 (night scans) and packer 20 (ship scans) are outliers. Packers scan three times as often as pickers.

    The two shippers have a rare role but behave normally for it.
    """
    rng, scans = Random(0), []
    roles = {i: "picker" if i < 20 else " Packer" for i in range(40)} | {
        40: "shipper",
        41: "shipper",
    }
    for employee_id, role in roles.items():
        stage = "ship" if employee_id == 20 else role.strip().lower()[:4]
        start_time = at("03-01 20:00" if employee_id == 0 else "03-01 07:00")
        for scan_id in range(rng.randint(55, 65) * (1 if role == "picker" else 3)):
            scanned_at = start_time + timedelta(
                days=scan_id % 10, minutes=rng.randrange(180)
            )
            scans.append(event(scan_id, stage, scanned_at, employee_id=employee_id))
    employees_df = create_employee_dimension(
        spark, [employee(i, role=role) for i, role in roles.items()]
    )

    ranked = (
        outliers.employee_outliers(create_df(spark, EVENTS, scans), employees_df)
        .orderBy("outlier_rank")
        .collect()
    )

    assert len(ranked) == 42
    signals = {row.employee_id: row.main_signal for row in ranked[:2]}
    assert signals[0] == "off_shift_share"
    assert signals[20] in ("ship_share", "pack_share")
    assert ranked[1].outlier_score > 2 * ranked[2].outlier_score


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_outliers_are_ranked_by_descending_score(spark, request, data):
    ranked = models.employee_outlier_model(
        spark, request.getfixturevalue(data)
    ).collect()
    assert len({row.employee_id for row in ranked}) == len(ranked)
    for row in ranked:
        assert 0 <= row.outlier_score < np.inf
        assert row.outlier_rank == 1 + sum(
            other.outlier_score > row.outlier_score for other in ranked
        )


def test_paraphrased_causes_share_one_theme_regardless_of_vocabulary(spark):
    # These remarks are synthetic test data.
    paraphrases = {
        "gasket split": [
            "FAIL - gasket split",
            "Gasket  split (fail)",
            "qc failed: the gasket is split!",
            "split gaskets; fail",
        ],
        "smells of smoke": [
            *["failed: smells of smoke"] * 2,
            "the smell is smoky, fail",
            "." * 30_000 + "fail: smoke smell",
        ],
        "deckel verbeult": [
            *["fail: Deckel verbeult"] * 2,
            "fail: verbeulter Deckel",
            "der Deckel ist verbeult (fail)",
        ],
        "mouldy": ["fail: mouldy", "fail: mould on the lining", "fail: it is mouldy"],
        "no failure found": ["no failure found"] * 3,
        themes.NO_CAUSE: ["FAIL"],
    }
    remarks = [
        *(text for texts in paraphrases.values() for text in texts),
        "gasket split",
    ]
    checks_df = create_df(
        spark, EVENTS, [event(1, "qc", remarks=text) for text in remarks]
    )
    actual = values(
        themes.failure_causes(
            checks_df, create_employee_dimension(spark, [employee(1)])
        ),
        "theme",
        "failed_checks",
    )
    assert actual == sorted((theme, len(texts)) for theme, texts in paraphrases.items())


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_theme_counts_reconcile_with_failed_checks_per_hub_and_week(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    failure_counts = Counter()
    for row in models.qc_failure_themes(spark, data_dir).collect():
        failure_counts[row.hub_id, row.week_start] += row.failed_checks
    scorecard = run_sql(data_dir, HUB_SCORECARD_SQL)
    assert failure_counts == Counter(
        {(row["hub_id"], row["week_start"]): row["failed_checks"] for row in scorecard}
    )
