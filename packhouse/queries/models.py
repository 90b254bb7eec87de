"""Machine learning queries. Predictive models train on the earlier part of the period and score the remainder."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from packhouse.entities import EVENTS, ORDERS
from packhouse.models import customer_value, forecast, outliers, shipping, themes
from packhouse.operators.history import EMPLOYEE_HISTORY
from packhouse.queries.inputs import FIRST_DAY, RUN_TIME, Inputs

FIRST_NEW_ORDER_DAY = date(2024, 5, 1)
FORECAST_START = datetime(2024, 6, 17)


def late_shipment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted late-shipment risk and actual outcome for each new order."""
    inputs = Inputs(spark, sf_dir)
    return shipping.late_shipment_risk(
        inputs.clean(ORDERS), inputs.scans(), FIRST_NEW_ORDER_DAY
    )


def ship_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted and actual hours to shipment for each new order."""
    inputs = Inputs(spark, sf_dir)
    return shipping.hours_to_ship(
        inputs.clean(ORDERS), inputs.scans(), FIRST_NEW_ORDER_DAY
    )


def throughput_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly event counts for the two weeks from ``FORECAST_START``."""
    events_df = Inputs(spark, sf_dir).clean(EVENTS)
    return forecast.forecast_throughput(
        events_df, datetime.combine(FIRST_DAY, time.min), FORECAST_START
    )


def customer_value_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five recency, frequency and monetary (RFM) segments, numbered by ascending revenue."""
    return customer_value.value_clusters(
        Inputs(spark, sf_dir).clean(ORDERS), RUN_TIME.date()
    )


def employee_outlier_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank employees by how far their scan activity deviates from peers with the same role and shift."""
    inputs = Inputs(spark, sf_dir)
    return outliers.employee_outliers(
        inputs.clean(EVENTS), inputs.first_versions(EMPLOYEE_HISTORY)
    )


def qc_failure_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failed QC checks by hub, week and the cause inferred from their remarks."""
    inputs = Inputs(spark, sf_dir)
    return themes.failure_causes(
        inputs.clean(EVENTS), inputs.first_versions(EMPLOYEE_HISTORY)
    )
