"""Predict time to ship and late-shipment probability for new orders.

Both models use only features known at order time. These are discrete, so Spark first aggregates the training orders
by feature combination. Fitting on the weighted aggregate is equivalent to fitting on the individual orders.
Channel has unbounded cardinality, so each channel's effect is estimated separately and joined to the orders.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.clock import SECONDS_PER_HOUR, start_of_day
from packhouse.functions.labels import normalize_label
from packhouse.operators.joins import lookup_join
from packhouse.operators.lifecycle import is_shipped_late, with_ship_time
from packhouse.sources.scratch import materialize, staged

# Longer order-to-shipment times are treated as clock errors.
MAX_HOURS_TO_SHIP = 720

# Pseudocount that shrinks channel effects towards zero, so rare and unseen channels fall back to the baseline.
_CHANNEL_SMOOTHING = 2

# Just enough regularisation to stabilise the coefficients of rare or collinear features.
_L2_PENALTY = 1e-4


def late_shipment_risk(
    orders: DataFrame, events: DataFrame, first_new_day: date
) -> DataFrame:
    """Predict ``late_probability`` for orders from ``first_new_day`` on, using logistic regression on earlier orders.

    The main predictor is the margin between the promised lead time and the expected time to ship.
    """
    is_new = F.col("order_date") >= first_new_day
    scored = _with_expected_time(
        _with_order_features(orders, events), ~is_new & (F.col("hours") >= 0)
    )
    lead_days = F.greatest(F.datediff("promised_ship_date", "order_date"), F.lit(0))
    log_lead_hours = F.log1p(lead_days * 24)
    margin = F.round(log_lead_hours - F.col("log_hours"), 2)
    features = [
        *_handling_features(),
        *[(F.col("weekday") + lead_days) % 7 == day for day in range(7)],
        log_lead_hours,
        F.col("is_rush").cast("int") * log_lead_hours,
        margin,
        F.tanh(2 * margin),
    ]
    log_odds = _fit_glm(
        scored.filter(~is_new & F.col("late").isNotNull()),
        F.col("late").cast("int"),
        features,
        "binomial",
    )
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return scored.filter(is_new).select(
        "order_id",
        "order_date",
        "promised_ship_date",
        "late",
        probability.alias("late_probability"),
    )


def hours_to_ship(
    orders: DataFrame, events: DataFrame, first_new_day: date
) -> DataFrame:
    """Return orders from ``first_new_day`` on, with ``predicted_hours`` from the start of the order day to shipment."""
    is_new = F.col("order_date") >= first_new_day
    is_plausible = F.col("hours").between(0, MAX_HOURS_TO_SHIP)
    scored = _with_expected_time(
        _with_order_features(orders, events), ~is_new & is_plausible
    )
    predicted = F.greatest(
        F.lit(0.0),
        F.least(F.round(F.expm1("log_hours"), 3), F.lit(float(MAX_HOURS_TO_SHIP))),
    )
    actual = F.when(is_plausible, F.col("hours"))
    return scored.filter(is_new).select(
        "order_id",
        "order_date",
        actual.alias("actual_hours"),
        predicted.alias("predicted_hours"),
    )


def _with_order_features(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return orders with the labels ``late`` and ``hours``, and features, of which only ``channel`` is nullable."""
    elapsed = F.col("ship_time") - start_of_day(F.col("order_date"))
    return materialize(
        with_ship_time(orders.filter(F.col("order_date").isNotNull()), events).select(
            "order_id",
            "order_date",
            "promised_ship_date",
            is_shipped_late().alias("late"),
            (elapsed.cast("decimal(20,6)").cast("double") / SECONDS_PER_HOUR).alias(
                "hours"
            ),
            F.weekday("order_date").alias("weekday"),
            F.col("priority_flag").eqNullSafe(1).alias("is_rush"),
            normalize_label(F.col("order_channel")).alias("channel"),
            F.floor(F.log2(F.greatest("item_count", F.lit(1)))).alias("size_class"),
        )
    )


def _with_expected_time(orders: DataFrame, is_training: Column) -> DataFrame:
    """Add predicted ``log_hours``: a regression plus a channel effect, backfitted on each other's residuals.

    The log scale makes delays multiplicative, and fits the typical order rather than a mean skewed by a few
    stuck orders.
    """
    actual = F.log1p("hours")
    with_effects = orders.withColumn("effect", F.lit(0.0))
    for _ in range(2):
        baseline = _fit_glm(
            with_effects.filter(is_training),
            actual - F.col("effect"),
            _handling_features(),
            "gaussian",
        )
        effect = F.sum(_to_decimal(actual - baseline)).cast("double") / (
            F.count("*") + _CHANNEL_SMOOTHING
        )
        channel_effects = materialize(
            orders.filter(is_training).groupBy("channel").agg(effect.alias("effect"))
        )
        with_effects = lookup_join(orders, channel_effects, "channel", nulls_match=True)
    return with_effects.withColumn("log_hours", baseline + F.zeroifnull("effect"))


def _handling_features() -> list[Column]:
    """Return the handling-time features other than channel: weekday, priority and order size."""
    weekday_flags = [F.col("weekday") == day for day in range(7)]
    size_class = F.col("size_class")
    return [
        *weekday_flags,
        *[flag & F.col("is_rush") for flag in weekday_flags],
        size_class,
        size_class * size_class,
    ]


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are exact and do not depend on partitioning."""
    return value.cast("decimal(18,9)")


def _fit_glm(
    training_data: DataFrame, label: Column, features: list[Column], family: str
) -> Column:
    """Fit a generalised linear model and return its linear predictor, or 0 if the training data is empty."""
    features = [feature.cast("double") for feature in features]
    aggregated = training_data.groupBy(F.array(*features).alias("traits")).agg(
        F.avg(_to_decimal(label)).cast("double").alias("label"),
        F.count("*").alias("orders"),
    )
    with staged(
        training_data.sparkSession, aggregated.sortWithinPartitions("traits")
    ) as summary:
        if summary.isEmpty():
            return F.lit(0.0)
        regression = GeneralizedLinearRegression(
            family=family, weightCol="orders", regParam=_L2_PENALTY, tol=1e-4
        )
        model = regression.fit(
            summary.withColumn("features", array_to_vector(F.col("traits")))
        )
    # Round off floating-point noise that depends on the order in which task results are summed.
    terms = (
        feature * round(float(weight), 6)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))
