"""Process mining: observed stage transitions, including rework, and bottleneck analysis."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.clock import SECONDS_PER_HOUR, to_whole_seconds
from packhouse.functions.scans import scan_sort_keys, stage_name
from packhouse.operators.lifecycle import leg_seconds, is_shipped_late
from packhouse.operators.sequences import exact_median, with_previous
from packhouse.sources.scratch import materialize

START, END = "start", "end"

_PAIR = ["from_stage", "to_stage"]

_CONSECUTIVE_LEGS = ["to_pick", "pick_to_pack", "pack_to_qc", "qc_to_ship"]


def order_steps(events: DataFrame) -> DataFrame:
    """Return one row per event with the order's previous stage (or ``start``), new stage and elapsed ``seconds``."""
    sort_keys = scan_sort_keys()
    scans = materialize(
        events.select("order_id", *[key.alias(name) for name, key in sort_keys.items()])
    )
    scans = scans.withColumn(
        "scan", F.struct("stage", to_whole_seconds(F.col("event_time")).alias("second"))
    )
    return with_previous(scans, "order_id", list(sort_keys), "scan").select(
        "order_id",
        F.coalesce(stage_name(F.col("previous.stage")), F.lit(START)).alias(
            "from_stage"
        ),
        stage_name(F.col("stage")).alias("to_stage"),
        (F.col("scan.second") - F.col("previous.second")).alias("seconds"),
    )


def transition_counts(steps: DataFrame) -> DataFrame:
    """Count transitions and distinct orders for each pair of consecutive stages, including transitions to ``end``.

    Each order ends exactly once, at its last scan. A stage's transitions to ``end`` therefore equal its
    incoming minus its outgoing transitions, which avoids a second pass over the events.
    """
    pair_counts = steps.groupBy(*_PAIR).agg(
        F.count("*").alias("transitions"), F.count_distinct("order_id").alias("orders")
    )

    def build_end_transition(stage_column: str, count: Column) -> Column:
        return F.struct(
            F.col(stage_column).alias("from_stage"),
            F.lit(END).alias("to_stage"),
            count.alias("transitions"),
            count.alias("orders"),
        )

    count = F.col("transitions")
    count_deltas = F.array(
        F.struct(*pair_counts.columns),
        build_end_transition("to_stage", count),
        build_end_transition("from_stage", -count),
    )
    return (
        pair_counts.select(F.inline(count_deltas))
        .groupBy(*_PAIR)
        .agg(F.sum("transitions").alias("transitions"), F.sum("orders").alias("orders"))
        .filter(count > 0)
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Return ``transition_counts`` with the exact median duration of each transition."""
    steps = materialize(order_steps(events))
    medians = exact_median(steps, _PAIR, "seconds").withColumnRenamed(
        "median", "median_seconds"
    )
    return transition_counts(steps).join(medians, _PAIR, "left")


def stage_outlook(events: DataFrame) -> DataFrame:
    """Compute each stage's probability of eventually shipping and expected remaining scans, using a Markov chain.

    Spark counts the transitions. Only the transition matrix, at most five rows, is collected to the driver.
    """
    counts = (
        transition_counts(order_steps(events)).select(*_PAIR, "transitions").collect()
    )
    stages = sorted({row.from_stage for row in counts})
    targets = [*stages, END]
    count_matrix = np.zeros((len(stages), len(targets)), dtype=np.int64)
    for row in counts:
        count_matrix[stages.index(row.from_stage), targets.index(row.to_stage)] = (
            row.transitions
        )

    outgoing_counts = count_matrix.sum(axis=1)
    transition_probs = count_matrix[:, :-1] / outgoing_counts[:, None]
    is_ship = np.array([stage == "ship" for stage in stages], dtype=float)
    pre_ship_probs = transition_probs * (1 - is_ship[:, None])
    identity = np.eye(len(stages))
    stage_metrics = pa.table(
        {
            "stage": pa.array(stages, pa.string()),
            "transitions": outgoing_counts,
            "ship_probability": np.linalg.solve(
                identity - pre_ship_probs, is_ship
            ).clip(0, 1),
            "expected_scans": np.linalg.solve(
                identity - transition_probs, transition_probs.sum(axis=1)
            ),
        }
    )
    return events.sparkSession.createDataFrame(stage_metrics)


def bottlenecks(lifecycle: DataFrame) -> DataFrame:
    """Per order month and leg, count the late orders whose largest delay was on that leg and sum the hours lost.

    A leg's delay is its duration in excess of that leg's median among on-time orders. Only orders that
    completed all stages in the expected sequence are included.
    """
    leg_durations = materialize(
        lifecycle.select(
            F.trunc("order_date", "month").alias("order_month"),
            is_shipped_late().alias("late"),
            *[leg_seconds(leg).alias(leg) for leg in _CONSECUTIVE_LEGS],
        ).filter(" AND ".join(f"{leg} >= 0" for leg in _CONSECUTIVE_LEGS))
    )
    on_time_legs = leg_durations.filter("NOT late").unpivot(
        [], _CONSECUTIVE_LEGS, "leg", "seconds"
    )
    medians = [
        F.max(F.when(F.col("leg") == leg, F.col("median"))).alias(leg)
        for leg in _CONSECUTIVE_LEGS
    ]
    baseline = (
        exact_median(on_time_legs, ["leg"], "seconds").agg(F.struct(*medians)).scalar()
    )
    delays = [
        F.struct(
            (F.col(leg) - F.col("usual")[leg]).alias("seconds"), F.lit(leg).alias("leg")
        )
        for leg in _CONSECUTIVE_LEGS
    ]
    return (
        leg_durations.filter("late")
        .withColumn("usual", baseline)
        .withColumn("worst", F.greatest(*delays))
        .filter("worst.seconds > 0")
        .groupBy("order_month", "worst.leg")
        .agg(
            F.count("*").alias("late_orders"),
            (F.sum("worst.seconds") / SECONDS_PER_HOUR).alias("hours_lost"),
        )
    )
