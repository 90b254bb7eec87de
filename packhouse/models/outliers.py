"""Detect employees whose scan activity deviates from their peer group (same role and shift)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.functions.clock import SECONDS_PER_DAY, seconds_between
from packhouse.functions.labels import normalize_label
from packhouse.functions.scans import STAGES, is_failed_check, is_stage
from packhouse.operators.joins import lookup_join
from packhouse.sources.scratch import materialize

# Peer group statistics are shrunk towards the role's statistics, which are weighted as this many group members.
ROLE_WEIGHT = 5

_PEER_GROUP = ["role", "shift"]

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_DEVIATION = 1.349


def _share_signals() -> dict[str, Column]:
    """Return the condition for each share signal, which is the fraction of an employee's scans matching it."""
    seconds_into_shift = F.pmod(
        seconds_between(F.col("shift_start"), F.col("event_time")),
        F.lit(SECONDS_PER_DAY),
    )
    return {
        "off_shift_share": seconds_into_shift
        > seconds_between(F.col("shift_start"), F.col("shift_end")),
        "failed_check_share": is_failed_check(),
        **{f"{stage}_share": is_stage(stage) for stage in STAGES},
    }


def employee_outliers(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank active employees with events by how far they deviate from their peers.

    The baseline is each signal's median and interquartile range within the peer group, both of which are
    robust to outliers. Smaller groups are shrunk more strongly towards their role's statistics across all
    shifts. ``outlier_score`` is the root mean square of an employee's robust z-scores, ``main_signal`` names
    the largest in magnitude and ``main_deviation`` is its signed value. Rank 1 is the most anomalous.
    """
    features = materialize(_build_employee_features(events, employees))
    signals = ["volume", "daily_pace", "peak_day", *_share_signals()]
    stats = F.struct(
        F.count("*").alias("peers"),
        *[
            F.percentile_approx(signal, [0.25, 0.5, 0.75]).alias(signal)
            for signal in signals
        ],
    )
    group_stats = features.groupBy(*_PEER_GROUP).agg(stats.alias("of_group"))
    role_stats = features.groupBy("role").agg(stats.alias("of_role"))
    baselines = lookup_join(group_stats, role_stats, "role", nulls_match=True)
    with_baselines = lookup_join(features, baselines, _PEER_GROUP, nulls_match=True)
    group_weight = F.col("of_group.peers") / (F.col("of_group.peers") + ROLE_WEIGHT)

    def compute_robust_z_score(signal: str) -> Column:
        group_quartiles = F.col("of_group")[signal]
        role_quartiles = F.col("of_role")[signal]
        quartiles = [
            group_weight * group_quartiles[i] + (1 - group_weight) * role_quartiles[i]
            for i in range(3)
        ]
        robust_std = (quartiles[2] - quartiles[0]) / _IQR_PER_DEVIATION
        # Approximate sampling error, which matters for employees with few scans.
        sampling_error = 1 / F.sqrt("events")
        return (F.col(signal) - quartiles[1]) / F.hypot(robust_std, sampling_error)

    deviations = [
        F.struct(
            F.abs(s).alias("size"), F.lit(s).alias("name"), F.col(s).alias("value")
        )
        for s in signals
    ]
    max_deviation = F.greatest(*deviations)
    mean_square = sum(F.col(signal) ** 2 for signal in signals) / len(signals)
    scored = with_baselines.withColumns(
        {signal: compute_robust_z_score(signal) for signal in signals}
    ).select(
        "employee_id",
        *_PEER_GROUP,
        "of_group.peers",
        "events",
        "active_days",
        F.round(F.sqrt(mean_square), 2).alias("outlier_score"),
        max_deviation["name"].alias("main_signal"),
        F.round(max_deviation["value"], 2).alias("main_deviation"),
    )
    return _with_outlier_rank(materialize(scored))


def _build_employee_features(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each employee's peer group and signals. Counts are log-transformed so that differences reflect ratios."""
    hour = F.hour("shift_start")
    shift = (
        F.when(hour.between(4, 11), "morning")
        .when(hour.between(12, 19), "afternoon")
        .otherwise("night")
    )
    active_employees = employees.filter("is_active").select(
        "employee_id",
        normalize_label(F.col("role")).alias("role"),
        shift.alias("shift"),
        "shift_start",
        "shift_end",
    )
    conditions = _share_signals()
    total_scans = F.sum("scans")
    return (
        lookup_join(
            events.filter(F.col("event_time").isNotNull()),
            active_employees,
            "employee_id",
            "inner",
        )
        .groupBy("employee_id", *_PEER_GROUP, F.col("event_time").cast("date"))
        .agg(
            F.count("*").alias("scans"),
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        )
        .groupBy("employee_id", *_PEER_GROUP)
        .agg(
            total_scans.alias("events"),
            F.count("*").alias("active_days"),
            F.log(total_scans).alias("volume"),
            F.log(total_scans / F.count("*")).alias("daily_pace"),
            F.log(F.max("scans")).alias("peak_day"),
            *[(F.sum(name) / total_scans).alias(name) for name in conditions],
        )
    )


def _with_outlier_rank(scored: DataFrame) -> DataFrame:
    """Add ``outlier_rank``, computed over distinct rounded scores to avoid sorting all employees in one partition."""
    higher_scores_window = Window.orderBy(F.desc("outlier_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        scored.groupBy("outlier_score")
        .count()
        .select(
            "outlier_score",
            (F.zeroifnull(F.sum("count").over(higher_scores_window)) + 1).alias(
                "outlier_rank"
            ),
        )
    )
    return lookup_join(scored, ranks, "outlier_score", "inner")
