"""Column expressions for handling events (scans): stage, sort order and quality check result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order fulfilment stages, in their expected sequence.
STAGES = ("pick", "pack", "qc", "ship")

# The keyword in a quality check's remarks that indicates a failure.
FAILURE_KEYWORD = "fail"


def is_stage(stage: str) -> Column:
    return F.col("event_type") == stage


def is_timestamped_scan() -> Column:
    """Check whether the event is one of the four stages and has a timestamp."""
    return F.col("event_type").isin(*STAGES) & F.col("event_time").isNotNull()


def is_failed_check() -> Column:
    """Check whether the event is a quality check whose remarks contain the failure keyword (case-insensitive)."""
    return is_stage("qc") & F.col("remarks").rlike(f"(?i){FAILURE_KEYWORD}")


def stage_index() -> Column:
    """Return the event's index in ``STAGES``, or null for other event types."""
    return F.coalesce(
        *[F.when(is_stage(stage), index) for index, stage in enumerate(STAGES)]
    )


def stage_name(index: Column) -> Column:
    """Return the name of the stage at ``index``; the inverse of ``stage_index``."""
    return F.get(F.lit(list(STAGES)), index)


def scan_sort_keys() -> dict[str, Column]:
    """Return named sort keys for an order's events: time, id and stage, with null times and ids last."""
    return {
        "untimed": F.col("event_time").isNull(),
        "event_time": F.col("event_time"),
        "unnumbered": F.col("event_id").isNull(),
        "event_id": F.col("event_id"),
        "stage": stage_index(),
    }
