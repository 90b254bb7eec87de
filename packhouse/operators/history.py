"""Customer and employee history as Type 2 slowly changing dimensions (SCD2).

A version is valid from ``effective_date`` (inclusive) to ``end_date`` (exclusive). ``version_no`` starts at 1 for
each business key, and ``opened_at`` is the timestamp of the load that created the version (null for the full load).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.entities import CUSTOMERS, EMPLOYEES, Entity
from packhouse.functions.arithmetic import total
from packhouse.functions.labels import empty_as_null, matching_names
from packhouse.operators.joins import lookup_join, union_all
from packhouse.operators.quality import RULES, meets_value_rules
from packhouse.sources.scratch import materialize

# Number of independent, interleaved sequences used to allocate surrogate keys.
KEY_BUCKETS = 65_536
KEYS_PER_REVISION = 2**40


@dataclass(frozen=True)
class Dimension:
    """An entity's SCD2 configuration. Only changes to ``tracked`` columns create a new version."""

    entity: Entity
    surrogate_key: str
    tracked: tuple[str, ...]

    @property
    def table_name(self) -> str:
        return f"dim_{self.entity.name}"


CUSTOMER_HISTORY = Dimension(CUSTOMERS, "customer_sk", tracked=("city", "segment"))
EMPLOYEE_HISTORY = Dimension(EMPLOYEES, "employee_sk", tracked=("role",))
DIMENSIONS = (CUSTOMER_HISTORY, EMPLOYEE_HISTORY)


def _normalize_for_comparison(column: str) -> Column:
    """Cast a column to string for change detection, treating null and the empty string as equal."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _is_valid_change(dimension: Dimension) -> Column:
    return meets_value_rules(RULES[dimension.entity])


def first_versions(
    dimension: Dimension, records: DataFrame, load_date: date
) -> DataFrame:
    """Create one active version per key from clean ``records``, deduplicating by the maximum attribute struct."""
    entity = dimension.entity
    return (
        records.groupBy(entity.key)
        .agg(F.max(F.struct(*entity.attributes)).alias("record"))
        .select(
            entity.key,
            "record.*",
            F.lit(load_date).alias("effective_date"),
            F.lit(None).cast("date").alias("end_date"),
            F.lit(True).alias("is_active"),
            F.lit(1).alias("version_no"),
            F.lit(None).cast("timestamp_ntz").alias("opened_at"),
        )
    )


def extend(
    dimension: Dimension, active_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply ``changes`` and return ``active_versions``, expired where superseded, plus all new versions.

    Processes any number of loads in one pass. Changes are deduplicated to the latest valid one per key and
    load, so repeated keys don't inflate the window partitions. Loads older than a key's active version
    are ignored, which makes applying changes idempotent.
    """
    entity = dimension.entity
    incoming = (
        changes.filter(_is_valid_change(dimension))
        .groupBy(entity.key, F.col("loaded_at").alias("opened_at"))
        .agg(F.max_by(F.struct(*entity.attributes), "change_id").alias("record"))
        .select(
            entity.key,
            "record.*",
            F.col("opened_at").cast("date").alias("effective_date"),
            "opened_at",
        )
    )
    is_incoming = F.col("version_no").isNull()
    version_window = Window.partitionBy(entity.key).orderBy(
        F.col("version_no").asc_nulls_last(), "opened_at"
    )
    active_since = F.first(F.when(~is_incoming, F.col("opened_at"))).over(
        version_window
    )
    tracked_values = F.array(*map(_normalize_for_comparison, dimension.tracked))
    next_start = F.lead("effective_date").over(version_window)
    first_version_no = F.coalesce(F.first("version_no").over(version_window), F.lit(1))
    return (
        union_all([active_versions, incoming])
        .withColumn("outdated", (F.col("opened_at") < active_since).eqNullSafe(True))
        .filter(~F.col("outdated"))
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(version_window)),
        )
        .filter(~F.col("unchanged"))
        .withColumns(
            {
                "end_date": next_start,
                "is_active": next_start.isNull(),
                "version_no": first_version_no
                + F.row_number().over(version_window)
                - 1,
            }
        )
        .select(*active_versions.columns)
    )


def build_scd2_upserts(
    dimension: Dimension, versions: DataFrame, changes: DataFrame, revision: int
) -> DataFrame:
    """Return the rows to upsert into a stored dimension: ``versions`` expired by ``changes``, plus new versions.

    Expired versions retain their surrogate keys. New versions get keys from a range reserved for this ``revision``
    of the dimension, which avoids looking up existing keys.
    """
    surrogate_key = F.col(dimension.surrogate_key)
    is_new_or_expired = surrogate_key.isNull() | ~F.col("is_active")
    upserts = extend(dimension, versions.filter("is_active"), changes).filter(
        is_new_or_expired
    )
    offset = _generate_surrogate_key(dimension)
    checked_offset = F.when(offset < KEYS_PER_REVISION, offset).otherwise(
        F.raise_error("too many versions for one revision")
    )
    new_key = revision * KEYS_PER_REVISION + checked_offset
    return upserts.withColumn(
        dimension.surrogate_key, F.coalesce(surrogate_key, new_key)
    )


def with_surrogate_keys(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Prepend a unique surrogate key column to the versions of a new dimension."""
    return versions.select(
        _generate_surrogate_key(dimension).alias(dimension.surrogate_key), "*"
    )


def _generate_surrogate_key(dimension: Dimension) -> Column:
    """Generate a unique positive key per version, deterministic across retries and without a global sort.

    Hashes would collide across billions of versions, so the hash only selects the bucket in which rows are numbered.
    """
    key = dimension.entity.key
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(key, "version_no")
    )
    return (row_number.cast("bigint") - 1) * KEY_BUCKETS + bucket + 1


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Enrich ``facts`` with ``columns`` from the version valid on ``date_column`` (point-in-time join).

    The first version also covers earlier and null dates. Exactly one version matches, so no facts are
    dropped or duplicated. Versions that start and end on the same day are filtered out before the join.
    """
    intervals = versions.select(
        key,
        *columns,
        F.when(F.col("version_no") > 1, F.col("effective_date")).alias("_from"),
        F.col("end_date").alias("_until"),
    ).filter(~(F.col("_from") == F.col("_until")).eqNullSafe(True))
    fact_date = F.col(date_column)
    has_started = F.col("_from").isNull() | (F.col("_from") <= fact_date)
    has_ended = (F.col("_until") <= fact_date).eqNullSafe(True)
    return lookup_join(facts, intervals, key, condition=has_started & ~has_ended).drop(
        "_from", "_until"
    )


def orders_with_customer_of_the_day(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich each order with the customer's city and segment as of the order date."""
    facts = orders.select("order_id", "customer_id", "order_date", "order_value")
    return join_as_of(
        facts, customers, "customer_id", "order_date", ["version_no", "city", "segment"]
    )


def work_by_role_of_the_day(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Count daily events by stage and by the employee's role as of the event date."""
    daily_counts = (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(
            "employee_id",
            F.col("event_time").cast("date").alias("event_date"),
            "event_type",
        )
        .agg(F.count("*").alias("events"))
    )
    # Materialize for accurate size statistics, so Spark can broadcast the roles instead of reshuffling the counts.
    roles = materialize(
        employees.select(
            "employee_id", "role", "version_no", "effective_date", "end_date"
        )
    )
    return (
        join_as_of(daily_counts, roles, "employee_id", "event_date", ["role"])
        .groupBy("event_date", "role", "event_type")
        .agg(F.sum("events").alias("events"), F.count("employee_id").alias("employees"))
    )


def segment_moves(customers: DataFrame) -> DataFrame:
    """Count the occurrences and distinct customers of each segment transition."""
    segment = empty_as_null(F.col("segment"))
    version_window = Window.partitionBy("customer_id").orderBy("version_no")
    return (
        customers.withColumns(
            {"from_segment": F.lag(segment).over(version_window), "to_segment": segment}
        )
        .filter(
            (F.col("version_no") > 1)
            & ~F.col("from_segment").eqNullSafe(F.col("to_segment"))
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("effective_date").alias("first_move"),
            F.max("effective_date").alias("last_move"),
        )
    )


def detect_drift(
    dimension: Dimension, versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find keys whose active version is stale because later changes affected only untracked columns."""
    entity = dimension.entity
    untracked = [
        column for column in entity.attributes if column not in dimension.tracked
    ]
    latest_changes = (
        changes.filter(_is_valid_change(dimension))
        .groupBy(entity.key)
        .agg(F.max(F.struct("loaded_at", "change_id", *untracked)).alias("latest"))
    )
    stale_columns = matching_names(
        {
            column: _normalize_for_comparison(column)
            != _normalize_for_comparison(f"latest.{column}")
            for column in untracked
        }
    )
    return (
        versions.filter("is_active")
        .join(latest_changes, entity.key)
        .select(
            entity.key,
            "effective_date",
            F.col("latest.loaded_at").alias("last_loaded_at"),
            stale_columns.alias("stale_columns"),
        )
        .filter(F.size("stale_columns") > 0)
    )


def load_report(
    dimension: Dimension, versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Report new, changed and unchanged key counts per load, with the dimension's resulting row counts."""
    incoming_counts = changes.groupBy("loaded_at").agg(
        F.count_distinct(
            F.when(_is_valid_change(dimension), F.col(dimension.entity.key))
        ).alias("offered_keys")
    )
    version_counts = versions.groupBy(F.col("opened_at").alias("loaded_at")).agg(
        F.count_if(F.col("version_no") == 1).alias("new_keys"),
        F.count_if(F.col("version_no") > 1).alias("changed_keys"),
    )
    load_counts = (
        union_all([incoming_counts, version_counts])
        .groupBy("loaded_at")
        .agg(
            *[
                total(name).alias(name)
                for name in ("offered_keys", "new_keys", "changed_keys")
            ]
        )
    )
    new_versions = F.col("new_keys") + F.col("changed_keys")
    # One row per load. The full load has a null timestamp, so it sorts first and seeds the running totals.
    cumulative_window = Window.orderBy("loaded_at")
    return load_counts.select(
        F.lit(dimension.entity.name).alias("dimension"),
        "loaded_at",
        "new_keys",
        "changed_keys",
        (F.col("offered_keys") - new_versions).alias("unchanged_keys"),
        F.sum("new_keys").over(cumulative_window).alias("active_rows"),
        F.sum(new_versions).over(cumulative_window).alias("total_rows"),
    ).filter(F.col("loaded_at").isNotNull())
