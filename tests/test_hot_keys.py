"""Test query plans under cluster-like data skew: no broadcast joins, and one hot key in a third of the rows."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from packhouse.entities import EMPLOYEES, EVENTS, ORDERS
from packhouse.functions.scans import STAGES
from packhouse.operators import kpis, quality
from packhouse.operators.history import EMPLOYEE_HISTORY
from packhouse.operators.joins import lookup_join
from packhouse.queries.inputs import Inputs
from tests.support import (
    Source,
    assert_same_rows,
    at,
    employee,
    event,
    order,
    get_query_plan,
    records,
    settings,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "8",
}

# Plan node for a join whose skewed partitions were split by AQE.
SKEW_JOIN_PLAN_NODE = "SortMergeJoin(skew=true)"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    rng = Random(0)
    source = Source(tmp_path_factory.mktemp("hot"))

    def sample_skewed_key() -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(1000)

    def generate_event() -> dict:
        ts = at(f"03-{rng.randint(10, 29)} {rng.randint(10, 23)}:{rng.randint(10, 59)}")
        return event(
            rng.getrandbits(60),
            rng.choice(STAGES),
            ts,
            order_id=sample_skewed_key(),
            employee_id=sample_skewed_key(),
        )

    source.add_raw(ORDERS, map(order, range(1000)))
    source.add_raw(EMPLOYEES, map(employee, range(1000)))
    for _ in range(8):
        source.add_raw(EVENTS, [generate_event() for _ in range(2000)])
    return Inputs(spark, source.folder)


def test_lookup_join_on_aggregate_spreads_hot_key_across_partitions(spark, inputs):
    events_df = inputs.raw(EVENTS)
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = lookup_join(
            events_df, events_df.groupBy("order_id").count(), "order_id"
        )
        partition_ids = {
            row.task
            for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
            if row.order_id == 0
        }
    assert len(partition_ids) >= 3


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        pytest.param(
            lambda inputs: quality.check(EVENTS, inputs.raw),
            [SKEW_JOIN_PLAN_NODE, SKEW_JOIN_PLAN_NODE],
            id="cleaning",
        ),
    ],
)
def test_all_event_joins_use_skew_join_without_changing_results(
    spark, inputs, capsys, job, joins
):
    expected = records(job(inputs))
    with settings(spark, SKEW_JOIN_CONF):
        result_df = job(inputs)
        assert_same_rows(result_df, expected)
        assert (
            re.findall(
                r"\w+Join\S*|CartesianProduct", get_query_plan(result_df, capsys)
            )
            == joins
        )


def test_sla_score_pushes_down_ship_filter_and_prunes_columns(inputs, capsys):
    plan = get_query_plan(
        kpis.sla_score(inputs.raw(ORDERS), inputs.raw(EVENTS)), capsys, "formatted"
    )
    assert "EqualTo(event_type,ship)" in plan
    assert "struct<order_id:bigint,event_type:string,event_time:timestamp_ntz>" in plan
