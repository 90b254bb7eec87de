"""Compare order statistics, the process model and identity groups with brute-force results."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pyarrow as pa
import pytest

from packhouse.entities import CUSTOMERS
from packhouse.operators import identity
from packhouse.operators.sequences import exact_median, with_previous
from packhouse.queries import fulfilment
from tests.support import (
    assert_same_rows,
    customer,
    create_df,
    records,
    run_sql,
    settings,
    values,
)


def test_previous_value_propagates_across_partitions_of_skewed_key(spark):
    rng, last_by_key, expected = Random(0), {}, []
    for position in range(900):
        key = rng.choice([0, 0, 0, 1, 1, rng.randrange(2, 40)])
        # The run of nulls is long enough to span entire partitions of a skewed key.
        value = (
            None if 200 < position < 700 or rng.random() < 0.3 else rng.randrange(100)
        )
        expected.append(
            {
                "key": key,
                "turn": position,
                "value": value,
                "previous": last_by_key.get(key),
            }
        )
        if value is not None:
            last_by_key[key] = value
    df = spark.createDataFrame(pa.Table.from_pylist(rng.sample(expected, k=900))).drop(
        "previous"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_previous(df, "key", ["turn"], "value", max_group_rows=50), expected
        )


def test_median_is_exact(spark):
    rng = Random(0)
    groups = {
        size: [
            rng.choice([7, rng.randint(-5000, 5000), rng.randint(-(10**9), 10**9)])
            for _ in range(size)
        ]
        for size in range(1, 60)
    }
    groups[None] = [-4097, 4096]
    rows = [
        {"group": group, "value": value}
        for group, members in groups.items()
        for value in [*members, None]
    ]
    medians_df = exact_median(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["group"], "value"
    )
    assert dict(values(medians_df, "group", "median")) == {
        group: median(members) for group, members in groups.items()
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_stage_outlook_matches_iterative_markov_chain_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions: dict[str, Counter] = defaultdict(Counter)
    for row in run_sql(data_dir, fulfilment.STAGE_TRANSITIONS_SQL):
        transitions[row["from_stage"]][row["to_stage"]] = row["transitions"]

    def average_over_next_stages(stage: str, stage_values: dict) -> float:
        return (
            sum(
                count * stage_values.get(target, 0)
                for target, count in transitions[stage].items()
            )
            / transitions[stage].total()
        )

    ship_probs, expected_scans = {}, dict.fromkeys(transitions, 0)
    for _ in range(2000):
        ship_probs = {
            stage: 1 if stage == "ship" else average_over_next_stages(stage, ship_probs)
            for stage in transitions
        }
        expected_scans = {
            stage: average_over_next_stages(
                stage, {s: 1 + expected_scans[s] for s in transitions}
            )
            for stage in transitions
        }

    assert {
        row.pop("stage"): list(row.values())
        for row in records(fulfilment.stage_outlook(spark, data_dir))
    } == {
        stage: pytest.approx(
            [transitions[stage].total(), ship_probs[stage], expected_scans[stage]]
        )
        for stage in transitions
    }


def test_identity_groups_link_transitively_and_ignore_placeholder_contacts(spark):
    chain_ids = Random(0).sample(range(100), k=100)
    customers = [
        *(
            customer(n, email=f"{i // 2}@mail.example", phone=f"9-{(i + 1) // 2}")
            for i, n in enumerate(chain_ids)
        ),
        *(customer(n, email="family@mail.example") for n in range(100, 120)),
        *(customer(n, email="shop@mail.example") for n in range(200, 221)),
    ]
    groups_df = identity.identity_groups(create_df(spark, CUSTOMERS, customers))
    assert values(groups_df, "customer_id", "group_id", "group_size") == [
        *((n, 0, 100) for n in range(100)),
        *((n, 100, 20) for n in range(100, 120)),
        *((n, n, 1) for n in range(200, 221)),
    ]
