"""Test that shards are balanced, contiguously numbered, well shuffled and reproducible."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from packhouse.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    create_edge_case_documents,
)
from tests.support import settings, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=5)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.number_at(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_round_trips_at_trillion_row_scale(spark):
    permutation = Permutation(10**12 + 39, seed=0)
    permuted_df = spark.range(10**12 - 50, 10**12 + 39).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    assert permuted_df.filter(
        permutation.number_at(F.col("position")) != F.col("id")
    ).isEmpty()


def test_shuffle_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, map(str, range(2003)))
    with settings(spark, NO_COALESCE_CONF):
        baseline, repartitioned, reseeded = (
            np.array(
                values(
                    assign_shards(df, 8, seed), "doc_id", "row_number", "shard", "slot"
                )
            ).T
            for df, seed in ((docs, 1), (docs.repartition(5), 1), (docs, 2))
        )
    doc_ids, row_numbers, shards, slots = baseline
    assert np.array_equal(baseline, repartitioned)
    assert np.array_equal(row_numbers, doc_ids)
    assert sorted(slots * 8 + shards) == list(range(2003))
    for x, y in (
        (doc_ids, slots),
        (slots[1:], slots[:-1]),
        (shards[1:], shards[:-1]),
        (slots, reseeded[3]),
    ):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.08


def test_assigns_unique_positions_to_edge_case_and_duplicate_rows(spark):
    edge_case_df = create_edge_case_documents(
        spark, "SHARD", "slot", "row_number", "count"
    )
    duplicates_df = edge_case_df.filter("doc_id = 3").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(99)))
    )
    docs = edge_case_df.union(duplicates_df.drop("copy"))
    with settings(spark, NO_COALESCE_CONF):
        rows = assert_preserves_input(
            assign_shards(docs.repartition(4), 7), docs, "shard", "slot", "row_number"
        )
    assert sorted(row.slot * 7 + row.shard for row in rows) == list(range(len(rows)))
    assert set(Counter(row.shard for row in rows).values()) == {
        len(rows) // 7,
        len(rows) // 7 + 1,
    }


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        write_shards(
            assign_shards(documents(spark, map(str, range(300))), 3),
            str(tmp_path / "shards"),
        )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
