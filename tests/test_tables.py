"""Test that table writes are atomic and replayed steps are idempotent."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random
from shutil import rmtree
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from packhouse.operators.joins import union_all
from packhouse.sources import tables
from packhouse.sources.ranges import MAX_RANGES, KeyRanges
from packhouse.sources.scratch import materialize, staged
from packhouse.sources.tables import Layout, Step
from packhouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, settings, values


@pytest.fixture
def table(warehouse):
    return warehouse.table("gold/numbers", layout=Layout(["key"], sorted_by=["key"]))


@pytest.fixture
def rows(spark):
    def create_key_value_df(*pairs):
        pairs_col = F.array(
            *[F.struct(F.lit(key).cast("int"), F.lit(value)) for key, value in pairs]
        )
        return spark.range(1, numPartitions=1).select(
            F.inline(pairs_col.cast("array<struct<key: int, value: int>>"))
        )

    return create_key_value_df


def test_unwritten_table_reads_as_empty_only_with_declared_schema(warehouse, table):
    with pytest.raises(FileNotFoundError, match="gold/numbers"):
        table.read()
    assert warehouse.table(table.name, "key int").read().collect() == []


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.gold("numbers")
    table.replace(spark.range(3))
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100, numPartitions=4).select(fail_on_last_row.alias("id"))
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, 10)))
    snapshot_df = table.read()
    table.replace(rows((2, 20)))
    assert values(snapshot_df, "key") == [1]
    assert values(table.read(), "key") == [2]


def test_replayed_step_returns_original_result_without_appending(table, rows):
    table.append(rows((1, 10)), Step("loader", (0,)))
    replayed_df = table.append(rows((1, 99)), Step("loader", (0,)))
    table.append(rows((2, 20)), Step("loader", (1,)))
    table.append(rows((3, 30)), Step("other loader", (0,)))
    assert values(replayed_df, "value") == [10]
    assert values(table.read(), "value") == [10, 20, 30]


@pytest.mark.parametrize(
    ("max_patch_share", "sorted_by"),
    [(0, ["key"]), (1000, ["key"]), (1000, [])],
    ids=["rewritten", "folded", "unsorted"],
)
def test_upserts_replace_rows_by_key_across_compactions(
    warehouse, rows, monkeypatch, max_patch_share, sorted_by
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    monkeypatch.setattr(tables, "MAX_PATCH_SHARE", max_patch_share)
    table = warehouse.table("gold/numbers", layout=Layout(["key"], sorted_by))
    rng, expected = Random(1), []
    for batch_id in range(9):
        keys = (
            [100 * batch_id]
            if batch_id % 3 == 1
            else [rng.choice([None, *range(0, 700, 100)]) for _ in range(4)]
        )
        existing_keys_sql = ", ".join(
            str(key) for key, _ in [(-1, 0), *expected] if key is not None
        )
        table.upsert(
            rows(*((key, batch_id) for key in keys)),
            updates=f"key IN ({existing_keys_sql})",
        )
        expected = [
            (key, value) for key, value in expected if key is None or key not in keys
        ]
        expected += [(key, batch_id) for key in keys]
    for actual_df in (table.read(), warehouse.spark.sql(table.live_sql())):
        assert_same_rows(
            actual_df, [{"key": key, "value": value} for key, value in expected]
        )
    assert len(table.folders()) <= 4
    assert_same_rows(
        table.read_matching(rows((0, 0), (0, 0), (600, 0)), "key"),
        table.read().filter("key IN (0, 600)"),
    )


def test_retention_bounds_folder_count_and_preserves_other_runs_and_replay(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    warehouse.audit("log").append(rows((-1, 0)))
    (previous_run_folder,) = warehouse.audit("log").folders()
    current_warehouse = Warehouse(spark, warehouse.root.path, retention=timedelta(0))
    for batch_id in range(30):
        current_warehouse.audit("log").append(
            rows((batch_id, 0)).filter("key % 3 > 0"), Step("loader", (batch_id,))
        )
        current_warehouse.remove_expired()
        assert len(current_warehouse.root.names("audit/log")) <= 10
    assert current_warehouse.root.holds(previous_run_folder)
    assert values(
        warehouse.audit("log").append(rows((99, 0)), Step("loader", (29,))), "key"
    ) == [29]
    assert values(warehouse.read("audit/log"), "key") == [
        key for key in range(-1, 30) if key % 3
    ]


def test_key_ranges_cover_all_ids_and_exclude_wide_gaps(spark):
    clusters = [
        (-(2**63), -(2**63) + 1, 1),
        (0, 50_000_000, 999),
        (10**12, 10**12 + 5, 1),
        (2**63 - 2, 2**63 - 1, 1),
    ]
    ids_df = union_all(
        [
            *(spark.range(*cluster) for cluster in clusters),
            spark.sql("SELECT bigint(NULL) AS id"),
        ]
    )
    ranges = KeyRanges.covering(ids_df, "id")
    assert (
        len(ranges.spans) <= MAX_RANGES
        and ids_df.filter(~ranges.contain("id")).isEmpty()
    )
    assert sum(high - low for low, high in ranges.spans) < 50_000_010


def test_second_commit_fails_on_write_conflict(table, rows):
    table.replace(rows((1, 10)))
    first_draft, second_draft = (
        table.draft_upsert(rows((1, value))) for value in (11, 12)
    )
    assert values(table.read(), "value") == [10]
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()
    assert values(table.read(), "value") == [11]


def test_exactly_one_concurrent_commit_succeeds(warehouse):
    with ThreadPoolExecutor(8) as pool:
        for name in map("versions/{}".format, range(20)):
            futures = {
                text: pool.submit(warehouse.root.create_text, name, text)
                for text in "abcdefgh"
            }
            succeeded = [
                text for text, future in futures.items() if not future.exception()
            ]
            assert succeeded == [warehouse.root.read_text(name)]


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows((1, 10)))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows((2, 20)).withColumn("value", F.lit("twenty")))


def test_mirror_preserves_source_snapshot_after_vacuum(warehouse, table, rows):
    table.replace(rows((0, 0)))
    table.replace(rows((1, 10), (2, 20)))
    table.upsert(rows((1, 11)))
    mirror = warehouse.gold("mirror")
    mirror.mirror(table, table.read().schema)
    table.upsert(rows((2, 21)))
    table.compact()

    unused_folders = warehouse.unused_folders()
    for folder in unused_folders:
        rmtree(urlparse(folder).path)

    assert len(unused_folders) == 2
    assert values(mirror.read(), "value") == [11, 20]
    assert values(table.read(), "value") == [11, 21]


def test_intermediate_results_use_checkpoint_dir_and_delete_only_their_own_files(
    spark, tmp_path
):
    (tmp_path / "of_another_job").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with staged(spark, spark.range(3)) as staged_df:
                assert all(str(tmp_path) in file for file in staged_df.inputFiles())
            assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]
            materialized_df = materialize(spark.range(3))
    assert all(
        tmp_path in Path(urlparse(file).path).parents
        for file in materialized_df.inputFiles()
    )
    assert values(materialized_df, "id") == [0, 1, 2]
