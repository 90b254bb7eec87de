"""Tests for worker-side caching across tasks."""

import pyarrow as pa
from pyspark.sql import functions as F

from packhouse.llm.batches import apply_in_slices, built_once


def test_worker_cache_retains_entries_only_while_tasks_use_them(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, return_type: func)
    builds = []

    def use_cache(texts: pa.Array) -> pa.Array:
        built_once(builds.append, "tables")
        return texts

    def run_and_count_builds(func) -> int:
        results = apply_in_slices(
            func, [pa.array(["one", "two"])], "string", slice_bytes=3
        )
        assert [batch.to_pylist() for batch in results] == [["one"], ["two"]]
        return len(builds)

    assert [
        run_and_count_builds(func)
        for func in (use_cache, use_cache, lambda texts: texts, use_cache)
    ] == [1, 1, 1, 2]
