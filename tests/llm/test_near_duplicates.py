"""Test near-duplicate grouping against brute-force comparison, and sketches against exact Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from packhouse.llm import hyperminhash
from packhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from packhouse.llm.prefix_filter import find_cross_group_candidates
from packhouse.sources.scratch import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_input,
    documents,
    create_edge_case_documents,
    prose,
    table,
)
from tests.support import get_query_plan, values


def shingles(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
        if words
    }


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def find_connected_components(shingle_sets: list[set]) -> list[int]:
    component_ids = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        if component_ids[i] != component_ids[j] and is_near_duplicate(
            shingle_sets[i], shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["x", "y", f"z{rng.random()}"])
    return " ".join(words)


def compute_sketches(
    texts: list[str], shingle_words: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    sketches = hyperminhash.sketch(pa.array(texts), shingle_words)
    return (
        hyperminhash.unpack_registers(sketches.field("registers")),
        sketches.field("n_shingles").to_numpy(),
    )


def numbers(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


def test_groups_match_brute_force_comparison(spark):
    rng = Random(0)
    variants_without_original = [
        apply_random_edits(prose("crowd", 120), rng.randint(1, 4), rng)
        for _ in range(400)
    ]
    chain = [numbers(9 * i, 100) for i in range(40)]
    threshold_boundary_texts = [
        numbers(1000 * n, length) for n in range(1, 40) for length in (103, 83 - n % 2)
    ]
    shared_passage_texts = [
        f"{prose('passage', 100)} {prose(i, rng.randint(5, 40))}" for i in range(150)
    ]
    short_texts = [
        "a b c d e f g h",
        "A  b c\nd e f g",
        "a b",
        "A B ",
        "a b c",
        "É",
        "é",
    ]
    texts = [
        *variants_without_original,
        *chain,
        *threshold_boundary_texts,
        *shared_passage_texts,
        *short_texts,
    ]
    texts += [*EDGE_CASE_TEXTS * 2, *[prose("copied", 50)] * 300]
    rng.shuffle(texts)

    rows = (
        group_near_duplicates(documents(spark, texts), shingle_words=4)
        .orderBy("doc_id")
        .collect()
    )

    shingle_sets = [shingles(text, 4) for text in texts]
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert [row.component_id for row in rows] == find_connected_components(shingle_sets)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_assigns_group_to_every_edge_case_row(spark):
    docs = create_edge_case_documents(
        spark, "Kept", "n_shingles", "component_id", "group", "node"
    )
    rows = assert_preserves_input(
        group_near_duplicates(docs), docs, "kept", "n_shingles", "component_id"
    )
    assert [(row.doc_id, row.component_id) for row in rows if not row.kept] == [
        (None, 101)
    ]


def test_deduplication_keeps_one_copy_of_duplicates_and_all_blank_texts(spark):
    docs = create_edge_case_documents(spark, "group", "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = deduplicated_df.collect()
    assert [row.doc_id for row in rows if row.text == prose("copied", 60)] == [101]
    assert len(rows) == docs.count() - 2


def test_broadcasts_only_counted_keys_even_for_small_inputs(spark, monkeypatch, capsys):
    plans, original_keep = [], Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda self, df: plans.append(get_query_plan(df, capsys))
        or original_keep(self, df),
    )
    docs = documents(spark, [f"{prose('copied', 200)} {i}" for i in range(20)])
    assert values(drop_near_duplicates(docs), "doc_id") == [0]
    (broadcast_join,) = (
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )
    assert "key#" in broadcast_join and "LeftSemi" in broadcast_join


def test_handles_empty_input_and_rejects_low_threshold(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="thresholds from 80"):
        group_near_duplicates(documents(spark, []), min_percent=50)


def test_prefix_filter_finds_all_matches_and_prunes_large_group_candidates(spark):
    rng = Random(0)
    small_sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(150)]
    base_set = set(range(100, 200))
    members = [base_set - {100 + i % 100} | {1000 + i} for i in range(300)]
    non_members = [
        set(rng.sample(sorted(base_set), 86)) | set(range(n * 20, n * 20 + 14))
        for n in range(500, 700)
    ]
    sets = [*members, *non_members, *small_sets]
    rows = (
        (node, 0 if node < len(members) else node, list(map(str, shingle_set)))
        for node, shingle_set in enumerate(sets)
    )
    with Workspace(spark) as workspace:
        candidates_df = find_cross_group_candidates(
            table(spark, "node long, group long, shingles array<string>", rows),
            80,
            workspace,
        )
        pairs = {tuple(sorted(row)) for row in candidates_df.collect()}
    small_set_pairs = set(
        combinations(range(len(sets) - len(small_sets), len(sets)), 2)
    )
    assert (
        {(i, j) for i, j in small_set_pairs if is_near_duplicate(sets[i], sets[j])}
        <= pairs
        <= small_set_pairs
    )


@pytest.mark.parametrize("size", [10, 200, 5000])
def test_estimates_are_unbiased_and_similar_sets_share_bands(size):
    starts = range(0, 100 * 10_000, 10_000)
    full, full_sizes = compute_sketches([numbers(start, size) for start in starts])
    subset, subset_sizes = compute_sketches(
        [numbers(start, size * 8 // 10) for start in starts]
    )
    assert hyperminhash.estimate_jaccard(full, subset, full_sizes, subset_sizes)[
        0
    ].mean() == pytest.approx(0.8, abs=0.01)
    band_matches = hyperminhash.band_keys(full) == hyperminhash.band_keys(subset)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.8**hyperminhash.BAND_ROWS, abs=0.04)


def test_disjoint_sets_match_expected_collision_count():
    registers, sizes = compute_sketches(
        [numbers(start, 1000) for start in range(0, 300_000, 1000)]
    )
    left, right = np.triu_indices(len(registers), 1)
    observed = (
        ((registers[left] == registers[right]) & (registers[left] > 0))
        .sum(axis=1)
        .mean()
    )
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(sizes[:1], sizes[:1])[0], rel=0.1
    )
