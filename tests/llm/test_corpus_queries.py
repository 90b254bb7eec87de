"""Validate queries on the sample corpus against reference SQL, the tokenizers library and held-out labels."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from packhouse.llm import queries
from packhouse.llm.vocabulary import ID_TYPE
from packhouse.session import map_concurrently
from tests.llm.test_tokenization import loaded
from tests.support import assert_same_rows, records, read_records, run_sql

QUERIES = [
    member
    for member in vars(queries).values()
    if "sf_dir" in getattr(member, "__annotations__", ())
]


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    def collect_sorted(query) -> list[dict]:
        return sorted(records(query(spark, sample_dir)), key=lambda row: row["doc_id"])

    return map_concurrently(spark, collect_sorted, QUERIES)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_records(sample_dir, "documents")
    }


def test_every_query_returns_one_row_per_document(results, texts):
    assert all(
        [row["doc_id"] for row in rows] == sorted(texts) for rows in results.values()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries.TEXT_STATISTICS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.contamination, queries.CONTAMINATION_SQL),
    ],
    ids=["statistics", "near_duplicates", "contamination"],
)
def test_query_matches_reference_sql(results, sample_dir, query, sql):
    expected = run_sql(sample_dir, sql)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in results[query]], expected
    )


def test_token_files_match_reference_tokenizer(results, texts):
    tokenizer = loaded(queries.BYTE_VOCABULARY)[0]
    offset = 0
    for row in results[queries.token_files]:
        ids = np.array(
            [*tokenizer.encode(texts[row["doc_id"]]).ids, queries.END_ID], ID_TYPE
        )
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            offset,
            len(ids),
            zlib.crc32(ids),
        )
        offset += len(ids)


def test_encodings_and_counts_match_reference_tokenizer(results, texts):
    tokenizer = loaded(queries.WORD_VOCABULARY)[0]
    for encoded, counts in zip(
        results[queries.bpe_round_trip], results[queries.token_counts], strict=True
    ):
        text = texts[encoded["doc_id"]]
        ids = tokenizer.encode(text).ids
        assert encoded["ids_sha256"] == sha256(np.array(ids, ID_TYPE)).hexdigest()
        assert (
            encoded["decoded_sha256"]
            == sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest()
        )
        assert (encoded["n_tokens"], counts["n_tokens"], counts["n_bytes"]) == (
            len(ids),
            len(ids),
            len(text.encode()),
        )
        assert counts["over_limit"] == (len(ids) > 2048)


def test_shards_are_balanced_with_correct_sizes_and_checksums(results, texts):
    rows = results[queries.shards]
    assert sorted(row["slot"] * 8 + row["shard"] for row in rows) == list(
        range(len(texts))
    )
    for row in rows:
        content = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )


def test_toxicity_beats_baseline_on_held_out_labels(results, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(sample_dir, "labels")}
    rows = results[queries.toxicity]
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    eval_pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(predicted != toxic for predicted, toxic in eval_pairs) <= 0.5 * sum(
        toxic for _, toxic in eval_pairs
    )


def test_both_quality_filters_agree_with_labels(results, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    for query in (queries.quality_rules, queries.quality_classifier):
        eval_rows = [
            row
            for row in results[query]
            if row["doc_id"] in labels and not row.get("base_failed")
        ]
        assert (
            np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.98
        )


def test_detects_licenses_in_documents_that_mention_them(results, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|rights reserved", text)
    }
    assert (
        {row["doc_id"] for row in results[queries.licenses] if row["n_licenses"]}
        == expected_ids
        != set()
    )
