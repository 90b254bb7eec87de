"""Test that the range coder and token files round-trip losslessly."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from packhouse.llm.queries import BYTE_VOCABULARY
from packhouse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from packhouse.llm.token_files import read_token_files, write_token_files
from packhouse.llm.vocabulary import ID_TYPE, tokenizer_file
from tests.llm.corpus import documents, create_edge_case_documents, prose
from tests.llm.test_tokenization import loaded, unpacked
from tests.support import settings as spark_settings

IDS = strategies.integers(0, 3) | strategies.integers(0, 250_000)


def block(ids) -> np.ndarray:
    return np.resize(np.array(ids, ID_TYPE), 250_001)


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(encode_block(ids)) / len(ids)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(strategies.lists(IDS, min_size=1, max_size=300))
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, ID_TYPE))).tolist() == ids


def test_long_blocks_with_extreme_distributions_round_trip():
    rng = np.random.default_rng(0)
    rare_id_cases = [*[9] * 99_999, 0], [*[0] * 99_999, 9]
    high_cardinality_cases = rng.permutation(250_001), rng.zipf(1.2, 10**5) % 50_000
    for ids in map(block, [[7], [1, 2, 1, 3], *rare_id_cases, *high_cardinality_cases]):
        assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_compresses_predictable_sequences():
    rng = np.random.default_rng(0)
    uniform_bits = bits_per_id(block(rng.integers(64, size=250_001)))
    skewed_bits = bits_per_id(
        block(rng.integers(64, size=250_001) * (rng.random(250_001) < 0.2))
    )
    first_order_bits = bits_per_id(block(rng.permutation(64)))
    second_order_bits = bits_per_id(
        block(np.concatenate([rng.permutation(64) for _ in range(3)]))
    )
    assert 6 < uniform_bits < 6.3
    assert skewed_bits < 2.4
    assert first_order_bits < 0.4
    assert second_order_bits < 1.8


def test_prose_compression_beats_deflate_and_zero_order_entropy():
    ids = np.array(loaded(BYTE_VOCABULARY)[0].encode(prose(0, 100_000)).ids, ID_TYPE)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert bits_per_id(ids) < -probabilities @ np.log2(probabilities)
    assert bits_per_id(ids) < 8 * len(
        zlib.compress(ids.astype("<u2").tobytes(), 9)
    ) / len(ids)


def test_detects_corrupted_and_truncated_blocks():
    encoded = encode_block(np.arange(40, dtype=ID_TYPE))
    bit_flipped = (
        encoded[:i] + bytes([encoded[i] ^ 4]) + encoded[i + 1 :]
        for i in range(len(encoded))
    )
    for corrupted in (*bit_flipped, encoded[:-4], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


def test_token_files_preserve_edge_case_rows_in_doc_id_order(spark, tmp_path):
    docs = create_edge_case_documents(spark, "part", "offset").repartition(3)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs,
            str(tmp_path / "tokens"),
            tokenizer_file(BYTE_VOCABULARY),
            end_id=2,
            block_ids=1000,
        )
    rows = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()

    tokenizer = loaded(BYTE_VOCABULARY)[0]
    expected = [
        (row.doc_id, [*tokenizer.encode(row.text or "").ids, 2])
        for row in docs.collect()
    ]
    assert sorted(
        ((row.doc_id, unpacked(row.ids)) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list((tmp_path / "tokens").glob("part-*"))) > 1


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(BYTE_VOCABULARY),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
