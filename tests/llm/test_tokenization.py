"""Test encoding, decoding and token counting against the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from packhouse.llm import bpe
from packhouse.llm.pieces import PieceCache, split_into_pieces
from packhouse.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from packhouse.llm.token_counts import TokenCounter, count_merges, count_tokens
from packhouse.llm.token_files import piece_encoder
from packhouse.llm.vocabulary import ID_TYPE, tokenizer_file
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    create_edge_case_documents,
)

FRAGMENTS = [
    *"aaeinst AZ'.,!?#|<1é\n\t ́ ßİ語",
    "  ",
    "ing",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the ",
]
FRAGMENT_STRATEGY = strategies.sampled_from(FRAGMENTS) | strategies.characters(
    codec="utf-8"
)
TEXT_STRATEGY = strategies.lists(FRAGMENT_STRATEGY, max_size=40).map("".join)


@cache
def loaded(name: str) -> tuple:
    tokenizer_json = Path(tokenizer_file(name).removeprefix("file:")).read_text(
        encoding="utf-8"
    )
    return tuple(
        factory(tokenizer_json)
        for factory in (Tokenizer.from_str, bpe.Codec, TokenCounter, piece_encoder)
    )


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_count_and_decode_match_reference_tokenizer(name, texts):
    tokenizer, codec, counter, piece_cache = loaded(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    batch = pa.array(["left out", *texts]).slice(1)
    ids = codec.encode(batch)
    assert list(map(unpacked, ids.to_pylist())) == expected
    assert piece_cache.joined(batch) == ids
    assert counter.count(batch).to_pylist() == list(map(len, expected))
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_trie_shares_nodes_for_common_prefixes():
    trie = bpe.build_trie(["then", "the", "they", "a"])
    assert trie == {"t": {"h": {"e": {"n": "then", "": "the", "y": "they"}}}, "a": "a"}


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2


def test_piece_cache_recomputes_only_after_eviction():
    computed_pieces = []

    def compute_lengths(pieces: list[str]) -> pa.Array:
        computed_pieces.extend(pieces)
        return pa.array(map(len, pieces), pa.int32())

    piece_cache = PieceCache(compute_lengths, max_bytes=20)
    for text in ("aa bb bb", "aa bb", "aa cc", "", "aa cc bb"):
        assert piece_cache.per_piece(pa.array([text]))[0].to_pylist() == list(
            map(len, split_into_pieces(pa.array([text]))[0].to_pylist())
        )
    assert computed_pieces == ["", "aa", " bb", " cc", " bb"]


def test_encodes_decodes_and_counts_tokens_for_edge_case_rows(spark):
    path = tokenizer_file(WORD_VOCABULARY)
    tokenizer = loaded(WORD_VOCABULARY)[0]
    docs = create_edge_case_documents(spark, "IDS", "n_tokens", "decoded")
    two_step_df = bpe.decode(bpe.encode(docs, path), path)
    for result_df in (bpe.encode_and_decode(docs, path), two_step_df):
        for row in assert_preserves_input(
            result_df.withColumn("listed", bpe.id_array()),
            docs,
            "ids",
            "n_tokens",
            "decoded",
        ):
            expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
            assert (unpacked(row.ids), row.listed, row.n_tokens) == (
                expected,
                expected,
                len(expected),
            )
            assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)
    for row in assert_preserves_input(count_tokens(docs, path), docs, "n_tokens"):
        assert row.n_tokens == len(
            tokenizer.encode(row.text or "", add_special_tokens=False)
        )


def test_empty_input_returns_no_rows(spark):
    for transform in (bpe.encode_and_decode, count_tokens):
        assert (
            transform(documents(spark, []), tokenizer_file(WORD_VOCABULARY)).collect()
            == []
        )


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    config = json.loads(loaded(BYTE_VOCABULARY)[0].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across the ends of words"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixed.json"))
