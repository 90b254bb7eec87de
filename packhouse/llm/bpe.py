"""BPE encoding and decoding. The encoder traverses a trie of words, so shared prefixes are encoded only once.

Removing the last token of a BPE encoding gives the encoding of the remaining text. The only state needed is therefore
the last token of each prefix of a word, and each additional symbol requires computing just one more last token.
"""

import struct
from collections.abc import Iterable
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import apply_in_slices, to_buffers, iter_slices
from packhouse.llm.documents import with_struct_fields
from packhouse.llm.pieces import SLICE_BYTES, PieceCache
from packhouse.llm.text import sanitized_text
from packhouse.llm.vocabulary import (
    ID_BYTES,
    ID_TYPE,
    Vocabulary,
    byte_characters,
    broadcast_vocabulary,
)

# Maps the next character ("" at the end of a word) to a child node, or to the word itself if the subtree has only one.
Trie = dict[str, "Trie | str"]

_DECODE_BYTES = 2**21


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``ids`` (each full text's tokens as little-endian 32-bit integers) and ``n_tokens``, without a shuffle.

    The ids match the ``tokenizers`` library without added special tokens; a special token's string inside
    a text is encoded as that token. A null or empty text has no ids. Runtime is linear in word length.
    """
    get_codec = broadcast_vocabulary(Codec, vocabulary_path)
    ids = apply_in_slices(
        lambda texts: get_codec().encode(texts), sanitized_text(), "binary", SLICE_BYTES
    )
    return _with_token_count(docs.withColumn("ids", ids))


def decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null ids decode to an empty string.

    As in the ``tokenizers`` library, tokens are joined with spaces if the vocabulary has no decoder.
    An out-of-vocabulary id raises an error.
    """
    get_codec = broadcast_vocabulary(Codec, vocabulary_path)
    return docs.withColumn(
        "decoded",
        apply_in_slices(lambda ids: get_codec().decode(ids), _ids_or_empty(), "string"),
    )


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
    get_codec = broadcast_vocabulary(Codec, vocabulary_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    result_struct = apply_in_slices(
        round_trip, sanitized_text(), "ids binary, decoded string"
    )
    return _with_token_count(with_struct_fields(docs, result_struct))


def id_array() -> Column:
    """Return the binary ``ids`` column as an array of integers."""
    return apply_in_slices(
        lambda ids: _to_list_array(ids).cast(pa.list_(pa.int32())),
        _ids_or_empty(),
        "array<int>",
    )


def _ids_or_empty() -> Column:
    return F.coalesce(F.col("ids"), F.lit(b""))


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.expr(f"octet_length(ids) div {ID_BYTES}"))


def _to_list_array(ids: pa.Array) -> pa.ListArray:
    data, offsets = to_buffers(ids)
    return pa.ListArray.from_arrays(
        (offsets // ID_BYTES).astype(np.int32), data.view(ID_TYPE)
    )


def build_trie(words: Iterable[str]) -> Trie:
    """Build a trie from distinct words. Nodes are created only for prefixes shared by at least two words."""
    root: Trie = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth : depth + 1], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1 : depth + 2]: child}
            node, depth = child, depth + 1
    return root


class Codec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, definition: str):
        self._vocabulary = vocabulary = Vocabulary(definition)
        ids = vocabulary.ids
        size = max(vocabulary.ids.values()) + 1
        # Per token: its length in symbols, its merge rank, its right half, and its merges keyed by left token.
        self._length = [1] * size
        self._made_at = [-1] * size
        self._right_half = [-1] * size
        self._partners: list[dict[int, int]] = [{} for _ in range(size)]
        known_tokens = {
            ids[byte + suffix]
            for byte in byte_characters()
            for suffix in ("", vocabulary.word_end)
        }
        for pair, rank in vocabulary.ranks.items():
            left = ids[pair[0]]
            right = ids[pair[1]]
            merged = ids["".join(pair)]
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError(
                    f"each merge must make a new token of earlier ones, unlike {pair}"
                )
            known_tokens.add(merged)
            self._length[merged] = self._length[left] + self._length[right]
            self._made_at[merged], self._right_half[merged] = rank, right
            self._partners[right][left] = merged
        self._spellings, self._separator = _spellings(vocabulary)
        self._memo = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._memo.joined(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        decoded = [pa.array([], pa.string())]
        for id_lists in map(_to_list_array, iter_slices(ids, _DECODE_BYTES)):
            tokens = pa.ListArray.from_arrays(
                id_lists.offsets, self._spellings.take(id_lists.values)
            )
            joined = pc.binary_join(tokens, self._separator).to_pylist()
            decoded.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined], pa.string()
                )
            )
        return pa.concat_arrays(decoded)

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        split = [self._vocabulary.words(piece) for piece in pieces]
        encoded = self._encode_words(
            build_trie(
                {word for words in split for word in words if isinstance(word, str)}
            )
        )
        encoded |= {
            token: struct.pack("<I", token) for token in self._vocabulary.added.values()
        }
        return pa.array(
            [b"".join(map(encoded.get, words)) for words in split], pa.binary()
        )

    def _encode_words(self, trie: Trie) -> dict[str | int, bytes]:
        """Encode the trie depth first. ``last_tokens[k]`` is the last token of the prefix of length ``k + 1``."""
        ids = self._vocabulary.ids
        word_end = self._vocabulary.word_end
        encoded: dict[str | int, bytes] = {}
        last_tokens: list[int] = []
        stack = [(0, *edge) for edge in trie.items()]
        while stack:
            depth, character, child = stack.pop()
            del last_tokens[depth:]
            if isinstance(child, str):
                for character in child[depth:-1]:
                    last_tokens.append(
                        self._last_token(
                            last_tokens, len(last_tokens) + 1, ids[character]
                        )
                    )
                final_token = self._last_token(
                    last_tokens, len(child), ids[child[-1] + word_end]
                )
                encoded[child] = self._read_back(last_tokens, len(child), final_token)
            else:
                last_tokens.append(
                    self._last_token(last_tokens, depth + 1, ids[character])
                )
                stack += [(depth + 1, *edge) for edge in child.items()]
        return encoded

    def _last_token(self, last_tokens: list[int], num_symbols: int, token: int) -> int:
        """Return the last token of a prefix of length ``num_symbols`` that ends in the single-symbol ``token``.

        ``token`` can only merge leftwards. As BPE processes the preceding text, its left neighbours are, from
        latest to earliest, that text's last token, its right half, the right half of that, and so on. It merges
        with the earliest neighbour for which that merge ranks before the one that would consume the neighbour.
        """
        length = self._length
        merge_rank = self._made_at
        right_half = self._right_half
        while length[token] < num_symbols:
            merges_by_left = self._partners[token]
            neighbour = last_tokens[num_symbols - length[token] - 1]
            best_merge, consumed_rank = None, inf
            while consumed_rank > merge_rank[token]:
                merged = merges_by_left.get(neighbour)
                if merged is not None and merge_rank[merged] < consumed_rank:
                    best_merge = merged
                consumed_rank = merge_rank[neighbour]
                neighbour = right_half[neighbour]
            if best_merge is None:
                break
            token = best_merge
        return token

    def _read_back(
        self, last_tokens: list[int], num_symbols: int, final_token: int
    ) -> bytes:
        tokens = [final_token]
        while num_symbols := num_symbols - self._length[tokens[-1]]:
            tokens.append(last_tokens[num_symbols - 1])
        return struct.pack(f"<{len(tokens)}I", *reversed(tokens))


def _spellings(vocabulary: Vocabulary) -> tuple[pa.Array, pa.Scalar]:
    """Return a lookup table from token id to decoded bytes, and the token separator."""
    if vocabulary.decoder not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {vocabulary.decoder} is not supported")
    char_to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    token_bytes = {
        token: (
            bytes(map(char_to_byte.get, text)) if vocabulary.decoder else text.encode()
        )
        for text, token in vocabulary.ids.items()
    } | {token: text.encode() for text, token in vocabulary.added.items()}
    table = pa.array(
        [token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)],
        pa.binary(),
    )
    return table, pa.scalar(b"" if vocabulary.decoder else b" ")
