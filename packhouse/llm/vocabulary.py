"""Load byte-level BPE vocabularies in the ``tokenizers`` JSON format and broadcast them to executors."""

import json
import os
import posixpath
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from packhouse.llm.batches import Built, built_once
from packhouse.llm.pieces import split_into_pieces
from packhouse.sources.folders import Folder

# Token ids are serialised as binary values of contiguous little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

MAX_FILE_BYTES = 2**26

# Covers every kind of boundary that ``split_into_pieces`` splits on.
_PROBE_TEXT = "It's one, two.Three,four...\nfive!\n\n six  7 é ß\t. end "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the ``file:`` URI of a vocabulary in the local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"file:{os.path.abspath(os.path.join(folder or os.environ['TOKENIZER_DIR'], name))}"


def broadcast_vocabulary(
    factory: Callable[[str], Built], path: str
) -> Callable[[], Built]:
    """Broadcast the vocabulary file at ``path`` and return a getter for each worker's cached ``factory(content)``."""
    spark = SparkSession.active()
    folder = Folder(spark, posixpath.dirname(path) or ".")
    name = posixpath.basename(path)
    if folder.size(name) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    definition = folder.read_text(name)
    _validate_split_boundaries(load_tokenizer(definition), path)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: built_once(factory, broadcast_definition.value)


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_characters() -> str:
    """Return the byte-to-character table: printable bytes map to themselves, the rest to U+0100 and above."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    placeholders = (character for character in alphabet if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    )


def _validate_split_boundaries(tokenizer: Tokenizer, path: str) -> None:
    probe = _PROBE_TEXT + "".join(
        f"a{token.content} b "
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    pieces = split_into_pieces(pa.array([probe]))[0].to_pylist()
    piecewise_ids = [
        token
        for piece in pieces
        for token in tokenizer.encode(piece, add_special_tokens=False).ids
    ]
    if piecewise_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"tokens of {path} reach across the ends of words")


class Vocabulary:
    """A BPE model's token ids and merge ranks, with the normalizer and pre-tokenizer defined in its file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE is supported, not {model['type']} with {unsupported}"
            )
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        if any(
            byte + suffix not in self.ids
            for byte in byte_characters()
            for suffix in ("", self.word_end)
        ):
            raise ValueError("the vocabulary must have a token for every byte")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks: dict[tuple[str, str], int] = {
            (left, right): rank for rank, (left, right) in enumerate(pairs)
        }
        self.added: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.decoder: str | None = (config["decoder"] or {}).get("type")

        longest_first = sorted(self.added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        tokenizer = load_tokenizer(definition)
        self._normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str | int]:
        """Pre-tokenize ``text`` into words with one character per byte. Added tokens never merge and become ids."""
        words: list[str | int] = []
        for index, segment in enumerate(self._around_added(text)):
            if index % 2:
                words.append(self.added[segment])
            else:
                words += [word for word, _ in self._split(self._normalize(segment))]
        return words

    def symbols(self, word: str) -> list[str]:
        """Return a word's initial symbols, before any merges."""
        symbols = list(word)
        symbols[-1] += self.word_end
        return symbols
