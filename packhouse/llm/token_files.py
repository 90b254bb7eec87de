"""Read and write a corpus as range-coded token ids, sorted by ascending ``doc_id``.

The files are Parquet, which gives atomic writes on any file system and splittable reads. Each row is a frame of whole
documents, stored as one independent ``range_coder`` block, or several if a document is very long.

=========  ==========================================================
part       zero-based index of the ``doc_id`` range partition
offset     number of token ids before the frame in its partition
n_ids      number of token ids in the frame
doc_ids    document ids in the frame, in order
lengths    token count of each document, including the end id
blocks     compressed token ids
=========  ==========================================================
"""

import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from packhouse.llm.batches import (
    to_buffers,
    from_buffers,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
)
from packhouse.llm.pieces import SLICE_BYTES, PieceCache
from packhouse.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from packhouse.llm.text import sanitized_text
from packhouse.llm.vocabulary import (
    ID_BYTES,
    ID_TYPE,
    byte_characters,
    load_tokenizer,
    broadcast_vocabulary,
)
from packhouse.operators.joins import sort_by_range

# Frames are large, so check the page size after every row and keep row groups small enough to hold only a few.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**24,
}

# Latin letters with an optional leading space, which the standard byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

_FRAME_COLUMNS = "offset long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_FRAME_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)


class _Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    block_ids: int = MAX_BLOCK_IDS // 2,
) -> None:
    """Encode each full text with ``tokenizers``, append ``end_id`` and write the result to a new directory ``path``.

    Null or empty text encodes to just ``end_id``. Rows are sorted by ``doc_id``, nulls first, with ties broken by text
    hash. Duplicates are kept and other columns are dropped. Empty input produces a directory with no frames.
    A block ends with the document that brings it to ``block_ids`` tokens; smaller blocks seek faster but compress less.
    """
    if not 0 < 2 * block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must be from 1 to {MAX_BLOCK_IDS // 2}")
    get_encoder = broadcast_vocabulary(piece_encoder, vocabulary_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                data, offsets = to_buffers(get_encoder().joined(texts))
                for ids in np.split(data.view(ID_TYPE), offsets[1:-1] // ID_BYTES):
                    yield _Document(next(doc_ids), np.append(ids, np.uint32(end_id)))

    prepare_workers()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    sorted_texts = sort_by_range(texts, "doc_id", F.xxhash64("text"))
    frames = sorted_texts.mapInArrow(
        lambda batches: _compress_frames(tokenize(batches), block_ids), _FRAME_COLUMNS
    )
    frames.withColumn("part", F.spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    The read fails if a block is corrupt.
    """
    frames = spark.read.schema(f"part int, {_FRAME_COLUMNS}").parquet(path)
    # One row per write task, so the unpartitioned window stays small.
    sizes = frames.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias(
            "part_start"
        ),
    )
    rebased = frames.join(F.broadcast(offsets), "part").withColumn(
        "offset", F.col("part_start") + F.col("offset")
    )
    prepare_workers()
    return rebased.mapInArrow(
        _decompress_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def piece_encoder(definition: str) -> PieceCache:
    """Build a caching encoder. Plain words go directly to the BPE model when preprocessing cannot change them."""
    tokenizer = load_tokenizer(definition)
    byte_to_char = byte_characters()
    splitter = tokenizer.pre_tokenizer
    bpe_tokenize = tokenizer.model.tokenize
    is_split_only = (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and not splitter.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_added_words = any(
        _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
    )

    def encode_piece(piece: str) -> list[int]:
        if is_split_only and not has_added_words and _PLAIN_WORD.fullmatch(piece):
            return [
                token.id
                for token in bpe_tokenize(
                    charmap_decode(piece.encode(), "strict", byte_to_char)[0]
                )
            ]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    def encode_batch(pieces: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for piece in pieces:
            ids += encode_piece(piece)
            offsets.append(len(ids))
        return from_buffers(np.array(ids, ID_TYPE), np.array(offsets))

    return PieceCache(encode_batch)


def _compress_frames(
    documents: Iterable[_Document], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Compress one partition's documents into frames."""
    offset = 0
    for batch in _batch_documents(documents, block_ids):
        ids = np.concatenate([document.ids for document in batch])
        frame = {
            "offset": offset,
            "n_ids": len(ids),
            "doc_ids": [document.doc_id for document in batch],
            "lengths": [len(document.ids) for document in batch],
            "blocks": [
                encode_block(block)
                for block in np.array_split(ids, max(1, len(ids) // block_ids))
            ],
        }
        yield pa.RecordBatch.from_pylist([frame], _FRAME_SCHEMA)
        offset += len(ids)


def _decompress_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress frames into documents. Each frame's ``offset`` must be relative to the start of the corpus."""
    for frame in (frame for batch in batches for frame in batch.to_pylist()):
        ids = np.concatenate([decode_block(block) for block in frame["blocks"]])
        offsets = lengths_to_offsets(frame["lengths"])
        if not len(ids) == offsets[-1] == frame["n_ids"]:
            raise CorruptBlockError(
                "the blocks of a frame don't add up to its documents"
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_buffers(ids, offsets),
            }
        )


def _batch_documents(
    documents: Iterable[_Document], target_tokens: int
) -> Iterator[list[_Document]]:
    """Batch consecutive documents, flushing each batch as soon as it reaches ``target_tokens``."""
    batch, num_tokens = [], 0
    for document in documents:
        batch.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= target_tokens:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch
