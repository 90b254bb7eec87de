"""Count BPE tokens without generating token ids: a word's token count is its symbol count minus its merge count."""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from packhouse.llm.batches import apply_in_slices, lengths_to_offsets
from packhouse.llm.pieces import SLICE_BYTES, PieceCache
from packhouse.llm.text import sanitized_text
from packhouse.llm.vocabulary import Vocabulary, broadcast_vocabulary


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE vocabulary, without a shuffle.

    BOS and EOS tokens are not added, and a special token that appears in the text counts as one token. Null or
    empty text has zero tokens. A word of length ``n`` takes ``O(n log n)`` time.
    """
    get_counter = broadcast_vocabulary(TokenCounter, vocabulary_path)
    counts = apply_in_slices(
        lambda texts: get_counter().count(texts), sanitized_text(), "long", SLICE_BYTES
    )
    return docs.withColumn("n_tokens", counts)


class TokenCounter:
    def __init__(self, definition: str):
        self._vocabulary = Vocabulary(definition)
        self._memo = PieceCache(
            lambda pieces: pa.array(
                [self._count_piece(piece) for piece in pieces], pa.int32()
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._memo.per_piece(texts)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    def _count_piece(self, piece: str) -> int:
        vocabulary = self._vocabulary
        return sum(
            (
                len(word) - count_merges(vocabulary.symbols(word), vocabulary.ranks)
                if isinstance(word, str)
                else 1
            )
            for word in vocabulary.words(piece)
        )


def count_merges(word: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, merging the lowest-ranked pair first and the leftmost on ties.

    Symbols are stored in a doubly linked list and adjacent pairs in a min-heap. The heap uses lazy deletion:
    entries invalidated by an earlier merge are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The last element (also index -1) is a sentinel for both ends of the list and never merges.
    symbols = [*word, ""]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges
