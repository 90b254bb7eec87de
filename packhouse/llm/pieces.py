"""Pre-tokenize texts at guaranteed token boundaries so that each distinct piece is tokenized only once."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from packhouse.llm.batches import to_buffers, from_buffers

# Tokenization batch size in bytes, and the default size limit for each worker's cached pieces.
SLICE_BYTES = 2**24

_CACHE_SLOTS = 2**22

_GAP, _STOP = 1, 2

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"

# Lookup tables from byte value to the split types allowed just before it, just after it and one byte later.
_SPLIT_BEFORE_FLAGS = bytes(
    _GAP if byte in b" \n" else _STOP if byte in b"!#$%&*,.:;?" else 0
    for byte in range(256)
)
_SPLIT_AFTER_FLAGS = bytes(
    _GAP | _STOP if chr(byte) in ascii_letters else _GAP if byte > 0x20 else 0
    for byte in range(256)
)
_SPLIT_CONTEXT_FLAGS = bytes(
    _STOP if byte in _WIDE_SPACE_BYTES else _GAP | _STOP for byte in range(256)
)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of pieces and return it with per-text offsets.

    A piece starts at a space or newline not preceded by whitespace, or at common punctuation after an ASCII letter.
    """
    content, offsets = to_buffers(texts)
    raw = content.tobytes()
    split_flags = np.frombuffer(
        bytearray(raw.translate(_SPLIT_BEFORE_FLAGS) + b"\0"), np.uint8
    )
    split_flags[1:] &= np.frombuffer(raw.translate(_SPLIT_AFTER_FLAGS), np.uint8)
    split_flags[2:] &= np.frombuffer(raw.translate(_SPLIT_CONTEXT_FLAGS), np.uint8)[:-1]
    split_flags[offsets] = _GAP
    boundaries = np.flatnonzero(split_flags != 0)
    return from_buffers(content, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class PieceCache:
    """Memoizes ``compute`` over text pieces, evaluating only cache misses.

    Pieces and values are stored in Arrow arrays, which use far less memory than a dict. A direct-mapped hash table
    maps each piece to its array index. Caching affects only performance, never results.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = SLICE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._pieces = pa.array([""])
        self._values = compute([""])

    def per_piece(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result of ``split_into_pieces`` with each piece replaced by its computed value."""
        pieces, offsets = split_into_pieces(texts)
        encoded = pieces.dictionary_encode()
        return self._values_of(encoded.dictionary).take(encoded.indices), offsets

    def joined(self, texts: pa.Array) -> pa.Array:
        """Concatenate the binary values of each text's pieces."""
        values, text_offsets = self.per_piece(texts)
        content, piece_offsets = to_buffers(values)
        return from_buffers(content, piece_offsets[text_offsets])

    def _values_of(self, unique_pieces: pa.Array) -> pa.Array:
        strings = unique_pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, strings), np.int64, len(strings)) & (
            _CACHE_SLOTS - 1
        )
        indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._pieces.take(indices), unique_pieces)
        ).to_numpy()
        indices[misses] = len(self._pieces) + np.arange(len(misses))
        values = pa.concat_arrays(
            [self._values, self._compute(strings[misses].tolist())]
        )
        pieces = pa.concat_arrays([self._pieces, unique_pieces.take(misses)])
        result = values.take(indices)
        if len(misses) and pieces.nbytes > self._max_bytes:
            pieces = unique_pieces
            values = result
            indices = np.arange(len(unique_pieces))
            self._slots[:] = 0
        self._pieces, self._values, self._slots[slots] = pieces, values, indices
        return result
