"""An adaptive context-mixing range coder for token ids.

Three predictions are mixed into one distribution for each id:

* order 0: the frequency of each id in the block so far;
* order 1: the id that last followed the previous id;
* order 2: the id that last followed the previous two.

Mixing weights are learned online, conditioned on the previous id and the confidence of the higher orders. Every block
starts from a fresh model and can be decoded independently. Only integer arithmetic is used.

A block is split into lanes of consecutive ids. Lanes share the model and advance in lockstep, one array element each,
but have separate coder state. An encoded block consists of a header, zlib-compressed metadata (the distinct ids and
lane sizes), and the lanes' 32-bit words.
"""

import struct
import zlib
from math import isqrt

import numpy as np

from packhouse.llm.batches import lengths_to_offsets
from packhouse.llm.vocabulary import ID_TYPE

MAX_BLOCK_IDS = 2**23

# A block starts with a CRC-32 of its body, then the header: id count, CRC-32 of the ids, compressed metadata size.
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<III")

_ORDER_2_SLOTS = 2**19
_ORDER_2_FACTOR = 40_503

# Order-0 counts are scaled to this many units per distinct id.
_UNITS_PER_ID = 32

# Pseudo-counts for the prediction outcomes: neither order correct, only order 1, only order 2, and both.
_INITIAL_COUNTS = (8, 0, 0, 1)

# Renormalize by one word when the interval shrinks to this width. The total frequency always stays below it.
_RENORM_THRESHOLD = 2**30
_MAX_WEIGHT = _RENORM_THRESHOLD // 4
_WORD_BITS = 32
_FULL_RANGE = _RENORM_THRESHOLD << _WORD_BITS


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to ``MAX_BLOCK_IDS`` ids."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet, (lanes, steps) = np.flatnonzero(is_present), _block_shape(len(ids))
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1).take(
        np.pad(ids, (0, lanes * steps - len(ids)), "edge")
    )
    words, lane_sizes = _encode(
        symbols.reshape(lanes, steps), _FrequencyModel(len(alphabet), lanes)
    )
    metadata = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lane_sizes]).astype("<u4")
    )
    body = (
        _HEADER.pack(len(ids), zlib.crc32(ids), len(metadata))
        + metadata
        + words.tobytes()
    )
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if it is truncated or fails a checksum."""
    body = block[_CHECKSUM.size :]
    if len(body) < _HEADER.size or _CHECKSUM.unpack_from(block) != (zlib.crc32(body),):
        raise CorruptBlockError("a stored block is damaged")
    n_ids, checksum, metadata_size = _HEADER.unpack_from(body)
    lanes, steps = _block_shape(n_ids)
    deltas, lane_sizes = np.split(
        np.frombuffer(zlib.decompress(body[_HEADER.size :][:metadata_size]), "<u4"),
        [-lanes],
    )
    words = np.frombuffer(body[_HEADER.size + metadata_size :], "<u4")
    symbols = _decode(words, lane_sizes, steps, _FrequencyModel(len(deltas), lanes))
    ids = deltas.cumsum(dtype=ID_TYPE).take(symbols.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a block decodes to other ids than were written")
    return ids


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return a block's lane and step counts. More lanes are faster, but each adds about eight bytes of overhead."""
    lanes = isqrt(n_ids)
    return lanes, -(-n_ids // lanes)


class _FrequencyModel:
    """Adaptive frequency model for one block. Array arguments and results have one element per lane.

    A symbol is an id's index among the block's distinct ids. Its frequency is its scaled count plus the weight of
    each higher order that predicts it. Scaled counts and weights are recomputed whenever the step count doubles.
    """

    def __init__(self, n_symbols: int, lanes: int):
        self._counts = np.zeros(n_symbols, np.int64)
        self._after_one = np.zeros(n_symbols, np.int32)
        self._after_two = np.zeros(_ORDER_2_SLOTS, np.int32)
        self._context_1 = self._context_2 = np.zeros(lanes, np.int64)
        self._was_right = np.zeros(lanes, np.uint8)
        # Four rows per previous symbol, indexed by whether order 2 predicted it and whether both orders now agree.
        self._tallies = np.tile(_INITIAL_COUNTS, (4 * n_symbols, 1))
        self._steps = 0
        self._derive_frequencies()

    def predict(self) -> np.ndarray:
        """Compute the mixed distribution for the next symbol and return its total frequency."""
        self._guess_1, self._guess_2 = self._after_one.take(
            self._context_1
        ), self._after_two.take(self._context_2)
        confidence = (
            self._was_right
            + self._was_right
            + (self._guess_1 == self._guess_2).view(np.uint8)
        )
        self._row = (self._context_1 << 2) + confidence
        self._weight_1, self._weight_2 = self._weights_1.take(
            self._row
        ), self._weights_2.take(self._row)
        return self._weight_1 + self._weight_2 + self._below[-1]

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Find the symbol at a cumulative frequency by removing the mixing weights and indexing the order-0 table."""
        cum_freq = cum_freq.astype(np.int32)
        start_2 = self._below.take(self._guess_2) + self._weight_1 * (
            self._guess_1 < self._guess_2
        )
        cum_freq = np.maximum(np.minimum(cum_freq, start_2), cum_freq - self._weight_2)
        cum_freq = np.maximum(
            np.minimum(cum_freq, self._below.take(self._guess_1)),
            cum_freq - self._weight_1,
        )
        return self._owners.take(cum_freq)

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``symbol`` and return its cumulative and own frequency from before the update."""
        index = symbol.astype(np.int64)
        hit_1 = self._guess_1 == symbol
        hit_2 = self._guess_2 == symbol
        weights_below = self._weight_1 * (self._guess_1 < symbol) + self._weight_2 * (
            self._guess_2 < symbol
        )
        start = self._below.take(index) + weights_below
        frequency = (
            self._frequencies.take(index)
            + self._weight_1 * hit_1
            + self._weight_2 * hit_2
        )

        # When several lanes share a context, the last write wins.
        self._after_one.put(self._context_1, symbol)
        self._after_two.put(self._context_2, symbol)
        self._context_1, self._context_2 = index, (
            self._context_1 * _ORDER_2_FACTOR + index
        ) & (_ORDER_2_SLOTS - 1)
        self._was_right = hit_2.view(np.uint8)
        np.add.at(self._counts, index, 1)
        outcome = self._was_right + self._was_right + hit_1.view(np.uint8)
        np.add.at(self._tallies.ravel(), (self._row << 2) + outcome, 1)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._derive_frequencies()
        return start, frequency

    def _derive_frequencies(self) -> None:
        """Rescale the counts and weight each higher order by its odds against order 0, splitting joint hits evenly."""
        n_symbols = len(self._counts)
        scaled = (
            self._counts * _UNITS_PER_ID * n_symbols // (self._counts.sum() + n_symbols)
        )
        self._frequencies = (1 + scaled).astype(np.int32)
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._owners = np.arange(n_symbols, dtype=np.int32).repeat(self._frequencies)
        misses, *exclusive_hits, joint_hits = self._tallies.T
        weights = (
            self._below[-1]
            * (2 * np.array(exclusive_hits) + joint_hits)
            // (2 * misses)
        )
        self._weights_1, self._weights_2 = np.minimum(weights, _MAX_WEIGHT).astype(
            np.int32
        )


def _encode(
    symbols: np.ndarray, model: _FrequencyModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row of ``symbols`` as a lane. Return the concatenated words and the word count per lane.

    A code value is a sum of two-word terms, each offset by one more word. Carries are propagated at the end.
    """
    lanes, steps = symbols.shape
    low, width = np.zeros(lanes, np.int64), np.full(lanes, _FULL_RANGE)
    terms = np.empty(lanes * (steps + 2), np.int64)
    starts = np.arange(lanes) * (steps + 2)
    ends = starts.copy()

    def shift_out(lane_indices: np.ndarray) -> None:
        offsets = ends[lane_indices]
        terms[offsets], ends[lane_indices], low[lane_indices] = (
            low[lane_indices],
            offsets + 1,
            0,
        )

    for symbol in _blocked_transpose(symbols):
        unit = width // model.predict()
        start, frequency = model.observe(symbol)
        low += unit * start
        width = unit * frequency
        (renorm_lanes,) = (width <= _RENORM_THRESHOLD).nonzero()
        shift_out(renorm_lanes)
        width[renorm_lanes] <<= _WORD_BITS
    for _ in range(2):
        shift_out(np.arange(lanes))

    terms = np.concatenate([terms[start:end] for start, end in zip(starts, ends)])
    words = terms >> _WORD_BITS
    words[1:] += terms[:-1].astype(np.uint32)
    carry_indices = np.flatnonzero(words >> _WORD_BITS)
    while len(carry_indices):
        words[carry_indices] -= 1 << _WORD_BITS
        words[carry_indices - 1] += 1
        carry_indices = carry_indices[words[carry_indices - 1] >> _WORD_BITS > 0] - 1
    return words.astype("<u4"), ends - starts


def _decode(
    words: np.ndarray, lane_sizes: np.ndarray, steps: int, model: _FrequencyModel
) -> np.ndarray:
    """Decode the output of ``_encode``. ``code`` is the code value's offset from the lower bound of its interval."""
    starts = lengths_to_offsets(lane_sizes)[:-1]
    code = words[starts].astype(np.int64) << _WORD_BITS | words[starts + 1]
    width = np.full(len(starts), _FULL_RANGE)
    read_offsets = starts + 2
    symbols = np.empty((steps, len(starts)), np.int32)
    for symbol in symbols:
        unit = width // model.predict()
        symbol[:] = model.symbol_at(code // unit)
        start, frequency = model.observe(symbol)
        code -= unit * start
        width = unit * frequency
        (renorm_lanes,) = (width <= _RENORM_THRESHOLD).nonzero()
        offsets = read_offsets[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[offsets]
        read_offsets[renorm_lanes] = offsets + 1
        width[renorm_lanes] <<= _WORD_BITS
    return _blocked_transpose(symbols)


def _blocked_transpose(matrix: np.ndarray, block_rows: int = 16) -> np.ndarray:
    """Return a transposed copy, processing rows in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), block_rows):
        result[:, start : start + block_rows] = matrix[start : start + block_rows].T
    return result
