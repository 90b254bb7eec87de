"""HyperMinHash sketches of word shingles, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

Each shingle is hashed into one of ``BUCKETS`` buckets. A bucket's minimum hash is encoded like a floating-point number
in a 16-bit register: the position of its leading one bit, then the next ``MANTISSA_BITS`` bits. An empty bucket is 0.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from packhouse.llm.batches import to_buffers, from_buffers, lengths_to_offsets

# LSH banding: the false negative rate at a Jaccard similarity of 0.8 is about one in eight million.
BANDS, BAND_ROWS = 40, 5
BUCKETS = BANDS * BAND_ROWS
MANTISSA_BITS = 10

# Number of hash bits used to find a bucket's minimum; a double represents them exactly.
_HASH_BITS = 52


def sketch(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    """Return each text's distinct shingle hash count (``n_shingles``) and its ``registers`` packed as bytes."""
    hashes, offsets = shingle_hashes(texts, shingle_words)
    n_shingles = np.diff(offsets)
    bucket_indices = np.repeat(np.arange(len(texts)) * BUCKETS, n_shingles) + (
        hashes % np.uint64(BUCKETS)
    ).view(np.int64)
    min_hashes = np.full(len(texts) * BUCKETS, 2**_HASH_BITS, np.uint64)
    np.minimum.at(min_hashes, bucket_indices, hashes >> np.uint64(64 - _HASH_BITS))
    fraction, bit_length = np.frexp(np.maximum(min_hashes, 1).astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    registers = (_HASH_BITS + 1 - bit_length).astype(
        np.uint16
    ) << MANTISSA_BITS | mantissa
    for i, text_hashes in enumerate(np.split(hashes, offsets[1:-1])):
        text_hashes.sort()
        n_shingles[i] -= np.count_nonzero(text_hashes[1:] == text_hashes[:-1])
    packed = from_buffers(registers, np.arange(len(texts) + 1) * BUCKETS)
    return pa.StructArray.from_arrays(
        [pa.array(n_shingles), packed], ["n_shingles", "registers"]
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. A text with 1 to ``shingle_words`` words is one shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = tokens.value_parent_indices().to_numpy()[is_word]
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    # Zero-pad each text so that short texts still form a full shingle.
    padded = np.zeros(len(text_indices) + len(texts) * shingle_words, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * shingle_words] = word_hashes
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    starts = np.arange(offsets[-1]) + np.repeat(
        lengths_to_offsets(n_words + shingle_words)[:-1] - offsets[:-1], n_shingles
    )
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        hashes = _mix64(hashes + padded[position:].take(starts))
    return hashes, offsets


def unpack_registers(packed: pa.Array) -> np.ndarray:
    return to_buffers(packed)[0].view(np.uint16).reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Return one 64-bit LSH key per sketch and band, hashed from the band index and its registers."""
    bands = _densify(registers).reshape(-1, BANDS, BAND_ROWS)
    keys = _mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
    for row in range(BAND_ROWS):
        keys = _mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of registers set in either."""
    n_occupied = np.maximum(np.count_nonzero(left | right, axis=1), 1)
    n_matching = np.count_nonzero((left == right) & (left > 0), axis=1)
    collisions = expected_collisions(left_size, right_size)
    return (
        np.clip((n_matching - collisions) / (n_occupied - collisions), 0, 1),
        n_occupied,
    )


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between sketches of two disjoint sets of the given sizes.

    The minimum hash of a bucket with a mean of ``a`` shingles has density ``a * exp(-a * x)``. Between ``low`` and
    ``2 * low``, two such minima collide if they fall into the same equal-width mantissa interval.
    """
    a = left_size[:, None] / BUCKETS
    b = right_size[:, None] / BUCKETS
    low = 0.5 ** np.arange(1, _HASH_BITS + 1)
    total_rate = np.maximum(a + b, 1 / BUCKETS)
    per_bucket = (
        low
        / 2**MANTISSA_BITS
        * a
        * b
        / total_rate
        * (np.exp(-total_rate * low) - np.exp(-total_rate * 2 * low))
    )
    return BUCKETS * per_bucket.sum(axis=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its probe order, to avoid banding bias on short texts."""
    dense = registers.copy()
    sketches, buckets = (
        (registers == 0) & registers.any(axis=1, keepdims=True)
    ).nonzero()
    for probe_buckets in _bucket_probe_orders():
        dense[sketches, buckets] = fill_values = registers[
            sketches, probe_buckets[buckets]
        ]
        sketches = sketches[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


@cache
def _bucket_probe_orders() -> np.ndarray:
    """Return a matrix whose columns are fixed pseudo-random permutations of the bucket indices."""
    return (
        _mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
