"""A blocked Bloom filter, stored as a small table, for pre-filtering rows against a set of keys without a shuffle.

The table has at most ``2 ** _BLOCK_INDEX_BITS`` rows, so it is always safe to broadcast. There are no false
negatives, but an exact join must follow to remove false positives. These become common above roughly ten million
keys, which affects performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key's hash selects a block, and one bit in each of that block's words.
_BLOCK_INDEX_BITS = 18
_WORDS_PER_BLOCK = 4


def bloom_filter_sql(relation: str, columns: Sequence[str]) -> str:
    """Return a SELECT statement that builds a Bloom filter over the ``columns`` of ``relation``."""
    block_index, bit_masks = _bloom_position_sql(columns)
    words = ", ".join(f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items())
    return (
        f"SELECT {block_index} AS _cell, {words} FROM {relation} GROUP BY {block_index}"
    )


def might_contain_sql(columns: Sequence[str]) -> str:
    """Return the join condition for probing a Bloom filter. ``columns`` must have the same types as its keys."""
    block_index, bit_masks = _bloom_position_sql(columns)
    return " AND ".join(
        [
            f"{block_index} = _cell",
            *(
                f"(coalesce({word}, 0) & {mask}) != 0"
                for word, mask in bit_masks.items()
            ),
        ]
    )


def build_bloom_filter(keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a broadcast Bloom filter from ``keys``; the DataFrame equivalent of ``bloom_filter_sql``."""
    block_index, bit_masks = _bloom_position_sql(columns)
    words = (F.bit_or(F.expr(mask)).alias(word) for word, mask in bit_masks.items())
    return F.broadcast(keys.groupBy(F.expr(block_index).alias("_cell")).agg(*words))


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all rows of ``df`` that match ``keys`` on ``columns`` (null-safe), plus possible false positives."""
    cast_keys = keys.select(
        *(
            F.col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in columns
        )
    )
    return df.join(
        build_bloom_filter(cast_keys, columns),
        F.expr(might_contain_sql(columns)),
        "left_semi",
    )


def _bloom_position_sql(columns: Sequence[str]) -> tuple[str, dict[str, str]]:
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    return f"shiftrightunsigned({hash_expr}, {64 - _BLOCK_INDEX_BITS})", bit_masks
