"""Summarize a set of IDs as a few covering ranges, used as filters for Parquet data skipping on sorted tables."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16

# IDs are grouped into buckets of width 2 ** _INITIAL_BUCKET_BITS, widened until at most _MAX_BUCKETS are non-empty.
_MAX_BUCKETS = 2048
_INITIAL_BUCKET_BITS = 10


class KeyRanges(NamedTuple):
    """Inclusive (min, max) ID ranges, and whether null is included."""

    spans: Sequence[Sequence[int]] = ()
    has_null: bool = False

    @classmethod
    def covering(cls, df: DataFrame, column: str) -> "KeyRanges":
        """Compute ranges that cover every value of an integer column, excluding the largest gaps."""
        key = F.col(column).cast("bigint")
        bucket_bits = _INITIAL_BUCKET_BITS
        while True:
            buckets = (
                df.groupBy(F.shiftright(key, bucket_bits))
                .agg(F.min(key), F.max(key))
                .take(_MAX_BUCKETS + 1)
            )
            ranges = sorted((low, high) for _, low, high in buckets if low is not None)
            if len(buckets) <= _MAX_BUCKETS:
                return cls(_merge_ranges(ranges), has_null=len(ranges) < len(buckets))
            interquartile_range = (
                ranges[len(ranges) * 3 // 4][0] - ranges[len(ranges) // 4][0]
            )
            bucket_bits = max(
                bucket_bits + 2, (4 * interquartile_range // _MAX_BUCKETS).bit_length()
            )

    @property
    def is_empty(self) -> bool:
        return not self.spans and not self.has_null

    def union(self, other: "KeyRanges") -> "KeyRanges":
        return KeyRanges(
            _merge_ranges([*self.spans, *other.spans]), self.has_null or other.has_null
        )

    def contain(self, column: str) -> Column:
        """Return a range predicate on ``column`` that is never null and can be pushed down to Parquet."""
        in_range = (
            " OR ".join(
                f"{column} >= {low} AND {column} <= {high}" for low, high in self.spans
            )
            or "false"
        )
        return F.expr(
            f"{column} IS NULL OR {in_range}"
            if self.has_null
            else f"{column} IS NOT NULL AND ({in_range})"
        )


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``MAX_RANGES`` disjoint ranges that cover them."""
    sorted_ranges = sorted(map(tuple, ranges))
    if not sorted_ranges:
        return []
    gaps, upper_bound = [], sorted_ranges[0][1]
    for low, high in sorted_ranges:
        if low > upper_bound + 1:
            gaps.append((upper_bound, low))
        upper_bound = max(upper_bound, high)
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [
        sorted_ranges[0][0],
        *(bound for gap in largest_gaps for bound in gap),
        upper_bound,
    ]
    return list(zip(bounds[::2], bounds[1::2]))
