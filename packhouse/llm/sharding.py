"""Deterministic shuffling into balanced shards, with each row's shard and slot computed from its row number."""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.llm.documents import join_findings, unique_column_name
from packhouse.llm.text import bind
from packhouse.operators.joins import sort_by_range
from packhouse.sources.scratch import materialize

_FEISTEL_STEPS = 6

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, below the partition id.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0 to ``size - 1``, based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains".

    A Feistel network permutes the cells of a nearly square grid with at least ``size`` cells. A value that maps to a
    padding cell is permuted again until it is in range (cycle walking). No padding cell is visited twice.
    """

    size: int
    seed: int

    def position_of(self, number: Column) -> Column:
        return self._walk(number, backwards=False)

    def number_at(self, position: Column) -> Column:
        """Return the number that maps to ``position``. This is the inverse of ``position_of``."""
        return self._walk(position, backwards=True)

    @property
    def _sides(self) -> tuple[int, int]:
        width = isqrt(self.size) + 1
        return max(1, -(-self.size // width)), width

    def _walk(self, start: Column, backwards: bool) -> Column:
        height, width = self._sides
        padding_cells = F.array_repeat(F.lit(True), height * width - self.size)

        def advance(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                self._feistel(cell, backwards)
            )

        return bind(
            self._feistel(start.cast("long"), backwards),
            lambda cell: F.when(cell < self.size, cell).otherwise(
                F.aggregate(padding_cells, cell, advance)
            ),
        )

    def _feistel(self, cell: Column, backwards: bool) -> Column:
        """Apply the Feistel rounds, alternately shifting the row and the column by a hash of the other."""
        height, width = self._sides
        sign, first_round, last_round = (
            (-1, _FEISTEL_STEPS, 1) if backwards else (1, 1, _FEISTEL_STEPS)
        )

        def apply_round(coords: Column, round_id: Column) -> Column:
            def shift_axis(
                axis: str, other_axis: str, size: int, parity: int
            ) -> Column:
                shift = F.pmod(
                    F.xxhash64(
                        F.lit(self.seed).cast("long"), round_id, coords[other_axis]
                    ),
                    size,
                )
                return F.when(
                    round_id % 2 == parity, F.pmod(coords[axis] + sign * shift, size)
                ).otherwise(coords[axis])

            return F.struct(
                shift_axis("y", "x", height, 1).alias("y"),
                shift_axis("x", "y", width, 0).alias("x"),
            )

        coords = F.struct(
            F.call_function("div", cell, F.lit(width)).alias("y"),
            (cell % width).alias("x"),
        )
        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        return F.aggregate(
            rounds, coords, apply_round, lambda acc: acc["y"] * width + acc["x"]
        )


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row; slots are contiguous from 0.

    A row's shuffled position is ``slot * n_shards + shard``. It depends only on the data and the ``seed``, not on
    storage layout or partitioning. Duplicate texts and rows are distributed like any others.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = add_row_numbers(docs)
    permuted = numbered.withColumn(
        "slot", Permutation(n_rows, seed).position_of(F.col("row_number"))
    )
    return permuted.withColumns(
        {
            "shard": (F.col("slot") % n_shards).cast("int"),
            "slot": F.expr(f"slot div {n_shards}"),
        }
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard. Reading files in name order yields slot order."""
    sort_by_range(sharded_docs, "shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based ``row_number``, ordered by ``doc_id`` (nulls first) then row hash. Also return the row count.

    Each range partition is numbered independently and materialized, so executor loss can't change the numbering.
    """
    counter_col = unique_column_name(docs, "counter")
    hashed = docs.withColumn(counter_col, F.xxhash64(F.struct("*").cast("string")))
    ordered = sort_by_range(hashed, "doc_id", counter_col)
    materialized = materialize(
        ordered.withColumn(counter_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(counter_col, _COUNTER_BITS)
    # One row per shuffle partition.
    sizes = materialized.groupBy(partition_id.alias("key")).count()
    offsets = sizes.select(
        "key",
        (F.sum("count").over(Window.orderBy("key")) - F.col("count")).alias(
            "row_number"
        ),
    )
    with_offsets = join_findings(
        materialized, partition_id, F.broadcast(offsets), "inner"
    )
    row_number = F.col("row_number") + F.col(counter_col) % 2**_COUNTER_BITS
    return (
        with_offsets.withColumn("row_number", row_number).drop(counter_col),
        materialized.count(),
    )
