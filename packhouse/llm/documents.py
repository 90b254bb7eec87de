"""Helpers for adding findings to documents with arbitrary extra columns and for sampling training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.text import sanitized_text
from packhouse.operators.joins import lookup_join

# Broadcast threshold for tables with a few fixed-width columns (about 30 MB). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000

# Default limit on the number of labelled documents used to train a classifier.
MAX_EXAMPLES = 20_000


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``docs``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in docs.columns):
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns.

    The explode makes Spark evaluate ``struct_col`` once per row instead of inlining it into every downstream filter.
    """
    temp_col = unique_column_name(docs, "record")
    df = docs.withColumn(temp_col, F.explode_outer(F.array(struct_col)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``findings`` on ``join_key``, which may be skewed. ``findings`` must be unique on ``key``."""
    temp_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(temp_col, join_key).drop(*findings.drop("key").columns)
    return lookup_join(
        keyed_docs, findings.withColumnRenamed("key", temp_col), temp_col, how
    ).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if small, to avoid shuffling the texts. It must be materialized, with narrow fixed-width rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash and return their ``text`` and boolean ``label``.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. Examples are
    deduplicated so that a frequently repeated text cannot dominate training.
    """
    if max_examples > MAX_BROADCAST_ROWS:
        raise ValueError(f"max_examples can be {MAX_BROADCAST_ROWS} at most")
    label = F.col(label_col).cast("int")
    labels_by_id = labels.filter(
        label.isin(0, 1) & F.col("doc_id").isNotNull()
    ).groupBy("doc_id")
    consistent_labels = labels_by_id.agg(
        F.min(label).alias("least"), F.max(label).alias("most")
    ).filter("least = most")
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # If an id has several texts, take the minimum so that the sample stays within max_examples.
    one_per_id = examples.groupBy("doc_id", "most").agg(F.min("text").alias("text"))
    return one_per_id.select("text", (F.col("most") == 1).alias("label")).distinct()
