"""Group near-duplicate documents using HyperMinHash LSH, verifying matches on their full shingle sets.

1. Exact duplicates are collapsed into one sketched text, which is assigned to one LSH bucket per band.
2. Each text in a bucket is compared with one pivot, the member whose shared buckets have the largest total size. A
   group of any size therefore merges into one connected component with at most one comparison per text and band.
3. If a bucket's non-pivot texts still span several components, they may match each other without matching the pivot.
   Prefix filtering finds every such pair that can reach the threshold, without enumerating all pairs in the bucket.

Candidate pairs are prefiltered by their collision-corrected Jaccard estimate, then verified with the exact similarity.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm import hyperminhash
from packhouse.llm.batches import apply_in_slices
from packhouse.llm.documents import broadcast_if_small, join_findings
from packhouse.llm.prefix_filter import find_cross_group_candidates
from packhouse.llm.text import (
    ascii_lower,
    bind,
    digest,
    sanitized_text,
    word_windows,
    extract_words,
)
from packhouse.operators.components import find_connected_components
from packhouse.operators.joins import lookup_join, shuffle_lookup_join
from packhouse.sources.scratch import Workspace, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Pairs whose estimate is more than this many standard errors below the threshold are dropped without verification.
_ESTIMATE_MARGIN = 6

# Batch size for sketching, which needs about 20 times as much memory as its input texts.
_SKETCH_BYTES = 2**20


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component) and ``kept``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``min_percent`` (80 to 100).
    Texts are split into words on ASCII whitespace, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words is one shingle; null texts and texts without words match nothing. Rows match on text only,
    even if they share an id. ``component_id`` is null only if every id in the group is null. ``kept`` is true for all
    rows whose ``doc_id`` equals their ``component_id``, including rows with duplicate ids.
    """
    with Workspace(docs.sparkSession) as workspace:
        texts = _NearDuplicateSearch(
            docs, shingle_words, min_percent, workspace
        ).grouped_texts()
        findings = materialize(texts.select("key", "n_shingles", "component_id"))
    joined = join_findings(docs, digest(sanitized_text()), findings)
    component_id = F.when(F.col("n_shingles").isNull(), F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    with_defaults = joined.withColumns(
        {"n_shingles": F.zeroifnull("n_shingles"), "component_id": component_id}
    )
    return with_defaults.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum ``doc_id``, from each ``group_near_duplicates`` group."""
    with Workspace(docs.sparkSession) as workspace:
        texts = _NearDuplicateSearch(
            docs, shingle_words, min_percent, workspace
        ).grouped_texts()
        duplicates = broadcast_if_small(
            materialize(
                texts.filter("n_rows > 1").select("key", "group", "component_id")
            )
        )
    keyed_docs = docs.select(
        digest(sanitized_text()).alias("key"), "doc_id", F.struct("*").alias("document")
    )
    min_id_docs = lookup_join(keyed_docs, duplicates, "key", "inner").filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    representatives = min_id_docs.groupBy("group").agg(
        F.min_by("document", "key").alias("document")
    )
    return (
        lookup_join(keyed_docs, duplicates, "key", "left_anti")
        .select("document.*")
        .union(representatives.select("document.*"))
    )


def shingle_set(text: Column, shingle_words: int) -> Column:
    return F.array_distinct(
        word_windows(extract_words(ascii_lower(text)), shingle_words)
    )


class _NearDuplicateSearch:
    """A single search run. ``node`` identifies a distinct text, and ``group`` is the minimum node in its component."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        min_percent: int,
        workspace: Workspace,
    ):
        if shingle_words < 1 or not MIN_SIMILARITY_PERCENT <= min_percent <= 100:
            raise ValueError(
                f"a shingle needs a word, and the bands suit thresholds from {MIN_SIMILARITY_PERCENT} to 100"
            )
        self._docs = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
            "key", digest(F.col("text"))
        )
        self._shingle_words = shingle_words
        self._min_percent = min_percent
        self._space = workspace

    def grouped_texts(self) -> DataFrame:
        """Return ``key``, ``n_shingles``, ``group``, ``component_id`` and ``n_rows`` per distinct text with words."""
        persist = self._space.keep
        texts = persist(self._sketched_texts())
        members = persist(self._with_pivots(persist(self._shared_buckets(texts))))
        candidates = persist(self._with_words(texts, members))

        pivot_pairs = members.filter("node != pivot").select("node", "pivot")
        components = find_connected_components(
            self._confirmed(pivot_pairs, candidates), self._space
        )
        unresolved = _filter_nodes(
            candidates, self._unsettled(_with_group(members, components))
        )
        shingle_sets = _with_group(unresolved, components).select(
            "node", "group", self._set("text").alias("shingles")
        )
        extra_edges = self._confirmed(
            find_cross_group_candidates(shingle_sets, self._min_percent, self._space),
            candidates,
        )
        components = find_connected_components(
            components.union(extra_edges), self._space
        )

        grouped = persist(_with_group(texts.drop("registers"), components))
        group_stats = grouped.groupBy("group").agg(
            F.min("first_id").alias("component_id"), F.sum("copies").alias("n_rows")
        )
        return shuffle_lookup_join(grouped, group_stats, "group", "inner")

    def _sketched_texts(self) -> DataFrame:
        compute_sketch = partial(hyperminhash.sketch, shingle_words=self._shingle_words)
        sketch = apply_in_slices(
            compute_sketch,
            F.col("text"),
            "n_shingles long, registers binary",
            _SKETCH_BYTES,
        )
        doc_sketches = self._docs.withColumn("sketch", sketch).select(
            "key", "doc_id", "sketch.*"
        )
        return (
            doc_sketches.groupBy("key", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
            .filter("n_shingles > 0")
        )

    @staticmethod
    def _shared_buckets(texts: DataFrame) -> DataFrame:
        """Return the ``band`` key, ``node`` and bucket size (``crowd``) for buckets with at least two texts."""

        def compute_band_keys(packed: pa.Array) -> pa.Array:
            keys = hyperminhash.band_keys(hyperminhash.unpack_registers(packed))
            return pa.FixedSizeListArray.from_arrays(
                keys.ravel(), hyperminhash.BANDS
            ).cast(pa.list_(pa.int64()))

        bands = apply_in_slices(compute_band_keys, F.col("registers"), "array<long>")
        entries = texts.select("node", F.explode_outer(bands).alias("band"))
        bucket_sizes = (
            entries.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1")
        )
        return shuffle_lookup_join(entries, bucket_sizes, "band", "inner")

    @staticmethod
    def _with_pivots(members: DataFrame) -> DataFrame:
        """Add each bucket's most central node as its ``pivot``. This favors an original over its edited copies."""
        centrality = members.groupBy("node").agg(F.sum("crowd").alias("centrality"))
        scored_by_band = shuffle_lookup_join(
            members, centrality, "node", "inner"
        ).groupBy("band")
        pivots = scored_by_band.agg(
            F.max(F.struct("centrality", "node"))["node"].alias("pivot")
        )
        return shuffle_lookup_join(members.drop("crowd"), pivots, "band", "inner")

    def _with_words(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the sketch and ``text`` of each node that shares a bucket. Later steps need only these texts."""
        sketches = self._space.keep(
            _filter_nodes(texts, members).drop("first_id", "copies")
        )
        candidate_docs = lookup_join(
            self._docs, broadcast_if_small(sketches.select("key")), "key", "left_semi"
        )
        return (
            candidate_docs.select("key", "text")
            .distinct()
            .join(sketches.hint("merge"), "key")
        )

    @staticmethod
    def _unsettled(members: DataFrame) -> DataFrame:
        """Return the non-pivot members of buckets where those members span more than one group."""
        non_pivots = members.filter("node != pivot")
        buckets = non_pivots.groupBy("band").agg(
            (F.min("group") < F.max("group")).alias("mixed")
        )
        return shuffle_lookup_join(
            non_pivots, buckets.filter("mixed"), "band", "left_semi"
        )

    def _confirmed(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the node ``pairs`` that meet the similarity threshold, as (``high``, ``low``) edges."""
        threshold = self._min_percent / 100

        @F.arrow_udf("boolean")
        def passes_prefilter(
            high: pa.Array, low: pa.Array, high_size: pa.Array, low_size: pa.Array
        ) -> pa.Array:
            sketches = hyperminhash.unpack_registers(
                high
            ), hyperminhash.unpack_registers(low)
            estimate, n_occupied = hyperminhash.estimate_jaccard(
                *sketches, high_size.to_numpy(), low_size.to_numpy()
            )
            return pa.array(
                estimate
                >= threshold
                - _ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_occupied)
            )

        def meets_threshold(sets: Column) -> Column:
            overlap = F.size(F.array_intersect(sets[0], sets[1]))
            total_size = F.size(sets[0]).cast("long") + F.size(sets[1])
            return (100 + self._min_percent) * overlap.cast(
                "long"
            ) >= self._min_percent * total_size

        ordered_pairs = pairs.select(
            F.greatest(*pairs.columns).alias("high"),
            F.least(*pairs.columns).alias("low"),
        )
        with_sketches = _join_pair_nodes(
            ordered_pairs.distinct(), candidates, "registers", "n_shingles"
        )
        prefiltered = with_sketches.filter(
            passes_prefilter(
                "high_registers", "low_registers", "high_n_shingles", "low_n_shingles"
            )
        )
        with_texts = _join_pair_nodes(
            prefiltered.select("high", "low"), candidates, "text"
        )
        return with_texts.filter(
            bind(
                F.array(self._set("high_text"), self._set("low_text")), meets_threshold
            )
        ).select("high", "low")

    def _set(self, text_col: str) -> Column:
        return shingle_set(F.col(text_col), self._shingle_words)


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    for side in ("high", "low"):
        prefixed = nodes.select(
            F.col("node").alias(side),
            *(F.col(name).alias(f"{side}_{name}") for name in columns),
        )
        pairs = shuffle_lookup_join(pairs, prefixed, side, "inner")
    return pairs


def _with_group(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = shuffle_lookup_join(nodes, components.toDF("node", "group"), "node")
    return joined.withColumn("group", F.coalesce("group", "node"))


def _filter_nodes(nodes: DataFrame, members: DataFrame) -> DataFrame:
    return shuffle_lookup_join(
        nodes, members.select("node").distinct(), "node", "left_semi"
    )
