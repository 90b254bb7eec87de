"""Generate all cross-group set pairs that can meet a Jaccard threshold, without a cross join.

Implements the prefix and positional filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of either suffix
starting at their first common shingle. That shingle must therefore fall within a short prefix of each set, which
excludes high-frequency boilerplate shared by many documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.joins import shuffle_lookup_join
from packhouse.sources.scratch import Workspace


def find_cross_group_candidates(
    sets_df: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return candidate node pairs from ``sets_df`` (``node``, ``group``, distinct ``shingles``).

    The result may contain duplicates but has no false negatives. The larger set of each pair is the probe side. It is
    first joined to one summary row per shingle, group and size, so members of a large group are never paired with each
    other, or with an outside set that none of them can match.
    """
    prefixes = workspace.keep(_prefixes(sets_df, min_percent, workspace))
    index = prefixes.filter("reach >= size").select(
        "shingle",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("node", "group", "size", "reach")
        ),
    )
    bucket_keys = ["shingle", "other_group", "other_size"]
    buckets = index.groupBy(*bucket_keys).agg(F.max("other_reach").alias("best_reach"))
    # Break size ties by group so that equal-sized sets are not matched in both directions.
    is_larger = F.struct("size", "group") > F.struct("other_size", "other_group")
    within_size_bounds = (F.col("other_size") <= F.col("reach")) & (
        F.col("size") <= F.col("best_reach")
    )
    is_candidate = (
        is_larger & within_size_bounds & (F.col("group") != F.col("other_group"))
    )
    probes = shuffle_lookup_join(
        prefixes, buckets, "shingle", "inner", condition=is_candidate
    )
    pairs = shuffle_lookup_join(
        probes,
        index,
        bucket_keys,
        "inner",
        condition=F.col("size") <= F.col("other_reach"),
    )
    return pairs.select("node", "other_node")


def _prefixes(sets_df: DataFrame, min_percent: int, workspace: Workspace) -> DataFrame:
    """Return each set's prefix shingles. ``reach`` is the maximum size of a match that first overlaps there."""
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    hashed = workspace.keep(sets_df.withColumn("shingles", hashes))
    exploded = hashed.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        exploded.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    per_set = shuffle_lookup_join(
        exploded, shared_shingles, "shingle", "inner"
    ).groupBy("node", "group", "size")
    # Shingles unique to one set are the rarest, so they only shorten the remaining suffix.
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("sets", "shingle")), asc=False
    )
    ranked = per_set.agg(by_frequency_desc["shingle"].alias("ranked"))
    postings = ranked.select(
        "node", "group", "size", F.posexplode("ranked").alias("commoner", "shingle")
    )
    suffix_len = F.col("commoner").cast("long") + 1
    max_size = F.call_function(
        "div", suffix_len * (100 + min_percent), F.lit(min_percent)
    ) - F.col("size")
    return postings.filter(
        100 * suffix_len >= min_percent * F.col("size").cast("long")
    ).withColumn("reach", max_size)
