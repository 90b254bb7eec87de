"""Cluster inspectors' free-text remarks on failed quality checks into themes, without a predefined list of causes.

Words that describe a cause tend to co-occur, whereas filler words appear everywhere. Nearby word pairs are therefore
scored by frequency and association strength. Each word is assigned its top-scoring pair, and each remark the top pair
among its words. Remarks with the same pair form a theme, which is named after its most frequent wording.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.labels import empty_as_null
from packhouse.functions.scans import FAILURE_KEYWORD, is_failed_check
from packhouse.operators.joins import lookup_join
from packhouse.operators.workforce import with_hub_and_week
from packhouse.sources.scratch import Workspace, materialize

NO_CAUSE = "unspecified"

_CLAUSE_DELIMITER = r"[:;,.!?()\[\]]|\s-+\s"

# Words are stemmed to a fixed-length prefix, so "leaks" matches "leaking", and paired within the co-occurrence window.
_STEM_LENGTH = 4
_COOCCURRENCE_WINDOW = 4

_MAX_THEME_NAME_WORDS = 8


def extract_failure_reason(remarks: Column) -> Column:
    """What a remark says besides its verdict: "FAIL - seal broken" and "seal broken (fail)" give "seal broken".

    Clauses that state the verdict are dropped, unless that leaves nothing.
    """
    text = F.lower(remarks)
    reason_clauses = F.filter(
        F.split(text, _CLAUSE_DELIMITER),
        lambda clause: ~clause.contains(FAILURE_KEYWORD),
    )
    return F.coalesce(
        _normalize_words(F.array_join(reason_clauses, " ")), _normalize_words(text)
    )


def failure_causes(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Count ``failed_checks`` and distinct ``wordings`` per hub, week and ``theme``."""
    failed = with_hub_and_week(events.filter(is_failed_check()), employees)
    counts = materialize(
        failed.groupBy(
            "hub_id",
            "week_start",
            extract_failure_reason(F.col("remarks")).alias("wording"),
        ).count()
    )
    themes = learn_themes(counts.groupBy("wording").agg(F.sum("count").alias("checks")))
    return (
        lookup_join(counts, themes, "wording")
        .groupBy(
            "hub_id", "week_start", F.coalesce("theme", F.lit(NO_CAUSE)).alias("theme")
        )
        .agg(F.sum("count").alias("failed_checks"), F.count("*").alias("wordings"))
    )


def learn_themes(wordings: DataFrame) -> DataFrame:
    """Assign a ``theme`` to each distinct ``wording``, weighted by ``checks``. Wordings with no reason are dropped."""
    words = F.filter(
        F.split("wording", " "), lambda word: ~word.contains(FAILURE_KEYWORD)
    )
    stems = F.array_distinct(
        F.transform(words, lambda word: F.left(word, F.lit(_STEM_LENGTH)))
    )
    with Workspace(wordings.sparkSession) as workspace:
        stemmed = workspace.keep(
            wordings.withColumns(
                {"number": F.monotonically_increasing_id(), "stems": stems}
            )
        )
        best_pair = F.max(F.struct("strength", "pair")).alias("best")
        best_by_stem = (
            _score_stem_pairs(stemmed)
            .withColumn("stem", F.explode("pair"))
            .groupBy("stem")
            .agg(best_pair)
        )
        scored = lookup_join(
            stemmed.select("number", F.explode("stems").alias("stem")),
            best_by_stem,
            "stem",
            "inner",
        )
        assignments = workspace.keep(
            stemmed.join(
                scored.groupBy("number").agg(F.max("best")["pair"].alias("pair")),
                "number",
            )
        )
        top_wording = F.min_by(
            "wording", F.struct(-F.col("checks"), F.length("wording"), "wording")
        )
        names = assignments.groupBy("pair").agg(
            F.substring_index(top_wording, " ", _MAX_THEME_NAME_WORDS).alias("theme")
        )
        return materialize(
            lookup_join(assignments, names, "pair", "inner").select("wording", "theme")
        )


def _score_stem_pairs(stemmed: DataFrame) -> DataFrame:
    """Return the ``strength`` of each ``pair`` of nearby stems: signed squared normalised PMI times log frequency.

    Each stem also forms a lower-weighted pair with itself, to group remarks that share only one informative word.
    Very short words are down-weighted because they are stop words in most languages.
    """
    stems = F.col("stems")

    def build_pairs(stem: Column, index: Column) -> Column:
        return F.transform(
            F.slice(stems, index + 1, _COOCCURRENCE_WINDOW + 1),
            lambda other: F.sort_array(F.array(stem, other)),
        )

    occurrences = stemmed.select(
        "checks", F.explode(F.flatten(F.transform(stems, build_pairs))).alias("pair")
    )
    pairs = occurrences.groupBy("pair").agg(F.sum("checks").alias("both"))
    stem_counts = (
        stemmed.select("checks", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("checks"))
    )
    for side in (0, 1):
        counts = stem_counts.toDF("stem", f"with_{side}")
        pairs = lookup_join(
            pairs.withColumn("stem", F.col("pair")[side]), counts, "stem", "inner"
        ).drop("stem")
    smoothed_total = (stemmed.agg(F.sum("checks")).first()[0] or 0) + 2.0
    self_information = F.log(smoothed_total / F.col("both"))
    npmi = (
        F.log(smoothed_total * F.col("both") / F.col("with_0") / F.col("with_1"))
        / self_information
    )
    is_self_pair = F.col("pair")[0] == F.col("pair")[1]
    weight = F.when(
        is_self_pair, self_information / F.log(F.lit(smoothed_total)) / 2
    ).otherwise(npmi * F.abs(npmi))
    length_factor = F.length(F.array_join("pair", "")) / (2 * _STEM_LENGTH)
    return pairs.select(
        "pair", F.round(weight * length_factor * F.log("both"), 9).alias("strength")
    )


def _normalize_words(text: Column) -> Column:
    """Replace runs of non-letters with a single space and trim. Return null if no words remain."""
    return empty_as_null(F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")))
