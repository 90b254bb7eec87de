"""Hierarchical empirical Bayes quality scoring that combines a text classifier with a per-site prior.

The classifier produces a log likelihood ratio (the evidence) for each text. Mean scores over the corpus then estimate
the rate of high-quality documents at the corpus, host and path levels. Each level is shrunk towards its parent, more
strongly when it has few documents or the between-group variance is low. A document's evidence is added to the log odds
of its leave-one-out rate, which serves as the prior.
"""

import zlib
from functools import cache
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import apply_in_slices
from packhouse.llm.documents import (
    MAX_EXAMPLES,
    broadcast_if_small,
    join_findings,
    sample_labelled_texts,
)
from packhouse.llm.logistic import fit_logistic
from packhouse.llm.text import WORD_PATTERN, digest, sanitized_text
from packhouse.operators.joins import lookup_join
from packhouse.sources.scratch import Workspace, materialize

MIN_QUALITY = 0.5

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = _KINDS = range(6)
_NUM_FEATURES = len(_KINDS) ** 2 + 3

# Measure repetition in passages of this many characters so that long texts don't look repetitive.
_PASSAGE_LENGTH = 2000
_L2_PENALTY = 0.05

# Clip site priors away from 0 and 1 so that a document's own evidence can still override them.
_MIN_UNCERTAINTY = 0.01


class QualityModel(NamedTuple):
    """Linear model with evidence ``weights @ extract_text_features(text) + bias`` and label prior ``base_log_odds``."""

    weights: np.ndarray
    bias: float
    base_log_odds: float


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the document classifier on the full texts of up to ``max_examples`` ``labels`` (``doc_id``, ``quality``).

    If either class is missing, evidence is zero and scores depend only on the smoothed label odds (1:1 with no labels).
    """
    examples = sample_labelled_texts(docs, labels, "quality", max_examples).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    feature_col = apply_in_slices(
        lambda texts: pa.array(list(_feature_matrix(texts))),
        F.col("text"),
        "array<double>",
    )
    rows = sorted(examples.select(feature_col.alias("profile"), "label").collect())
    is_positive = np.array([row.label for row in rows], bool)
    base_log_odds = float(
        np.log((is_positive.sum() + 0.5) / ((~is_positive).sum() + 0.5))
    )
    if is_positive.all() or not is_positive.any():
        return QualityModel(np.zeros(_NUM_FEATURES), 0.0, base_log_odds)
    features = np.array([row.profile for row in rows])
    feature_means = features.mean(axis=0)
    weights, bias = fit_logistic(features - feature_means, is_positive, _L2_PENALTY)
    return QualityModel(
        weights, bias - float(weights @ feature_means) - base_log_odds, base_log_odds
    )


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Add ``evidence``, ``host_rate``, ``path_rate``, the posterior ``quality_score`` and ``kept``.

    ``host`` and ``path`` identify the document's site; see ``parse_site``. A null host or path falls back to the parent
    level's rate. A text without words has null evidence, is excluded from site statistics, scores 0 and is not kept.
    Duplicate rows are counted separately. The ``MIN_QUALITY`` threshold is inclusive.
    """
    with Workspace(docs.sparkSession) as workspace:
        scores = materialize(
            _compute_quality_scores(docs, model, host, path, workspace)
        )
    return join_findings(docs, _key(host, path), scores)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as kept, preserving the input schema."""
    with Workspace(docs.sparkSession) as workspace:
        rejected = materialize(
            _compute_quality_scores(docs, model, host, path, workspace)
            .filter("NOT kept")
            .select("key")
        )
    return join_findings(
        docs, _key(host, path), broadcast_if_small(rejected), "left_anti"
    )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract the host and top-level directory from a URL. Both are null for a malformed URL."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def extract_text_features(text: str) -> np.ndarray:
    """Extract language-agnostic features: character-class bigram frequencies and repetition metrics."""
    bigrams = np.zeros(len(_KINDS) ** 2)
    n_words = n_distinct = n_repeats = 0
    for start in range(0, len(text), _PASSAGE_LENGTH):
        passage = text[start : start + _PASSAGE_LENGTH + 1]
        char_classes = _character_kinds().take(
            np.frombuffer(passage.encode("utf-32-le"), "<u4"), mode="clip"
        )
        bigrams += np.bincount(
            char_classes[:-1] * len(_KINDS) + char_classes[1:], minlength=len(bigrams)
        )
        words = passage.split()
        n_words = n_words + len(words)
        n_distinct = n_distinct + len(set(words))
        n_repeats += sum(map(str.__eq__, words, words[1:]))
    content = text.encode()
    zlib_ratio = min(1, len(zlib.compress(content, 1)) / max(1, len(content)))
    return np.append(
        np.sqrt(bigrams / max(1, bigrams.sum())),
        [zlib_ratio, *np.divide([n_distinct, n_repeats], max(1, n_words))],
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text) for text in texts.to_pylist()])


@cache
def _character_kinds() -> np.ndarray:
    """Build a character-class lookup table for the Unicode BMP. Higher code points use the last entry, a symbol."""

    def classify(char: str) -> int:
        if category(char)[0] in "LM":
            return _UPPER if char.isupper() else _LOWER
        if char.isspace():
            return _SPACE
        return _DIGIT if char.isdigit() else _STOP if char in ".,;:" else _SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def _key(host: Column, path: Column) -> Column:
    """Build a join key by hashing the fields that determine a document's score: host, path and text."""
    return digest(
        F.concat(
            F.to_json(F.array(host.cast("string"), path.cast("string"))),
            sanitized_text(),
        )
    )


def _compute_quality_scores(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    workspace: Workspace,
) -> DataFrame:
    """Return one row of scores per ``key``. Texts are scanned once, and only aggregates are shuffled by site."""
    evidence = apply_in_slices(
        lambda texts: pa.array(_feature_matrix(texts) @ model.weights),
        sanitized_text(),
        "double",
    )
    scored = workspace.keep(
        docs.select(
            _key(host, path).alias("key"),
            host.cast("string").alias("host"),
            path.cast("string").alias("path"),
            F.when(F.col("text").rlike(WORD_PATTERN), evidence + model.bias).alias(
                "evidence"
            ),
        )
    ).withColumn("score", _sigmoid(F.col("evidence") + model.base_log_odds))
    aggs = (
        F.count("score").alias("n"),
        F.sum("score").alias("total"),
        F.sum(F.col("score") ** 2).alias("squares"),
    )
    paths = workspace.keep(scored.groupBy("host", "path").agg(*aggs).filter("n > 0"))
    hosts = paths.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )
    sites = workspace.keep(
        lookup_join(
            paths,
            hosts.selectExpr("host", "n AS host_n", "total AS host_total"),
            "host",
            "inner",
        )
    )

    n, total = paths.select(F.sum("n"), F.sum("total")).first()
    corpus_rate = F.lit(total / n if n else 0.5)
    host_variance_ratio = _variance_ratio(hosts.filter(F.col("host").isNotNull()), [])
    path_variance_ratio = _variance_ratio(
        sites.filter(F.col("path").isNotNull()), ["host"]
    )
    host_rate = _posterior_rate(
        corpus_rate, F.col("host_total"), F.col("host_n"), host_variance_ratio
    )
    path_n = F.when(F.col("path").isNotNull(), F.col("n"))
    path_rate = _posterior_rate(host_rate, F.col("total"), path_n, path_variance_ratio)
    prior = F.least(
        F.greatest(path_rate, F.lit(_MIN_UNCERTAINTY)), F.lit(1 - _MIN_UNCERTAINTY)
    )
    quality = F.zeroifnull(_sigmoid(F.col("evidence") + F.log(prior / (1 - prior))))
    return lookup_join(
        scored.dropDuplicates(["key"]), sites, ["host", "path"], nulls_match=True
    ).select(
        "key",
        "evidence",
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        quality.alias("quality_score"),
        (quality >= MIN_QUALITY).alias("kept"),
    )


def _posterior_rate(
    parent_rate: Column, total: Column, n: Column, variance_ratio: float
) -> Column:
    """Shrink a group's leave-one-out rate towards ``parent_rate``, with a pseudo-count of ``1 / variance_ratio``."""
    others_total = total - F.zeroifnull("score")
    others_n = n - F.col("score").isNotNull().cast("int")
    return F.coalesce(
        (parent_rate + variance_ratio * others_total) / (1 + variance_ratio * others_n),
        parent_rate,
    )


def _variance_ratio(group_stats: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the ratio of between-group to within-group variance for groups that share a parent.

    Uses one-way ANOVA method-of-moments estimates. The ratio is 0 when groups differ no more than expected by chance,
    and is capped at 1 so that the parent always carries at least the weight of one document.
    """
    n = F.col("n").cast("double")
    total = F.col("total")
    per_parent = group_stats.groupBy(*parent_keys).agg(
        F.sum(F.col("squares") - total * total / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("spread"),
    )
    sums = per_parent.select(
        *(F.sum(name).alias(name) for name in per_parent.drop(*parent_keys).columns)
    ).first()
    if not sums.within_freedom or not sums.between_freedom:
        return 0.0
    within_variance = max(sums.within / sums.within_freedom, 1e-6)
    between_variance = (
        sums.between - sums.between_freedom * within_variance
    ) / sums.spread
    return min(max(between_variance / within_variance, 0.0), 1.0)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
