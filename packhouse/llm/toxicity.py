"""Toxicity classifier on character n-grams, based on Wang and Manning, "Baselines and Bigrams" (2012).

Each feature is a binary indicator for a hashed n-gram, scaled by its naive Bayes log-count ratio. A linear classifier
on these features favours n-grams that naive Bayes finds discriminative, without double-counting correlated evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import apply_in_slices, prepare_workers
from packhouse.llm.documents import MAX_EXAMPLES, sample_labelled_texts
from packhouse.llm.logistic import fit_logistic, sigmoid
from packhouse.llm.text import sanitized_text
from packhouse.sources.scratch import Workspace

SHORTEST_NGRAM, LONGEST_NGRAM = 4, 7

_BUCKET_BITS = 22
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**18

# Pseudocount added to each n-gram's document frequency, split between the classes by their share of all n-grams.
_SMOOTHING = 4.0
_L2_PENALTY = 3.0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model: a text's log odds are ``bias`` plus the pre-scaled ``weights`` of the ``buckets`` it contains."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents from ``labels`` (``doc_id``, ``toxic``).

    Spark counts all n-grams in the examples and selects the ``max_features`` most discriminative ones.
    Their weights are fitted on binary indicators. Unless both classes are present, the model has no features
    and predicts the smoothed proportion of toxic examples, or 0.5 if there are no examples.
    """
    prepare_workers()
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.keep(
            sample_labelled_texts(docs, labels, "toxic", max_examples)
        )
        partial_counts = examples.mapInArrow(
            _count_ngrams, "bucket long, toxic long, clean long"
        ).groupBy("bucket")
        counts = workspace.keep(
            partial_counts.agg(
                F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        buckets, ratios = _log_count_ratios(counts, max_features)

        def pack_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    np.packbits(mask).tobytes()
                    for mask in _bucket_presence(texts, buckets)
                ],
                pa.binary(),
            )

        rows = sorted(
            examples.select(
                apply_in_slices(pack_features, F.col("text"), "binary"), "label"
            ).collect()
        )
    features = np.empty((len(rows), len(buckets)), np.float32)
    for feature_row, (bits, _) in zip(features, rows):
        feature_row[:] = (
            np.unpackbits(np.frombuffer(bits, np.uint8), count=len(buckets)) * ratios
        )
    weights, bias = fit_logistic(
        features, np.array([label for _, label in rows]), _L2_PENALTY
    )
    return ToxicityModel(buckets, weights * ratios, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from the full text alone, without a shuffle.

    Null or empty text has no n-grams and gets the model's baseline score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        weight_sums = np.array(
            [
                model.weights[mask].sum()
                for mask in _bucket_presence(texts, model.buckets)
            ]
        )
        return pa.array(sigmoid(weight_sums + model.bias))

    return docs.withColumn(
        "toxicity", apply_in_slices(score_batch, sanitized_text(), "double")
    )


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the lowercased, space-padded text, in chunks of bounded size."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + LONGEST_NGRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = code_points * _HASH_FACTOR
        for length in range(2, LONGEST_NGRAM + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
            ) * _HASH_FACTOR
            if length >= SHORTEST_NGRAM:
                yield hashes >> (32 - _BUCKET_BITS)


def _bucket_presence(texts: pa.Array, buckets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean mask for each text, marking which ``buckets`` it contains."""
    bucket_to_index = np.full(
        2**_BUCKET_BITS, len(buckets), np.min_scalar_type(len(buckets))
    )
    bucket_to_index[buckets] = np.arange(len(buckets))
    for text in texts.to_pylist():
        mask = np.zeros(len(buckets) + 1, bool)
        for chunk_buckets in ngram_buckets(text):
            mask[bucket_to_index.take(chunk_buckets)] = True
        yield mask[:-1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples containing each bucket within one partition."""
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["label"].to_pylist()):
            # NumPy increments a repeated index only once, so this counts document frequency.
            counts[int(toxic)][np.concatenate(list(ngram_buckets(text.as_py())))] += 1
    (nonzero_buckets,) = counts.any(axis=0).nonzero()
    clean, toxic = counts[:, nonzero_buckets].astype(np.int64)
    yield pa.record_batch({"bucket": nonzero_buckets, "toxic": toxic, "clean": clean})


def _log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G statistic and their smoothed toxic-to-clean log-count ratios."""
    toxic, clean = counts.select(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return np.zeros(0, np.int64), np.zeros(0)
    shares = {"toxic": toxic / (toxic + clean), "clean": clean / (toxic + clean)}
    total = F.col("toxic") + F.col("clean")
    g_score = sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / (total * share)))
        for name, share in shares.items()
    )
    smoothed = {
        name: F.col(name) / share + _SMOOTHING for name, share in shares.items()
    }
    top_buckets = counts.orderBy(g_score.desc(), "bucket").limit(max_features)
    buckets, ratios = zip(
        *top_buckets.select(
            "bucket", F.log(smoothed["toxic"] / smoothed["clean"])
        ).collect()
    )
    return np.array(buckets), np.array(ratios)
