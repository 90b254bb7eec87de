"""Test the toxicity model on held-out documents. The insults are synthetic nonsense words."""

from random import Random

import numpy as np
import pytest

from packhouse.llm import toxicity
from packhouse.llm.logistic import fit_logistic, sigmoid
from packhouse.llm.toxicity import ngram_buckets, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    create_edge_case_documents,
    prose,
    table,
)
from tests.support import values

INSULTS = ["blorgwit", "snarfhead", "grümpfnäse", "дрындель"]


def make_toxic_text(seed: int) -> str:
    rng, words = Random(seed), prose(seed, 80).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            make_toxic_text(doc_id) if doc_id % 5 == 0 else prose(doc_id, 80)
            for doc_id in range(500)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return table(
        spark,
        "doc_id long, toxic int",
        ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_toxicity_model(docs, labels)


def test_classifies_held_out_documents(docs, model):
    flagged_df = score_toxicity(docs, model).filter("doc_id >= 300 AND toxicity >= 0.3")
    assert values(flagged_df, "doc_id") == [*range(300, 500, 5)]


def test_detects_insults_when_inflected_or_at_end_of_long_text(spark, model):
    clean_text = "all is well " * 40_000
    texts = [
        "You BLORGWITS, snarfheaded!",
        clean_text + "blorgwit snarfhead",
        clean_text,
    ]
    assert values(
        score_toxicity(documents(spark, texts), model).filter("toxicity >= 0.3"),
        "doc_id",
    ) == [0, 1]


def test_model_does_not_depend_on_partitioning(docs, labels, model):
    retrained = train_toxicity_model(docs.repartition(3), labels.repartition(5))
    assert np.array_equal(retrained.buckets, model.buckets) and np.array_equal(
        retrained.weights, model.weights
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = create_edge_case_documents(spark, "Toxicity", "label")
    scores_by_text = {}
    for row in assert_preserves_input(score_toxicity(docs, model), docs, "toxicity"):
        assert (
            0
            <= row.toxicity
            == scores_by_text.setdefault(row.text or "", row.toxicity)
            <= 1
        )
    assert scores_by_text[""] == pytest.approx(sigmoid(model.bias))


def test_predicts_base_rate_for_empty_or_single_class_training_data(
    spark, docs, labels
):
    empty_df = documents(spark, [])
    empty_model = train_toxicity_model(empty_df, labels)
    single_class_model = train_toxicity_model(docs, labels.filter("toxic = 0"))
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert set(values(score_toxicity(docs, empty_model), "toxicity")) == {0.5}
    assert max(
        values(score_toxicity(docs, single_class_model), "toxicity")
    ) == pytest.approx(0.5 / 241, rel=0.01)


def test_chunking_long_text_preserves_all_ngrams(monkeypatch):
    expected_buckets = set(np.concatenate(list(ngram_buckets(prose(0, 40)))))
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 11)
    assert set(np.concatenate(list(ngram_buckets(prose(0, 40))))) == expected_buckets


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights, bias = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5), penalty=0.1
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0, 0.5], abs=0.08)
