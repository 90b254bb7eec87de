"""Test text statistics against a pure-Python reference, and both quality filters on held-out documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm.decision_lists import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from packhouse.llm.documents import sample_labelled_texts
from packhouse.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    parse_site,
    extract_text_features,
    train_quality_model,
)
from packhouse.llm.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    learn_quality_rules,
)
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    junk,
    create_edge_case_documents,
    prose,
    table,
)
from tests.support import values

LABELS_SCHEMA = "doc_id long, quality int"
SITE_COLUMNS = "host", "path"


def statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Create a corpus in which every fourth document is junk."""
    return documents(
        spark,
        [
            (junk if doc_id % 4 == 0 else prose)(doc_id, 60 + doc_id)
            for doc_id in range(400)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Label the first half of the documents, with a small amount of label noise."""
    return table(
        spark,
        LABELS_SCHEMA,
        ((doc_id, int(doc_id % 4 != 0) ^ (doc_id % 41 == 7)) for doc_id in range(200)),
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels)


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "#\r\n", "😀 "], k=length))
        for length in range(150)
    ]
    boundary_texts = [
        " ".join(map(str, range(n))) + " x" * repeats
        for n, repeats in ((49, 0), (25, 25), (25, 26))
    ]
    docs = create_edge_case_documents(spark, "N_Words", "kept", "digit_share", "words")
    docs = docs.unionByName(
        documents(spark, [*repetitive_texts, *boundary_texts]), allowMissingColumns=True
    )
    for row in assert_preserves_input(
        apply_quality_rules(docs, DecisionList()),
        docs,
        "n_words",
        "kept",
        "digit_share",
    ):
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == statistics(row.text)
        assert (
            row.kept
            != row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        )


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    def generate_examples(seed: int, noise: float):
        rng = Random(seed)
        points = [(rng.random(), rng.random(), rng.uniform(-1, 1)) for _ in range(1500)]
        rows = (
            (x, y, z, ((x > 0.5 and y <= 0.25) or z < -0.7) ^ (rng.random() < noise))
            for x, y, z in points
        )
        return table(
            spark,
            "x double, y double, z double, bad boolean",
            [*rows, (None, None, None, False)],
        )

    learned = learn_decision_list(generate_examples(0, noise=0.02), ["x", "y", "z"])

    assert len(learned.rules) <= 5
    assert {
        frozenset(threshold.statistic for threshold in rule.thresholds[:2])
        for rule in learned.rules
    } >= {frozenset("xy")}
    assert (
        generate_examples(1, noise=0)
        .filter(learned.first_match().isNotNull() != F.col("bad"))
        .count()
        < 0.02 * 1500
    )


def test_reports_first_matching_rule(spark):
    equals_two_rule = Rule((Threshold("id", True, 1.5), Threshold("id", False, 2.0)))
    rules = DecisionList((equals_two_rule, Rule((Threshold("id", True, 0.5),))))
    result_df = spark.range(4).withColumn("rule", rules.first_match())
    assert values(result_df, "id", "rule") == [
        (0, None),
        (1, "id > 0.5"),
        (2, "id > 1.5 AND id <= 2.0"),
        (3, "id > 0.5"),
    ]


def test_learned_rules_reject_held_out_junk(docs, labels):
    filtered_df = filter_by_quality_rules(
        docs.withColumn("n_words", F.lit("theirs")), learn_quality_rules(docs, labels)
    )
    assert values(filtered_df.filter("doc_id >= 200"), "doc_id", "n_words") == [
        (n, "theirs") for n in range(200, 400) if n % 4
    ]


def test_sampling_respects_limit_and_excludes_invalid_labels(spark):
    doc_rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, None),
        (5, "a"),
        (None, "e"),
    ]
    docs = table(spark, "doc_id long, text string", doc_rows)
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (6, 1),
        (None, 1),
    ]
    labels = table(spark, LABELS_SCHEMA, label_rows)
    assert values(
        sample_labelled_texts(docs, labels, "quality", 10), "text", "label"
    ) == [("", False), ("a", True)]
    assert sample_labelled_texts(docs, labels, "quality", 1).count() <= 1


def test_empty_training_data_yields_no_rules_and_neutral_scores(spark, docs, labels):
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(docs, labels.limit(0))
        == learn_quality_rules(empty_df, labels)
        == DecisionList()
    )
    assert apply_quality_rules(empty_df, DecisionList()).collect() == []
    empty_model = train_quality_model(empty_df, labels)
    null_site = (F.lit(None), F.lit(None))
    assert score_quality(empty_df, empty_model, *null_site).collect() == []
    assert set(
        values(score_quality(docs, empty_model, *null_site), "quality_score", "kept")
    ) == {(0.5, True)}


def test_classifier_rejects_held_out_junk(docs, model):
    filtered_df = drop_low_quality(
        docs, model, F.col("doc_id") % 7, F.col("doc_id") % 3
    )
    assert filtered_df.columns == docs.columns
    assert values(filtered_df.filter("doc_id >= 200"), "doc_id") == [
        doc_id for doc_id in range(200, 400) if doc_id % 4
    ]


def test_ambiguous_text_uses_site_prior_and_sparse_sites_shrink_toward_parent(
    spark, model
):
    quality_rates = {
        (f"host{n}", path): 0.9 if n % 2 else 0.1 for n in range(8) for path in "abc"
    }
    quality_rates["host1", "c"] = 0.1
    rows = [
        (*site, (prose if i < 30 * rate else junk)(i + 100 * site_index, 80))
        for site_index, (site, rate) in enumerate(quality_rates.items())
        for i in range(30)
    ]
    ambiguous_text = f"{prose(1, 60)} {junk(0, 20)}"
    sites = [
        ("host0", "a"),
        ("host1", "a"),
        ("host1", "c"),
        ("host3", "new"),
        ("host3", None),
    ]
    sites += [("new", "a"), (None, None)]
    rows += [
        ("sparse", "a", prose(2, 80)),
        *((*site, ambiguous_text) for site in [*sites, ("sparse", "b")]),
    ]
    centered_model = model._replace(
        bias=-float(model.weights @ extract_text_features(ambiguous_text))
    )
    scaled_model = centered_model._replace(
        weights=centered_model.weights * 9, bias=centered_model.bias * 9
    )

    scored_df = score_quality(
        table(spark, "host string, path string, text string", rows),
        scaled_model,
        *map(F.col, SITE_COLUMNS),
    )
    scores = {
        (row.host, row.path): row.quality_score
        for row in scored_df.filter(F.col("text") == ambiguous_text).collect()
    }

    assert (
        scores["host0", "a"] < 0.2
        and scores["host1", "c"] < 0.35
        and scores["host1", "a"] > 0.8
    )
    assert (
        scores["host3", "new"]
        == pytest.approx(scores["host3", None])
        == pytest.approx(0.9, abs=0.03)
    )
    assert scores["new", "a"] == pytest.approx(scores[None, None])
    assert scores["new", "a"] == pytest.approx(
        np.mean(list(quality_rates.values())), abs=0.02
    )
    assert scores["new", "a"] < scores["sparse", "b"] < scores["host3", "new"] - 0.1


def test_scores_every_edge_case_row(spark, model):
    docs = create_edge_case_documents(
        spark, "Evidence", "kept", "score", "n", *SITE_COLUMNS
    )
    scored_df = score_quality(docs, model, F.col("host"), F.col("doc_id"))
    for row in assert_preserves_input(scored_df, docs, "evidence", "kept"):
        assert 0 <= row.quality_score <= 1
        assert (
            (row.evidence is None)
            == (not statistics(row.text)[0])
            == (row.quality_score == 0)
        )
        assert row.kept or row.doc_id not in (100, 101)


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = documents(
        spark,
        [
            "https://WWW.Shop.example/en/a/1?x=/y/",
            "http://shop.example/1.html",
            "no url",
            None,
        ],
    )
    host, path = parse_site(F.col("text"))
    actual = [tuple(row) for row in urls.orderBy("doc_id").select(host, path).collect()]
    assert actual == [
        ("shop.example", "en"),
        ("shop.example", ""),
        (None, None),
        (None, None),
    ]
