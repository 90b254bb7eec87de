"""Test that each pipeline stage removes only the documents it targets."""

import pytest

import corpus_pipeline
from packhouse.llm.queries import WORD_VOCABULARY
from tests.llm.corpus import junk, create_edge_case_documents, prose, table
from tests.llm.test_tokenization import loaded, unpacked
from tests.support import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text that the quality rule statistics do not detect."""
    return " ".join(f"{word} {word}" for word in prose(seed, 60).split())


@pytest.fixture
def inputs_of_stages(monkeypatch) -> list:
    """Record the input schema and document IDs of each stage."""
    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs.append(
                (
                    docs.dtypes,
                    sorted(
                        (row.doc_id for row in docs.select("doc_id").collect()), key=str
                    ),
                )
            )
            return stage(spark, docs, sf_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_filters_documents_at_expected_stage_and_encodes_clean_documents(
    spark, tmp_path, inputs_of_stages
):
    clean = {doc_id: prose(doc_id, 120) for doc_id in range(1000, 1150)}
    junk_texts = {doc_id: junk(doc_id, 120) for doc_id in range(2000, 2045)}
    low_quality = {
        doc_id: make_low_quality_text(doc_id) for doc_id in range(3000, 3020)
    }
    duplicates = {4000: clean[1000], 4001: f"{clean[1001]} and more"}
    contaminated = {5000: f"{prose(5000, 100)} {prose('item', 20)}"}
    texts = clean | junk_texts | low_quality | duplicates | contaminated
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        ((n, text, ("en", None)[n % 2], f"site{n % 5}") for n, text in texts.items()),
    )
    docs = docs.unionByName(
        create_edge_case_documents(spark, "kept", "n_words", "ids"),
        allowMissingColumns=True,
    )
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *junk_texts, *low_quality]
        if doc_id % 5
    ]
    corpus_dir = write_corpus(spark, tmp_path, docs, labels, [(1, prose("item", 20))])

    encoded = {
        row.doc_id: unpacked(row.ids)
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }

    assert all(dtypes == docs.dtypes for dtypes, _ in inputs_of_stages)
    _, after_rules, after_classifier, after_dedup, final_ids = (
        ids for _, ids in inputs_of_stages
    )
    assert final_ids == sorted([*clean, 100, 101, 101], key=str)
    assert after_dedup == [*final_ids, *contaminated]
    assert after_classifier == sorted([*after_dedup, *duplicates, 101, None], key=str)
    assert set() < set(after_rules) - set(after_classifier) <= set(low_quality)
    tokenizer = loaded(WORD_VOCABULARY)[0]
    assert all(
        encoded[doc_id] == tokenizer.encode(text).ids for doc_id, text in clean.items()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, table(spark, DOCUMENTS_SCHEMA, []), [], []
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


def test_resumes_from_failed_stage_and_rejects_different_input(
    spark, tmp_path, monkeypatch, capsys
):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        ((doc_id, prose(doc_id, 9), "en", "site") for doc_id in range(4)),
    )
    corpus_dir, other_dir = (
        write_corpus(spark, tmp_path / name, docs, [], [])
        for name in ("corpus", "other")
    )
    output_dir = str(tmp_path / "output")
    started_stages = []

    def patch_filter_stages(**conditions: str) -> None:
        def make_stage(name: str):
            return lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )

    patch_filter_stages(
        first="doc_id > 0",
        second="if(doc_id < 3, true, raise_error('made-up failure'))",
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run_resumable(spark, corpus_dir, output_dir)
    patch_filter_stages(first="doc_id > 0", second="doc_id < 3")
    corpus_pipeline.main([corpus_dir, output_dir])

    assert started_stages == ["first", "second", "second"]
    names, counts, stage_dirs = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert (names, counts) == (("first", "second"), ("3", "2"))
    assert values(spark.read.parquet(stage_dirs[-1]), "doc_id") == [1, 2]
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_resumable(spark, other_dir, output_dir)
