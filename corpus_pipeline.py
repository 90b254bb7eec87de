"""From raw documents to token ids: two quality filters, near-deduplication, decontamination and BPE encoding.

Each stage takes the previous stage's output and the corpus directory. The filters return the retained rows with all
columns unchanged. Both quality stages train on the directory's labelled documents, which still include the bad
examples that an earlier stage has removed.

The first stage drops null and empty texts. Null ids, sources and languages never cause a row to be dropped. The third
stage keeps one row from each set of duplicates. An empty input produces an empty output.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from packhouse.llm import bpe
from packhouse.llm.decontamination import drop_contaminated
from packhouse.llm.near_duplicates import drop_near_duplicates
from packhouse.llm.quality_classifier import drop_low_quality, train_quality_model
from packhouse.llm.quality_rules import filter_by_quality_rules, learn_quality_rules
from packhouse.llm.queries import (
    WORD_VOCABULARY,
    document_site,
    read_table,
    round_trip_digests,
)
from packhouse.llm.vocabulary import tokenizer_file
from packhouse.session import start_session
from packhouse.sources.folders import Folder
from packhouse.sources.scratch import Workspace, materialize
from packhouse.sources.tables import Table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that violate a fixed or learned quality rule."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_rules(docs, rules)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as more likely bad than good, based on their text and site."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, *document_site())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text."""
    tokenized_df = bpe.encode_and_decode(docs, tokenizer_file(WORD_VOCABULARY))
    return tokenized_df.select("doc_id", "n_tokens", *round_trip_digests(), "ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each intermediate result is stored as Parquet until the next is written."""
    *filters, (_, final_stage) = STAGES
    docs = source_df = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filters:
            previous_df, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                workspace.release(previous_df)
        return materialize(final_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, corpus: str, output: str) -> dict[str, Table]:
    """Run all stages like ``run``, but persist every result under ``output``. Return the tables by stage name.

    A result is committed only when complete, so rerunning after a crash resumes at the first unfinished stage.
    Results built from different input files raise an error. An input file overwritten in place isn't detected.
    """
    tables = {
        name: read_table(spark, corpus, name)
        for name in ("documents", "labels", "benchmark")
    }
    files = sorted(file for table in tables.values() for file in table.inputFiles())
    input_fingerprint = sha256("\n".join(files).encode()).hexdigest()
    docs, results = tables["documents"], {}
    for name, stage in STAGES:
        result = results[name] = Table(spark, Folder(spark, output), name)
        if not result.exists():
            result.replace(stage(spark, docs, corpus), origin=input_fingerprint)
        elif result.notes().get("origin") != input_fingerprint:
            raise ValueError(
                f"{output} holds the results of other input files; choose a new folder"
            )
        docs = result.read()
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count and Parquet path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args(argv)
    for name, result in run_resumable(
        start_session(), args.corpus, args.output
    ).items():
        (folder,) = result.folders()
        print(
            name, result.read().count(), f"{args.output.rstrip('/')}/{folder}", sep="\t"
        )


if __name__ == "__main__":
    main()
