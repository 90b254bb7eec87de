"""Queries that run each operator on a corpus directory and return a compact result per document.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality, toxic)
and ``benchmark.parquet`` (item_id, text). The ``_SQL`` constants reproduce a query's leading columns in DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm import bpe
from packhouse.llm.decontamination import find_contamination
from packhouse.llm.licenses import scan_licenses
from packhouse.llm.near_duplicates import group_near_duplicates
from packhouse.llm.quality_classifier import score_quality, train_quality_model
from packhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from packhouse.llm.sharding import assign_shards
from packhouse.llm.token_counts import count_tokens
from packhouse.llm.token_files import read_token_files, write_token_files
from packhouse.llm.toxicity import score_toxicity, train_toxicity_model
from packhouse.llm.vocabulary import tokenizer_file
from packhouse.sources.scratch import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 2048
SHARDS = 8
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return ``source`` as the host and ``lang`` as the path (as in ``host/en/...``), since documents have no URL."""
    return F.col("source"), F.col("lang")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, read them back and return each document's offset and checksum."""
    path = f"{scratch_folder(spark).path}/tokens"
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        path,
        tokenizer_file(BYTE_VOCABULARY),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the fixed and learned quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    flagged = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later, lead(word, 3) OVER later) AS shingle
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so assignments change as they grow."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    round_tripped = bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_VOCABULARY)
    )
    return round_tripped.select("doc_id", "n_tokens", *round_trip_digests())


def round_trip_digests() -> tuple[Column, Column]:
    return F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the document ids from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_VOCABULARY)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document as a comma-separated string, or null if there are none."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.nullif(F.array_join("licenses", ","), F.lit("")).alias("licenses"),
        "is_license_text",
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text evidence and site rates, with the resulting quality score and ``kept`` flag."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        *document_site(),
    )
    return scored.select(
        "doc_id", "evidence", "host_rate", "path_rate", "quality_score", "kept"
    )


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    flagged = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 13) AS n,
        unnest(list_transform(generate_series(1, len(words) - n + 1), lambda i: words[i : i + n - 1])) AS phrase
    FROM split WHERE is_item AND len(words) > 0),
placed AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item),
ahead AS (
    SELECT id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed),
seen AS (SELECT id, place, n, words[1 : n] AS phrase FROM ahead, (SELECT DISTINCT n FROM windows)),
hits AS (SELECT id, item, unnest(range(place, place + n)) AS hit FROM seen JOIN windows USING (n, phrase)),
found AS (
    SELECT id, count(DISTINCT hit) AS words_hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""
