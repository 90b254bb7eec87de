"""Detect benchmark contamination in training texts and remove the matching spans or documents. Uses no Python UDFs.

Texts are split into words on ASCII punctuation and whitespace, with ASCII letters lowercased. A window is an n-gram of
``WINDOW_WORDS`` words from a benchmark item, or the whole item if it is shorter. Windows are broadcast-joined against
every word position. The join key is the window text itself, so hash collisions cannot cause false positives.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.documents import broadcast_if_small, join_findings
from packhouse.llm.text import (
    ascii_lower,
    bind,
    digest,
    sanitized_text,
    word_windows,
    extract_words,
)
from packhouse.operators.joins import union_all
from packhouse.sources.scratch import Workspace, materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Benchmark windows above this total size are broadcast in shards, at the cost of one scan of the texts per shard.
MAX_BROADCAST_BYTES = 2**27

# List characters individually: Java regex uses a lookup table for them, but checks ranges in turn, several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_ROW_OVERHEAD_BYTES = 96

# Chunk size in word positions. Texts are scanned in chunks so that no row holds every word of a long text.
_STRETCH = 256


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Match full texts against the ``benchmark`` items (``item_id``, ``text``) and add these columns:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    * ``hit_spans``: contiguous spans of matched words, from ``first`` (0-based, inclusive) to ``end`` (exclusive);
    * ``item_ids``: the ids of items with a matching window, as sorted strings;
    * ``contaminated``: whether ``n_hit`` is nonzero and at least ``MIN_HIT_PERCENT`` percent of ``n_words``.

    Null and empty texts have no words, in both documents and items. Items with a null id still match but are omitted
    from ``item_ids``, and duplicate ids are listed once.
    """
    with Workspace(docs.sparkSession) as workspace:
        findings = materialize(
            _aggregate_hits(docs, benchmark, window_words, workspace).drop("n_words")
        )
    with_word_counts = docs.withColumn(
        "n_words", F.regexp_count(sanitized_text(), F.lit(_WORD)).cast("long")
    )
    defaults = {
        "n_hit": F.lit(0),
        "hit_spans": F.array(),
        "item_ids": F.array(),
        "contaminated": F.lit(False),
    }
    joined = join_findings(with_word_counts, digest(sanitized_text()), findings)
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that are not ``contaminated``, with their schema and texts unchanged."""
    with Workspace(docs.sparkSession) as workspace:
        contaminated_keys = materialize(
            _aggregate_hits(docs, benchmark, window_words, workspace)
            .filter("contaminated")
            .select("key")
        )
    return join_findings(
        docs,
        digest(sanitized_text()),
        broadcast_if_small(contaminated_keys),
        "left_anti",
    )


def remove_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` found by ``find_contamination`` from ``text``, keeping the surrounding separators."""
    spans = F.col("hit_spans")

    def concat_unmatched(parts: Column) -> Column:
        """Join the parts outside the spans. Separators and words alternate, so word ``k`` is at ``2 * k + 2`` (1-based)."""
        firsts = F.array_prepend(
            F.transform(spans, lambda span: 2 * span["end"] + 1), 1
        )
        lasts = F.array_append(
            F.transform(spans, lambda span: 2 * span["first"] + 1), F.size(parts)
        )
        unmatched = F.zip_with(
            firsts, lasts, lambda first, last: F.slice(parts, first, last - first + 1)
        )
        return F.concat_ws("", F.flatten(unmatched))

    separators = F.split(sanitized_text(), _WORD)
    words = extract_words(sanitized_text(), _WORD)
    pairs = F.zip_with(
        separators, words, lambda separator, word: F.array(separator, word)
    )
    return annotated_docs.withColumn(
        "text",
        F.when(F.size(spans) > 0, bind(F.flatten(pairs), concat_unmatched)).otherwise(
            F.col("text")
        ),
    )


def _normalized_words() -> Column:
    return extract_words(ascii_lower(sanitized_text()), _WORD)


def _aggregate_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, workspace: Workspace
) -> DataFrame:
    """Return one row per distinct text with a hit. Only hits are shuffled, once per task for duplicate texts."""
    occurrences = benchmark.select(
        "item_id",
        F.explode(word_windows(_normalized_words(), window_words)).alias("window"),
    )
    item_ids = F.collect_set(F.col("item_id").cast("string")).alias("items")
    windows = workspace.keep(occurrences.groupBy("window").agg(item_ids))
    row_bytes = (
        2 * F.octet_length("window")
        + 4 * F.length(F.col("items").cast("string"))
        + _ROW_OVERHEAD_BYTES
    )
    n_shards = ceil(
        (windows.select(F.sum(row_bytes)).first()[0] or 1) / MAX_BROADCAST_BYTES
    )
    hits = union_all(
        workspace.keep(
            _find_window_hits(
                docs,
                windows.filter(F.pmod(F.xxhash64("window"), n_shards) == shard),
                window_words,
            )
        )
        for shard in range(n_shards)
    )
    per_text = hits.groupBy("key", "n_words").agg(
        *(_collect_array_union(name).alias(name) for name in ("positions", "items"))
    )
    n_hit = F.size("positions").cast("long")
    return per_text.select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        _consecutive_spans(F.col("positions")).alias("hit_spans"),
        F.col("items").alias("item_ids"),
        (100 * n_hit >= MIN_HIT_PERCENT * F.col("n_words")).alias("contaminated"),
    )


def _find_window_hits(
    docs: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the word positions and benchmark item ids for each window match.

    Each position is first joined on its word to get the lengths of the windows that start with it. This avoids extra
    scans for short items and filters out most positions before a window is built.
    """
    length = F.size(F.split("window", " "))
    first_words = windows.select(
        F.substring_index("window", " ", 1).alias("word"), length.alias("length")
    ).distinct()

    def split_into_chunks(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_STRETCH)),
            lambda offset: F.struct(
                F.size(words).cast("long").alias("n_words"),
                offset.alias("offset"),
                F.slice(words, offset + 1, _STRETCH + window_words - 1).alias(
                    "stretch"
                ),
            ),
        )

    chunks = docs.select(digest(sanitized_text()).alias("key"), "text").select(
        "key", F.inline(bind(_normalized_words(), split_into_chunks))
    )
    positions = chunks.select(
        "*", F.posexplode(F.slice("stretch", 1, _STRETCH)).alias("place", "word")
    )
    candidate_window = F.concat_ws(
        " ", F.slice("stretch", F.col("place") + 1, F.col("length"))
    )
    candidates = positions.join(F.broadcast(first_words), "word").withColumn(
        "window", candidate_window
    )
    start = F.col("offset") + F.col("place")
    return candidates.join(F.broadcast(windows), "window").select(
        "key",
        "n_words",
        F.sequence(start, start + length - 1).alias("positions"),
        "items",
    )


def _collect_array_union(column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column))))


def _consecutive_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into half-open spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("end")),
    )
