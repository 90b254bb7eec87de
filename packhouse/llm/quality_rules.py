"""Interpretable quality rules: two fixed rules, then a decision list learned from labels. Uses no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.decision_lists import DecisionList, learn_decision_list
from packhouse.llm.documents import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    with_struct_fields,
)
from packhouse.llm.text import (
    WORD_PATTERN,
    bind,
    sanitized_text,
    word_windows,
    extract_words,
)
from packhouse.sources.scratch import Workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features for rule learning. They are ratios so that rules apply to texts of any length.
RATIOS = (
    "mean_word_length",
    "symbols_per_word",
    "repeat_word_share",
    "dup_line_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
)

_REPEAT_WINDOW = 3


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rejection rules beyond the fixed ones from up to ``max_examples`` ``labels`` (``doc_id``, ``quality``).

    No rules are learned unless both classes are present.
    """
    examples = with_statistics(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    ).filter(~_fails_base_rules())
    with Workspace(docs.sparkSession) as workspace:
        return learn_decision_list(
            workspace.keep(examples.select(*RATIOS, (~F.col("label")).alias("bad"))),
            RATIOS,
        )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    The fixed rules reject texts with fewer than ``MIN_WORDS`` words, including null or empty ones, and texts with more
    than ``MAX_REPEAT_PERCENT`` of their words in repeated n-grams. A document is kept if no fixed or learned rule
    matches.
    """
    flagged = with_statistics(docs).withColumns(
        {"base_failed": _fails_base_rules(), "rejected_by": rules.first_match()}
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def filter_by_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that ``apply_quality_rules`` marks as kept, preserving the input schema."""
    nested = docs.select("text", F.struct("*").alias("document"))
    return apply_quality_rules(nested, rules).filter("kept").select("document.*")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``RATIOS`` and the following counts, computed over the full text. All are 0 for a text without words.

    * ``n_words``: words delimited by ASCII whitespace, and ``word_chars``: their total length in characters;
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text = sanitized_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip lowercase letters and spaces once so that each character count avoids scanning the full text.
    stripped_text = F.regexp_replace(text, "[a-z ]+", "")
    parts = F.struct(
        stripped_text.alias("marks"),
        extract_words(text).alias("words"),
        lines.alias("lines"),
    )
    return with_struct_fields(docs, bind(bind(parts, _counts), _with_ratios))


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _counts(parts: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(parts["marks"]) - F.length(
            F.regexp_replace(parts["marks"], f"{pattern}+", "")
        )

    counts = {
        "n_words": F.size(parts["words"]),
        "word_chars": F.length(F.concat_ws("", parts["words"])),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(parts["lines"])
        - F.size(F.array_distinct(parts["lines"])),
        "n_repeat_words": bind(
            word_windows(parts["words"], _REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": F.size(parts["lines"]),
        "n_upper_case": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("[0-9]"),
        "n_punctuation": count_chars(r"\p{Punct}"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting finds duplicates in ``O(n log n)`` for ``n`` words.

    Integers sort faster than strings, so each window's hash and position are packed into one long. Only windows that
    share a hash are then compared as strings.
    """

    def pack(window: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(window).cast("long"), 32) + start

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(windows[start].alias("window"), start.alias("start"))

    candidates = _filter_duplicate_entries(
        F.transform(windows, pack), lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_duplicate_entries(
        F.transform(candidates, unpack), lambda entry: entry["window"]
    )["start"]
    positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(_REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def find_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(F.get(ordered, index - 1))) | (
                key(entry) == key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return bind(F.sort_array(entries), find_duplicates)


def _with_ratios(counts: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return F.struct(
        *(
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        ratio("n_upper_case", "word_chars").alias("upper_case_share"),
        ratio("n_digits", "word_chars").alias("digit_share"),
        ratio("n_punctuation", "word_chars").alias("punctuation_share"),
    )
