"""Column expressions for text normalization, hashing and word tokenization."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_windows(words: Column, length: int) -> Column:
    """Return space-joined n-grams of ``length`` words, in order. Shorter input yields one n-gram, or none if empty."""

    def build_ngrams(bound_words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(bound_words) - length + 1, F.lit(1))
        )
        ngrams = F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(bound_words, start, length))
        )
        return F.when(F.size(bound_words) > 0, ngrams).otherwise(bound_words)

    return bind(words, build_ngrams)
