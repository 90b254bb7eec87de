"""Column expressions for names and text labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    empty = F.array().cast("array<string>")
    return F.concat(
        *[
            F.when(condition, F.lit([name])).otherwise(empty)
            for name, condition in conditions.items()
        ]
    )


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a manually entered label, returning null if the result is empty."""
    return empty_as_null(F.lower(F.trim(text)))
