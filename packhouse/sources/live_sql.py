"""Build a SQL query over a table's folders that resolves the latest version at query time.

On every use, Spark resolves the version path before the data path, so it has listed the files of any version it sees.
The predicates on ``write_no`` are partition filters that prune the folders of other versions.
"""

from collections.abc import Sequence

from packhouse.operators.sieve import might_contain_sql, bloom_filter_sql
from packhouse.sources.ranges import KeyRanges

_MAX_BLOOM_WORDS = 64

_STORED_ROWS_SQL = """
WITH latest AS (
    SELECT from_json(max(value), 'summary struct<folders: array<bigint>, patches: array<bigint>, last_patch: bigint,
                                  cell_bits: int, cells: array<bigint>, notes: map<string, string>>').summary
    FROM text.`{versions}/*.json` WHERE _metadata.file_name >= '{oldest}'),
stored AS (SELECT *, (TABLE latest) AS commit FROM parquet.`{home}`)
"""

_COMMITTED_ROWS_SQL = "stored WHERE array_contains(commit.folders, write_no)"
_PATCH_ROWS_SQL = (
    "stored WHERE array_contains(commit.patches, write_no) AND ({has_key})"
)

# Only shuffle rows that predate the last patch, pass the Bloom filter and, in a sorted table, are near a patched ID.
_CURRENT_ROWS_SQL = """
SELECT /*+ BROADCAST(sieve) */ {columns} FROM (SELECT *, {at_risk} AS _at_risk FROM {shown}) listed
LEFT ANTI JOIN ({sieve}) sieve ON {passes} AND _at_risk
UNION ALL
SELECT {columns} FROM (
    SELECT /*+ BROADCAST(sieve) */ * FROM (SELECT * FROM {shown} AND {at_risk}) listed
    LEFT SEMI JOIN ({sieve}) sieve ON {passes}
) old
LEFT ANTI JOIN (
    SELECT {key}, max(write_no) AS newest FROM {patches} GROUP BY {key}
) new ON {same_key} AND old.write_no < new.newest
"""


def summary(
    version: int,
    folders: list[int],
    patches: list[int],
    patched: KeyRanges,
    notes: dict[str, str],
) -> dict:
    """Return the version metadata the query needs. It comes first in each version file, so the latest sorts last."""
    bits = 0
    while (
        sum((high >> bits) - (low >> bits) + 1 for low, high in patched.spans)
        > _MAX_BLOOM_WORDS
    ):
        bits += 1
    return {
        "version": f"{version:010d}",
        "folders": [*folders, *patches],
        "patches": patches,
        "last_patch": max(patches, default=0),
        "cell_bits": bits,
        "cells": [
            bucket
            for low, high in patched.spans
            for bucket in range(low >> bits, (high >> bits) + 1)
        ],
        "notes": notes,
    }


def statement(
    version_file: str,
    path: str,
    columns: Sequence[str],
    notes: Sequence[str],
    key: Sequence[str],
    order: Sequence[str],
) -> str:
    """Build a query for the ``columns`` and ``notes`` of the table at ``path``, as of ``version_file`` or later."""
    versions_path, _, min_version_file = version_file.rpartition("/")
    select_list = ", ".join(
        [*columns, *(f"commit.notes['{name}'] AS {name}" for name in notes)]
    )
    with_clause = _STORED_ROWS_SQL.format(
        versions=versions_path, oldest=min_version_file, home=path
    )
    if not key:
        return f"{with_clause} SELECT {select_list} FROM {_COMMITTED_ROWS_SQL}"
    patches_sql = _PATCH_ROWS_SQL.format(
        has_key=" OR ".join(f"{name} IS NOT NULL" for name in key)
    )
    in_range = "write_no < commit.last_patch"
    if order:
        in_range += f" AND array_contains(commit.cells, shiftright(bigint({order[0]}), commit.cell_bits)) IS NOT FALSE"
    return with_clause + _CURRENT_ROWS_SQL.format(
        columns=select_list,
        at_risk=in_range,
        key=", ".join(key),
        shown=_COMMITTED_ROWS_SQL,
        patches=patches_sql,
        sieve=bloom_filter_sql(patches_sql, key),
        passes=might_contain_sql(key),
        # As in ``lookup_join``, joining on expressions lets Spark split skewed partitions.
        same_key=" AND ".join(
            f"greatest(old.{name}, old.{name}) <=> greatest(new.{name}, new.{name})"
            for name in key
        ),
    )
