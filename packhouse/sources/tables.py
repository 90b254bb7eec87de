"""Parquet tables with atomic commits, which Spark's built-in overwrite and append modes don't provide.

Each write goes to a new, numbered folder and is then committed by a small, numbered JSON version file that lists
the table's folders. Readers use the latest version, so they never see a partial write, and a failed job only
leaves an orphaned folder. If two jobs write concurrently, the second to commit fails.

A table can be sorted by an ID, in which case lookups filter on ``KeyRanges`` and Parquet skips the other pages.
Scattered IDs make data skipping ineffective, so large tables also apply a Bloom filter before shuffling.
"""

import dataclasses
import json
import logging
import posixpath
import time
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packhouse.operators.joins import sort_by_range, lookup_join, deduplicate
from packhouse.operators.sieve import (
    might_contain_sql,
    build_bloom_filter,
    apply_bloom_filter,
)
from packhouse.sources import live_sql
from packhouse.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder
from packhouse.sources.ranges import KeyRanges

# Once a table has MAX_FOLDERS base folders or patches, the next write first compacts the small ones into one.
# If the patches have also reached MAX_PATCH_SHARE of the base size, it rewrites the whole table instead.
MAX_FOLDERS = 24
MAX_PATCH_SHARE = 0.25

# Below this size, shuffling the table is faster than building a Bloom filter.
MIN_SIFTED_BYTES = 2**23

# Rows per Parquet page, the smallest unit that a lookup reads from a sorted file.
_PAGE_ROWS = 2000

# Upper bound on the size of a folder containing only an empty Parquet file.
_EMPTY_FOLDER_BYTES = 2**13

# Folders use Hive-style partition names, so Spark exposes each row's write number as a column.
_WRITE_NO = "write_no"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A unit of streaming work. Tables skip steps that are already committed, which makes replays idempotent."""

    writer: str
    position: tuple[int, ...]

    def part(self, number: int) -> "Step":
        """Return a sub-step for one of several consecutive writes to the same table within this step."""
        return Step(self.writer, (*self.position, number))


@dataclass(frozen=True)
class Layout:
    """A table's upsert ``key`` and the ID columns it is sorted by. Upserts must not change the sort columns."""

    key: Sequence[str] = ()
    sorted_by: Sequence[str] = ()


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but are not visible in the table until ``commit`` is called."""

    rows: DataFrame
    commit: Callable[[], None]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    # Size in bytes of each base folder and patch. Patch rows supersede older rows with the same key.
    folders: dict[str, int] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    # For a sorted table, the KeyRanges that cover all superseded rows.
    patched: dict = field(default_factory=dict)
    # Each writer's latest step: its position, output folders, preceding version and patched key ranges.
    steps: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "_Version":
        return cls(**json.loads(text)["version"])

    def to_json(self) -> str:
        folders, patches = (
            list(map(_parse_write_no, paths)) for paths in (self.folders, self.patches)
        )
        summary = live_sql.summary(
            self.number, folders, patches, KeyRanges(**self.patched), self.notes
        )
        return json.dumps({"summary": summary, "version": vars(self)})

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def all_folders(self) -> list[str]:
        return [*self.folders, *self.patches]

    @property
    def is_large(self) -> bool:
        return sum((self.folders | self.patches).values()) >= MIN_SIFTED_BYTES

    def has_taken(self, step: Step | None) -> bool:
        latest = self.steps.get(step.writer) if step else None
        return latest is not None and tuple(latest["position"]) >= step.position

    def record_of(self, step: Step) -> dict:
        latest = self.steps.get(step.writer)
        return latest if latest and tuple(latest["position"]) == step.position else {}

    def steps_after(
        self,
        step: Step | None,
        written: dict[str, int],
        patched: KeyRanges | None = None,
    ) -> dict:
        record = {"folders": list(written), "before": self.number, "patched": patched}
        return self.steps | (
            {step.writer: {"position": step.position} | record} if step else {}
        )


class Table:
    """A versioned table ``name`` under ``root``. ``on_commit`` receives the table name and each commit's new folders.

    Reading before the first write returns no rows if a ``schema`` is declared, and raises an error otherwise.
    Each commit can set ``notes``, which are small table-level properties.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        name: str,
        schema: StructType | str | None = None,
        layout: Layout = Layout(),
        on_commit: Callable[[str, list[str]], None] | None = None,
    ):
        self.name = name
        self._spark = spark
        self._root = root
        self._declared = schema
        self._layout = layout
        self._on_commit = on_commit
        self._uncommitted: list[str] = []

    def exists(self) -> bool:
        return self._root.holds(self._version_file(1))

    def has_taken(self, step: Step) -> bool:
        return self._latest().has_taken(step)

    def writers(self) -> set[str]:
        """Return the names of the streams that have written to the table."""
        return set(self._latest().steps)

    def notes(self) -> dict[str, str]:
        return self._latest().notes

    def folders(self) -> list[str]:
        """Return the data folders of the current version, relative to the root."""
        return self._latest().all_folders

    def needed_folders(self) -> set[str]:
        """Return the current ``folders`` plus those needed to replay each stream's latest step."""
        version = self._latest()
        replays = (
            [*step["folders"], *self._version(step["before"]).all_folders]
            for step in version.steps.values()
        )
        return set(version.all_folders).union(*replays)

    def change_number(self, step: Step) -> int:
        """Return the version number that ``step`` committed or will commit. A replay gets the same number."""
        version = self._latest()
        return version.record_of(step).get("before", version.number) + 1

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._read(self._readable(self._latest()))

    def read_before(self, step: Step) -> DataFrame:
        """Read the snapshot from just before ``step``, even during a replay."""
        return self._read(self._readable(self._version(self.change_number(step) - 1)))

    def read_matching(self, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Read the rows that match ``keys_df`` on ``columns``. Matching is null-safe only for composite keys.

        Upserts must not change these columns. Data skipping applies if the table is sorted by the first one.
        """
        version = self._readable(self._latest())
        if not version.all_folders:
            return self._scan([], version.columns)
        ranges = (
            KeyRanges.covering(keys_df, columns[0])
            if columns[0] in version.sorted_by[:1]
            else None
        )
        return self._read_matching(version, keys_df, columns, ranges)

    def written_by(self, step: Step) -> DataFrame:
        """Return the rows written by a stream's latest step, or no rows if it didn't write to this table."""
        version = self._readable(self._latest())
        return self._scan(version.record_of(step).get("folders", []), version.columns)

    def superseded_by(self, step: Step) -> DataFrame:
        """Return the rows of a sorted table that were superseded by the upsert in ``step``."""
        version = self._readable(self._latest())
        record = version.record_of(step)
        if not record.get("patched"):
            return self._scan([], version.columns)
        previous = self._version(record["before"])
        return self._read_matching(
            previous, self.written_by(step), version.key, KeyRanges(*record["patched"])
        )

    def last_written_by(self, writer: str) -> DataFrame:
        """Return the rows from a stream's most recent write."""
        version = self._latest()
        return self._scan(version.steps[writer]["folders"], version.columns)

    def live_sql(self, *notes: str) -> str:
        """Build a SELECT that resolves the latest version at query time and adds the given ``notes`` as columns."""
        version = self._readable(self._latest())
        version_file = f"{self._root.path}/{self._version_file(version.number)}"
        base_path = f"{self._root.path}/{posixpath.dirname(version.all_folders[0])}"
        return live_sql.statement(
            version_file,
            base_path,
            version.columns.names,
            notes,
            version.key,
            version.sorted_by,
        )

    def replace(
        self, rows: DataFrame, step: Step | None = None, **notes: str
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        version = self._latest()
        if version.has_taken(step):
            return self.written_by(step)
        written = self._write(rows, version, across_files=True)
        steps = version.steps_after(step, written)
        self._commit(
            version,
            rows.schema,
            notes,
            folders=written,
            patches={},
            patched={},
            steps=steps,
        )
        return self._scan(list(written), rows.schema)

    def append(
        self, rows: DataFrame, step: Step | None = None, **notes: str
    ) -> DataFrame:
        """Append ``rows`` and return them as stored. A replayed step returns the rows it originally committed."""
        if self._latest().patches:
            raise ValueError(f"{self.name} is kept by upserts and can't be appended to")
        return self.upsert(rows, step, updates=None, **notes)

    def upsert(
        self,
        rows: DataFrame,
        step: Step | None = None,
        updates: str | None = "true",
        **notes: str,
    ) -> DataFrame:
        """Upsert ``rows``, superseding all existing rows with the same keys, and return them as stored.

        Upserts are merge-on-read: only ``rows`` are written, regardless of table size. Rows with an all-null key are
        always inserted and never superseded. The SQL predicate ``updates`` must match at least one row for each key
        that already exists. The fewer other rows it matches, the less of the table readers have to check.
        """
        staged_write = self.draft_upsert(rows, step, updates, **notes)
        staged_write.commit()
        return staged_write.rows

    def draft_upsert(
        self,
        rows: DataFrame,
        step: Step | None = None,
        updates: str | None = "true",
        *,
        inserts_apart: bool = False,
        **notes: str,
    ) -> StagedWrite:
        """Stage an ``upsert`` without committing. Several tables can be staged concurrently, then committed in order.

        With ``inserts_apart``, a large table writes inserts separately, so the patch that readers merge contains only
        the ``updates``. The predicate must then match either all rows of a key or none.
        """
        version = self._latest()
        if version.has_taken(step):
            return StagedWrite(self.written_by(step), commit=lambda: None)
        if updates and not version.key:
            raise ValueError(f"{self.name} has no key to upsert by")
        self._check_columns(rows, version)
        version = self._folded(version)
        written = self._write(rows, version, keep_empty=version.number == 0)
        stored = self._scan(list(written), rows.schema)
        is_patch = bool(updates and written and version.number)
        ranges = None
        if is_patch and version.sorted_by:
            ranges = KeyRanges.covering(stored.filter(updates), version.sorted_by[0])
            is_patch = not ranges.is_empty
        base_folders, patch_folders = ({}, written) if is_patch else (written, {})
        if is_patch and inserts_apart and version.is_large:
            base_folders, patch_folders = self._parted(
                written, stored, updates, version
            )
            stored = self._scan([*base_folders, *patch_folders], rows.schema)
        steps = version.steps_after(
            step, base_folders | patch_folders, ranges if is_patch else None
        )
        changes = {"steps": steps, "folders": version.folders | base_folders}
        if is_patch:
            patched = KeyRanges(**version.patched).union(ranges or KeyRanges())
            changes |= {
                "patches": version.patches | patch_folders,
                "patched": patched._asdict(),
            }
        return StagedWrite(
            stored, lambda: self._commit(version, rows.schema, notes, **changes)
        )

    def mirror(self, source: "Table", schema: StructType) -> None:
        """Make this table a shallow clone of ``source``, sharing its current data files projected to ``schema``."""
        version = self._latest()
        snapshot = source._readable(source._latest())
        if not version.number or version.all_folders != snapshot.all_folders:
            metadata = {
                name: getattr(snapshot, name)
                for name in ("key", "sorted_by", "folders", "patches", "patched")
            }
            self._commit(version, schema, {}, **metadata)

    def compact(self) -> None:
        """Compact the folders created by appends and upserts into one to speed up reads."""
        version = self._latest()
        if len(version.all_folders) > 1:
            self._commit(self._rewritten(version), version.columns, {})

    @staticmethod
    def replace_each(
        rows: DataFrame,
        column: str,
        targets: Sequence[tuple["Table", StructType]],
        sort: bool,
    ) -> None:
        """Overwrite several tables with the deduplicated ``rows``; ``column`` holds each row's index in ``targets``.

        If ``sort`` is false, the first table's sort order is ignored, which speeds up the write but slows lookups.
        """
        first_table = targets[0][0]
        version = first_table._latest()
        first_write_no = _next_write_no(version.all_folders)
        output_df = rows.withColumn(
            _WRITE_NO, F.col(column) + F.lit(first_write_no)
        ).drop(column)
        output_df = deduplicate(output_df, version.sorted_by if sort else ())
        first_table._writer(output_df, version).parquet(
            f"{first_table._root.path}/{first_table.name}", "append", [_WRITE_NO]
        )
        for index, (table, schema) in enumerate(targets):
            folder = f"{first_table.name}/{_WRITE_NO}={first_write_no + index}"
            if first_table._root.holds(folder):
                table._uncommitted.append(folder)
                written = {folder: first_table._root.size(folder)}
                table._commit(
                    table._latest(), schema, {}, folders=written, patches={}, patched={}
                )
            else:
                table.replace(table._scan([], schema))

    def _write(
        self,
        rows: DataFrame,
        version: _Version,
        across_files: bool = False,
        keep_empty: bool = True,
        after: Iterable[str] = (),
    ) -> dict[str, int]:
        """Write a new folder, applying the table's sort order within each file, or globally if ``across_files``."""
        if version.sorted_by:
            sort_columns = version.sorted_by
            rows = (
                sort_by_range(rows, *sort_columns)
                if across_files
                else rows.sortWithinPartitions(*sort_columns)
            )
        folder = (
            f"{self.name}/{_WRITE_NO}={_next_write_no([*version.all_folders, *after])}"
        )
        self._writer(rows, version).parquet(f"{self._root.path}/{folder}")
        size = self._root.size(folder)
        if (
            not keep_empty
            and size <= _EMPTY_FOLDER_BYTES
            and self._scan([folder], rows.schema).isEmpty()
        ):
            self._root.discard(folder)
            return {}
        self._uncommitted.append(folder)
        return {folder: size}

    def _parted(
        self,
        written: dict[str, int],
        stored: DataFrame,
        updates: str,
        version: _Version,
    ) -> tuple[dict[str, int], dict[str, int]]:
        """Split the newly ``written`` folder into a base folder of inserts, if any, and a patch of updates."""
        base_folders = self._write(
            stored.filter(f"({updates}) IS NOT TRUE"),
            version,
            keep_empty=False,
            after=written,
        )
        patch_folders = self._write(
            stored.filter(updates), version, after=written | base_folders
        )
        for folder in written:
            self._uncommitted.remove(folder)
            self._root.discard(folder)
        return base_folders, patch_folders

    @staticmethod
    def _writer(rows: DataFrame, version: _Version) -> DataFrameWriter:
        page_options = (
            {"parquet.page.row.count.limit": _PAGE_ROWS} if version.sorted_by else {}
        )
        return rows.write.options(**NO_SUCCESS_MARKER_OPTIONS, **page_options)

    def _scan(
        self, folders: Sequence[str], schema: StructType | str, **options: str
    ) -> DataFrame:
        paths = [f"{self._root.path}/{name}" for name in folders]
        df = self._spark.read.schema(schema).options(**options).parquet(*paths)
        # An always-false filter lets the optimizer prune plan branches that have no input.
        return df if paths else df.filter(F.lit(False))

    def _scan_numbered(self, folders: Sequence[str], version: _Version) -> DataFrame:
        base_path = f"{self._root.path}/{posixpath.dirname(folders[0])}"
        return self._scan(
            folders, version.columns.add(_WRITE_NO, "long"), basePath=base_path
        )

    def _read(
        self, version: _Version, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows in ``folders`` (default: all). Only rows that may be superseded are anti joined."""
        folders = version.all_folders if folders is None else folders
        if not version.patches:
            return self._scan(folders, version.columns)
        df, patches = (
            self._scan_numbered(paths, version)
            for paths in (folders, list(version.patches))
        )
        in_range = (
            KeyRanges(**version.patched).contain(version.sorted_by[0])
            if version.sorted_by
            else F.lit(True)
        )
        unaffected = df.filter(~in_range)
        candidates = df.filter(in_range)
        patches = patches.filter(in_range)
        if version.is_large:
            bloom = build_bloom_filter(
                patches.filter(_has_key_sql(version.key)), version.key
            )
            hit = F.expr(might_contain_sql(version.key))
            unaffected = df.join(bloom, hit & in_range, "left_anti")
            candidates = candidates.join(bloom, hit, "left_semi")
        return unaffected.drop(_WRITE_NO).union(
            _drop_superseded(candidates, patches, version.key)
        )

    def _read_matching(
        self,
        version: _Version,
        keys_df: DataFrame,
        columns: Sequence[str],
        ranges: KeyRanges | None,
    ) -> DataFrame:
        distinct_keys = keys_df.select(*columns).distinct()

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            in_range_df = (
                rows
                if ranges is None
                else rows.filter(ranges.contain(version.sorted_by[0]))
            )
            candidates = (
                apply_bloom_filter(in_range_df, distinct_keys, columns)
                if version.is_large
                else in_range_df
            )
            return lookup_join(
                candidates,
                distinct_keys,
                columns,
                "left_semi",
                nulls_match=len(columns) > 1,
            )

        if not version.patches:
            return filter_by_keys(self._scan(version.all_folders, version.columns))
        df, patches = (
            self._scan_numbered(paths, version)
            for paths in (version.all_folders, list(version.patches))
        )
        return _drop_superseded(
            filter_by_keys(df), filter_by_keys(patches), version.key
        )

    def _folded(self, version: _Version) -> _Version:
        """Return a version with the same rows, compacted if it has too many folders."""
        compact_patches = len(version.patches) >= MAX_FOLDERS
        if (
            compact_patches
            and sum(version.patches.values())
            >= sum(version.folders.values()) * MAX_PATCH_SHARE
        ):
            return self._rewritten(version)
        for kind in ("folders", "patches"):
            if len(sizes := getattr(version, kind)) >= MAX_FOLDERS:
                to_compact = _select_folders_to_compact(sizes)
                remaining = {
                    folder: size
                    for folder, size in sizes.items()
                    if folder not in to_compact
                }
                written = self._write(
                    self._read(version, to_compact), version, across_files=True
                )
                version = dataclasses.replace(version, **{kind: remaining | written})
        return version

    def _rewritten(self, version: _Version) -> _Version:
        written = self._write(self._read(version), version, across_files=True)
        return dataclasses.replace(version, folders=written, patches={}, patched={})

    def _check_columns(self, rows: DataFrame, version: _Version) -> None:
        if version.number == 0:
            return
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in version.columns
        }
        if expected_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"{self.name} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )

    def _version_file(self, number: int) -> str:
        return f"{self.name}/_versions/{number:010d}.json"

    def _version(self, number: int) -> _Version:
        if not number:
            return _Version(key=self._layout.key, sorted_by=self._layout.sorted_by)
        return _Version.from_json(self._root.read_text(self._version_file(number)))

    def _latest(self) -> _Version:
        """Return the latest version. Version numbers are contiguous, so exponential search avoids a full listing."""

        def is_missing(number: int) -> bool:
            return not self._root.holds(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _readable(self, version: _Version) -> _Version:
        if version.number:
            return version
        if self._declared is None:
            raise FileNotFoundError(
                f"there is no table {self.name} in {self._root.path}"
            )
        return dataclasses.replace(
            version, schema=self._scan([], self._declared).schema.jsonValue()
        )

    def _commit(
        self,
        previous: _Version,
        schema: StructType,
        notes: dict[str, str],
        **changes: object,
    ) -> None:
        changes |= {
            "number": previous.number + 1,
            "schema": schema.jsonValue(),
            "notes": previous.notes | notes,
        }
        version = dataclasses.replace(previous, **changes)
        self._root.create_text(self._version_file(version.number), version.to_json())
        _logger.info("%s is at version %d", self.name, version.number)
        written, self._uncommitted = self._uncommitted, []
        if self._on_commit:
            self._on_commit(self.name, written)


def _parse_write_no(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _next_write_no(folders: Sequence[str]) -> int:
    """Return the current time in microseconds, which avoids reusing a failed attempt's write number.

    If clock skew has put an existing write number ahead of that, return the next number after it instead.
    """
    return max(
        time.time_ns() // 1000, *(_parse_write_no(folder) + 1 for folder in folders), 0
    )


def _select_folders_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select the smallest folders, up to the last that merging would at least double, to limit write amplification."""
    by_size = sorted(sizes, key=sizes.get)
    totals = accumulate(sizes[folder] for folder in by_size)
    cutoffs = (
        count
        for count, (folder, total) in enumerate(zip(by_size, totals), 1)
        if total >= 2 * sizes[folder]
    )
    return by_size[: max(cutoffs, default=2)]


def _has_key_sql(key: Sequence[str]) -> str:
    return f"({' OR '.join(f'{name} IS NOT NULL' for name in key)})"


def _drop_superseded(
    rows: DataFrame, patches: DataFrame, key: Sequence[str]
) -> DataFrame:
    latest_df = (
        patches.filter(_has_key_sql(key))
        .groupBy(*key)
        .agg(F.max(_WRITE_NO).alias("_newest"))
    )
    is_older = F.col(_WRITE_NO) < F.col("_newest")
    return lookup_join(
        rows, latest_df, key, "left_anti", condition=is_older, nulls_match=len(key) > 1
    ).drop(_WRITE_NO)
