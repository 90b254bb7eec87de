"""Parse CSV lines into typed records.

Files are named ``<entity>_master*`` (full load) or ``<entity>_inc*`` (incremental load). The first line is always
treated as a header. Fields are split on every comma and mapped to columns by position. Quotes and whitespace
are treated literally, and empty fields become null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from packhouse.entities import ENTITIES, Entity
from packhouse.functions.labels import empty_as_null

MASTER, INCREMENT = "master", "inc"
LOAD_KINDS = (MASTER, INCREMENT)

DELIMITER = ","

# Accepted format per type. A cast alone would accept "2024" from a truncated line as a valid date.
_TYPE_PATTERNS = {
    "long": r"[+-]?\d+",
    "integer": r"[+-]?\d+",
    "decimal": r"[+-]?(\d+\.?\d*|\.\d+)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def is_header() -> Column:
    return F.col("position") == 0


def _load_kind(entity: Entity, kinds: Sequence[str] = LOAD_KINDS) -> Column:
    """Derive the load kind for ``entity`` from the file name, or null if the name doesn't match."""
    return F.coalesce(
        *[
            F.when(F.col("file_name").startswith(f"{entity.name}_{kind}"), kind)
            for kind in kinds
        ]
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's target entity, load kind, size and whether its header matches the schema."""
    header_matches = {
        entity: F.col("line_text") == DELIMITER.join(entity.columns)
        for entity in ENTITIES
    }
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
        *[
            F.bool_or(is_header() & header_matches[entity]).alias(entity.name)
            for entity in ENTITIES
        ],
    )

    def resolve_by_entity(get_value: Callable[[Entity], Column | str]) -> Column:
        return F.coalesce(
            *[
                F.when(_load_kind(entity).isNotNull(), get_value(entity))
                for entity in ENTITIES
            ]
        )

    return files.select(
        "file_name",
        resolve_by_entity(lambda entity: entity.name).alias("entity"),
        resolve_by_entity(_load_kind).alias("load_kind"),
        "line_count",
        "size_bytes",
        resolve_by_entity(lambda entity: F.col(entity.name)).alias("header_matches"),
    )


def _parse_field(raw: Column, field: StructField) -> Column:
    """Cast a raw value to the field's type, returning null if it is empty or invalid."""
    if isinstance(field.dataType, StringType):
        return empty_as_null(raw)
    return F.when(
        raw.rlike(rf"\A{_TYPE_PATTERNS[field.dataType.typeName()]}\z"),
        raw.try_cast(field.dataType),
    )


def parse_lines(
    lines: DataFrame, entity: Entity, kinds: Sequence[str] = LOAD_KINDS
) -> DataFrame:
    """Parse an entity's CSV lines using its declared schema. Supports batch and streaming input.

    Returns one row per header or non-empty line, with parsed values in a struct column named after the entity.
    Malformed lines retain their ``line_text`` and get a ``reason``: ``FIELD_COUNT``, or ``BAD_VALUE`` with the first
    invalid column in ``column_name``. Headers are retained so that files without records still appear.
    """
    raw_values = {
        field: F.get("fields", index) for index, field in enumerate(entity.schema)
    }
    record = F.struct(
        *[
            _parse_field(raw, field).alias(field.name)
            for field, raw in raw_values.items()
        ]
    )
    invalid_columns = [
        F.when(F.col(entity.name)[field.name].isNull() & (raw != ""), field.name)
        for field, raw in raw_values.items()
        if not isinstance(field.dataType, StringType)
    ]
    is_complete = F.size("fields") == len(entity.columns)
    reason = F.when(~is_header() & ~is_complete, "FIELD_COUNT").when(
        F.col("column_name").isNotNull(), "BAD_VALUE"
    )
    return (
        lines.withColumns(
            {"entity": F.lit(entity.name), "load_kind": _load_kind(entity, kinds)}
        )
        .filter(
            F.col("load_kind").isNotNull() & (is_header() | (F.col("line_text") != ""))
        )
        .withColumn("fields", _evaluate_once(F.split("line_text", DELIMITER)))
        .withColumn(entity.name, _evaluate_once(record))
        .withColumn(
            "column_name",
            _evaluate_once(
                F.when(~is_header() & is_complete, F.coalesce(*invalid_columns))
            ),
        )
        .withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("fields")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark doesn't inline it at every reference in a downstream filter."""
    return F.explode_outer(F.array(expr))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_lines`` with their file name and failure reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_text", "reason", "column_name"
    )
