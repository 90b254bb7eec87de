"""Queries that ingest CSV files from the landing zone into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from packhouse.entities import CUSTOMERS, ENTITIES, EVENTS, ORDERS, Entity
from packhouse.operators.csv_records import INCREMENT, MASTER, summarize_files
from packhouse.operators.joins import union_all
from packhouse.plans import bronze
from packhouse.plans.bronze import OnBadLine
from packhouse.session import map_concurrently
from packhouse.sources.extract import Extract
from packhouse.sources.landing import LineArchive
from packhouse.sources.warehouse import Warehouse


def landing_path(sf_dir: str) -> str:
    return f"{sf_dir}/csv_lines.parquet"


def _load_bronze_records(
    spark: SparkSession, sf_dir: str, entity: Entity, on_bad_line: OnBadLine
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    bronze.load_files(
        warehouse,
        LineArchive(spark, landing_path(sf_dir)),
        entities=[entity],
        on_bad_line=on_bad_line,
    )
    return warehouse.bronze(entity).read().select("file_name", *entity.columns)


def _cast_field_sql(position: int, column: StructField) -> str:
    raw = f"nullif(fields[{position}], '')"
    sql_type = column.dataType.simpleString().removesuffix("_ntz")
    if sql_type in ("date", "timestamp"):
        return f"CASE WHEN try_cast({raw} AS {sql_type})::VARCHAR = {raw} THEN try_cast({raw} AS {sql_type}) END"
    return f"try_cast({raw} AS {sql_type})"


def _parsed_lines_sql(entity: Entity) -> str:
    """Build SQL that parses the entity's data lines into typed columns, with an error reason for malformed lines."""
    columns = list(enumerate(entity.schema, start=1))
    casts_sql = ", ".join(
        f"{_cast_field_sql(position, column)} AS {column.name}"
        for position, column in columns
    )
    error_cases_sql = " ".join(
        f"WHEN fields[{position}] <> '' AND {column.name} IS NULL THEN '{column.name}'"
        for position, column in columns
    )
    return f"""
    SELECT file_name, line_no, line_text, {casts_sql},
           CASE WHEN len(fields) <> {len(columns)} THEN NULL {error_cases_sql} END AS column_name,
           CASE WHEN len(fields) <> {len(columns)} THEN 'FIELD_COUNT'
                WHEN column_name IS NOT NULL THEN 'BAD_VALUE' END AS reason
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM csv_lines)
    WHERE regexp_matches(file_name, '^{entity.name}_(master|inc)') AND line_no <> 1 AND line_text <> ''
    """


def _valid_lines_sql(entity: Entity) -> str:
    return f"SELECT file_name, {', '.join(entity.columns)} FROM ({_parsed_lines_sql(entity)}) WHERE reason IS NULL"


def valid_file_records_sql(entity: Entity) -> str:
    """Build SQL for the entity's records, with ``file_name`` and ``line_no``, from files with no malformed lines."""
    return f"""
    SELECT file_name, line_no, {", ".join(entity.columns)} FROM ({_parsed_lines_sql(entity)})
    QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
    """


_LINE_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_text, reason, column_name FROM ({_parsed_lines_sql(entity)})"
    for entity in ENTITIES
)


def landing_file_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the landing files with their size and target table, without loading them."""
    return summarize_files(LineArchive(spark, landing_path(sf_dir)).lines())


_FILE_NAME_SQL = f"'^({'|'.join(entity.name for entity in ENTITIES)})_(master|inc)'"
_HEADERS_SQL = " ".join(
    f"WHEN '{entity.name}' THEN '{','.join(entity.columns)}'" for entity in ENTITIES
)

LANDING_FILE_LISTING_SQL = f"""
SELECT file_name, nullif(regexp_extract(file_name, {_FILE_NAME_SQL}, 1), '') AS entity,
       nullif(regexp_extract(file_name, {_FILE_NAME_SQL}, 2), '') AS load_kind,
       count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       coalesce(max(line_text) FILTER (line_no = 1), '') = CASE entity {_HEADERS_SQL} END AS header_matches
FROM csv_lines GROUP BY file_name
"""


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each malformed line with its error reason so the source file can be fixed."""
    return bronze.validate_files(
        Warehouse.temporary(spark), LineArchive(spark, landing_path(sf_dir))
    )


CSV_QUARANTINE_SQL = f"SELECT * FROM ({_LINE_VALIDATION_SQL}) WHERE reason IS NOT NULL"


def bronze_orders_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid lines of all order files into a typed table, quarantining malformed lines."""
    return _load_bronze_records(spark, sf_dir, ORDERS, OnBadLine.SKIP_LINE)


BRONZE_ORDERS_LOAD_SQL = _valid_lines_sql(ORDERS)


def bronze_customers_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all customer files into a typed table, preserving text verbatim. A malformed line fails its whole file."""
    return _load_bronze_records(spark, sf_dir, CUSTOMERS, OnBadLine.FAIL_FILE)


BRONZE_CUSTOMERS_LOAD_SQL = (
    f"SELECT * EXCLUDE (line_no) FROM ({valid_file_records_sql(CUSTOMERS)})"
)


def stream_bronze_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream event files into a typed table as they arrive, quarantining malformed lines."""
    return _load_bronze_records(spark, sf_dir, EVENTS, OnBadLine.SKIP_LINE)


STREAM_BRONZE_EVENTS_SQL = _valid_lines_sql(EVENTS)


def bronze_master_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the master files into the five bronze tables and report per file. A malformed line fails its whole file."""
    warehouse = Warehouse.temporary(spark)
    bronze.load_files(warehouse, LineArchive(spark, landing_path(sf_dir)), [MASTER])
    return bronze.file_report(warehouse).drop("load_kind")


_FILE_REPORT_SQL = f"""
SELECT file_name, entity, load_kind, count(line_text) AS records, count(reason) AS bad_records,
       if(bad_records = 0, 'LOADED', 'FAILED') AS status, if(bad_records = 0, records, 0) AS rows_loaded
FROM ({LANDING_FILE_LISTING_SQL}) LEFT JOIN ({_LINE_VALIDATION_SQL}) USING (file_name)
GROUP BY file_name, entity, load_kind
"""

BRONZE_MASTER_LOAD_SQL = (
    f"SELECT * EXCLUDE (load_kind) FROM ({_FILE_REPORT_SQL}) WHERE load_kind = 'master'"
)


def bronze_increment_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the master load, append each incremental file once, and report the rows added per table."""
    warehouse = Warehouse.temporary(spark)
    landing = LineArchive(spark, landing_path(sf_dir))
    bronze.load_files(warehouse, landing, [MASTER])
    bronze.load_files(warehouse, landing, [INCREMENT])
    return bronze.increment_report(warehouse)


BRONZE_INCREMENT_LOAD_SQL = f"""
SELECT entity, coalesce(sum(rows_loaded) FILTER (load_kind = 'master'), 0)::BIGINT AS master_rows,
       count(*) FILTER (load_kind = 'inc' AND status = 'LOADED') AS files_loaded,
       count(*) FILTER (load_kind = 'inc' AND status = 'FAILED') AS files_failed,
       coalesce(sum(rows_loaded) FILTER (load_kind = 'inc'), 0)::BIGINT AS rows_added,
       master_rows + rows_added AS total_rows
FROM (SELECT unnest({[entity.name for entity in ENTITIES]}) AS entity)
LEFT JOIN ({_FILE_REPORT_SQL}) USING (entity)
GROUP BY entity
"""


def bronze_self_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a duplicate delivery by appending three bronze tables to themselves. Distinct counts don't change."""
    warehouse = Warehouse.temporary(spark)
    extract = Extract(spark, sf_dir)

    def load_and_replay(entity: Entity) -> DataFrame:
        bronze.store_full_load(warehouse, entity, extract.raw(entity))
        return bronze.replay_delivery(warehouse, entity)

    return union_all(
        map_concurrently(spark, load_and_replay, (ORDERS, CUSTOMERS, EVENTS)).values()
    )


BRONZE_SELF_APPEND_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS entity, count(*) AS rows_before, 2 * count(*) AS rows_after,
           count(DISTINCT record) AS distinct_rows
    FROM {name}_raw record
    """ for name in ("orders", "customers", "events"))
