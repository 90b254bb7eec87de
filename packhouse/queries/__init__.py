"""Entry points that run each job or report on a directory of source files: ``query(spark, sf_dir) -> DataFrame``.

``sf_dir`` contains an extract (see ``packhouse.sources.extract``) and, for the file-based jobs, the CSV line archive
``csv_lines.parquet``. Queries that write tables use a temporary warehouse. To keep the tables, run the
same jobs from ``packhouse.plans`` or ``packhouse.streaming`` against your own warehouse.

A ``<QUERY>_SQL`` constant next to a query holds its reference implementation in DuckDB SQL, over views
named after the source files. The tests compare the two results.
"""
