"""eventflow: event-time analytics for toll-road traffic on Apache Spark.

The package holds plain functions from DataFrames to DataFrames.  The same
operators serve tables and Structured Streaming sources wherever Spark allows:

* ``functions``  - column expressions (instant parsing, tokenising, window stamps)
* ``sources``    - typed table scans and raw message ingestion
* ``sinks``      - partition, table, JSON-file and message writers
* ``operators``  - tumbling and session windows, session and bucket joins,
                   diagnostics, unions, arrival-order scans
* ``toll``       - the toll domain: schemas, validation rules, statistics, joins
* ``streaming``  - continuous ingestion, late and early results, the streaming job
* ``plans``      - ready-to-run jobs over a folder of tables
"""

__all__ = ["functions", "sources", "sinks", "operators", "toll", "streaming", "plans"]
