"""rowtide: change data capture and keyed stream analytics on Spark.

The library turns database snapshots and change feeds into current tables,
replicates those tables while following schema changes, keeps filters, joins
and grouped statistics correct as rows are updated and deleted, and computes
final and running totals over text and event streams. Everything is written
with DataFrames, Spark SQL and Structured Streaming.

Layout:

* ``sources``    readers: topic dumps, text lines, snapshots, generated rows.
* ``functions``  column expressions: value decoders, splitting, JSON helpers.
* ``operators``  DataFrame to DataFrame steps: envelopes, changelogs,
                 current tables, joins, statistics, running totals.
* ``sinks``      writers: text lines, files, keyed upsert targets, JDBC.
* ``streaming``  micro-batch jobs with checkpoints and idempotent sinks.
* ``plans``      the ready-made jobs over the captured tables, each a
                 function of ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
