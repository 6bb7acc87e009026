"""Ride-fare analytics on Spark.

Trains linear models of fare against distance and of the 5-minute mean fare
against time of day from historical rides, and applies them to tables and to
live feeds alike: each ride gets its predicted fare and its deviation from it,
and each closed event-time window gets the trend model's expected mean.

Layout:

- ``functions``  column expressions: tolerant parsing of text and JSON rides.
- ``operators``  DataFrame -> DataFrame building blocks: windows, models, scoring.
- ``sources``    readers and writers at the edges: CSV history, feed files, exports.
- ``streaming``  Structured Streaming jobs and the exact batch replay of their rules.
- ``plans``      end-to-end jobs that take a folder of tables and return results.
"""

__version__ = "0.1.0"
