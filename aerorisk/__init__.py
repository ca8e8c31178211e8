"""aerorisk: flight-position and weather delay-risk analytics on Spark.

The package turns landed position polls, weather lookups and the two
message topics (raw flights and enriched flights) into decoded tables,
delay-risk scores, dashboard views, audits and streaming aggregates.
Every operator is a plain function over ``DataFrame`` / ``Column`` so the
same code runs on historical files and on Structured Streaming.

Sub-packages:

* ``functions``  - column-level helpers (formatting, units, codes, risk rules)
* ``sources``    - readers and decoders of the landed tables, and sinks
* ``operators``  - filters, sampling, joins, dedup, windows, ordering
* ``plans``      - composed batch jobs (collector, producer, dashboard, audits)
* ``streaming``  - Structured Streaming jobs and the long-running app
* ``jobs``       - one ``(spark, root)`` entry point per named job
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
