"""metricguard: host-metric validation, windowed alerting, alert archiving and
dashboard views, expressed as Spark DataFrame and Structured Streaming jobs.

The package is organised by role:

* ``sources``    -- declared-schema readers for the metric and alert topics
                    (as envelope tables), archive lines, offset commits and
                    host snapshots; writers for records and archives.
* ``functions``  -- Column-level building blocks: strict and lenient JSON
                    decoding, UTF-8 handling, component classes, formatting.
* ``operators``  -- DataFrame -> DataFrame transforms: decoding, windows,
                    per-partition replay, rules, views, archive handling.
* ``plans``      -- named end-to-end jobs of (spark, tables_dir) that read
                    the tables and run the operators.
* ``streaming``  -- the same jobs as restartable Structured Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
