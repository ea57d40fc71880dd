"""User-activity analytics on Spark.

A library of DataFrame-in, DataFrame-out operators for interaction logs and
user profiles: active-user reports, duration-aware sessions, hot-key detection
and skew-safe joins, CSV ingestion with validation, profile history, and the
streaming versions of those jobs.  Every operator is built from Spark SQL
expressions, joins, aggregates and windows so that it runs unchanged from a
laptop to a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
