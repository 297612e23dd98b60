"""Keyed event analytics on Spark: windows, keyed state, iteration, event-sequence
matching, business rules, rate alerts and ingestion with append, idempotent and
exactly-once writes.

Operators take and return DataFrames. Batch plans use built-in expressions and
windows; the few operators whose semantics need a sequential scan run vectorised
pandas code inside Spark tasks over data Spark has partitioned and sorted.
"""

__all__ = ["sources", "functions", "operators", "sinks", "streaming", "plans"]
