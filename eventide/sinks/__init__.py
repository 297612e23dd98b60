"""Sinks: table targets with append, insert-if-absent, merge and exactly-once
publishing, and the JDBC writer with batching and retries."""
