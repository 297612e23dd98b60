"""Streaming jobs: the same operators on unbounded inputs with watermarks, keyed
state, checkpoints and exactly-once sinks."""
