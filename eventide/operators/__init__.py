"""Operators: DataFrame-to-DataFrame building blocks for keyed event analytics."""
