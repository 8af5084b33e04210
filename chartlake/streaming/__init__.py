"""Streaming jobs. Each call processes the data that arrived since the previous call, then returns.

No job uses a Spark watermark, because late rows must never be dropped. Unbounded state is
therefore kept in tables partitioned by day rather than in Spark's state store: a micro-batch reads
only the partitions it affects, and the others add no processing cost.
"""
