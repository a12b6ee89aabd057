"""Structured Streaming jobs that incrementally maintain tables to match the output of the batch operators.

Readings can arrive weeks late and must not be dropped, so no job uses a watermark. Small per-hour or per-meter
state lives in Spark's state store. State that grows with the number of readings lives in tables partitioned by
day. Each micro-batch recomputes only the affected meters or accounts; since Parquet files are immutable, the other
rows in those partitions are copied. Micro-batch processing is idempotent, so every job resumes from its checkpoint
without losing or duplicating rows.
"""
