"""Structured Streaming jobs that update lake tables as data arrives.

Receipts can arrive years late and must never be dropped, so there are no watermarks. Aggregates and
seen keys are held in Spark's state store, and each micro-batch writes only the rows it changes.
Micro-batches never compact tables; compaction runs as a separate job.
"""
