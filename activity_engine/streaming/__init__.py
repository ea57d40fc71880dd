"""Structured Streaming versions of the batch jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writes that are idempotent per micro-batch, so a batch
replayed after a failure changes nothing.
"""
