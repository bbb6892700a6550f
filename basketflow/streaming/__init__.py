"""Structured Streaming jobs over arriving action rows and raw log lines.

Every stream keeps its progress in a checkpoint under the shared storage folder, so a
stopped job restarts where it left off. Ingest streams append through Spark's file sink,
which commits each micro-batch exactly once; aggregating streams keep their state in
Spark's state store and publish results as versioned or keyed tables written per batch id,
so a replayed batch rewrites its own output instead of adding to it.
"""
