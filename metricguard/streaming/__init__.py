"""Restartable Structured Streaming versions of the jobs.

Every job reads a source as a stream and handles each micro-batch with the
batch operators inside ``foreachBatch``.  Progress is Spark's checkpoint
(offsets per batch id); job state (stream time, open windows, high-water
offsets, small views) lives in tables versioned by batch id, and each
batch's output goes to its own folder.  A batch that is run again after a
failure reads the same earlier state and overwrites its own output, so the
result is exactly-once.
"""
