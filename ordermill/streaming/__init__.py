"""Structured Streaming jobs that update tables incrementally as rows arrive.

No job sets a watermark, so late data is never dropped. Each job resumes from its checkpoint, and
every write is tagged with its batch ID, so reprocessing a micro-batch is idempotent.
"""
