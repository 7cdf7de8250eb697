"""Incremental maintenance of stored tables.

Changes arrive in labelled batches and are idempotent: reapplying a label is a no-op.
"""
