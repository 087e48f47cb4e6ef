"""Batch jobs. Each reads a store, applies operators and commits its changes atomically.

Jobs are idempotent: a rerun only does work that has not been committed yet. Functions that take a
``Commit`` are steps shared by the batch and streaming versions of a job.
"""
