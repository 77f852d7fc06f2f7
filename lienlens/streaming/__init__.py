"""Restartable Structured Streaming jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch under its batch id, so a batch replayed after a crash rewrites the
same files (or is skipped when already committed) and nothing is lost or
counted twice.
"""
