"""Structured Streaming jobs: the request log and the change feed as they arrive.

Every job keeps its progress in a checkpoint folder and writes its output so that
replaying a micro-batch after a failure rewrites the same files: a restart neither
loses nor doubles rows.
"""
