"""Structured Streaming equivalents of the batch jobs.

Each job takes streaming DataFrames from any source and incrementally updates an output table. No job
uses a watermark, so late data is never dropped and the table always matches the batch result for
the rows processed so far. On restart, a job resumes from its checkpoint.
"""
