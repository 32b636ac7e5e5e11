"""Batch jobs that read their inputs, apply operators and publish the results.

Every directory passed to a job is opened as the root of a `Store`; plain data directories work too. Jobs
therefore publish their output atomically and can safely be rerun after an interruption.
"""
