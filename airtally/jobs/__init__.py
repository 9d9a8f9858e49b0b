"""Batch jobs that read from input paths, apply plans and write the results."""
