"""Batch jobs that read an input, write to the stores and return a run summary."""
