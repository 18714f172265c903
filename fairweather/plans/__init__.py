"""Batch jobs that read inputs, apply operators and write results. Each job can be rerun after a failure."""
