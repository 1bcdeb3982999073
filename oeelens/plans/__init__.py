"""Batch jobs that validate, compute and write result tables."""
