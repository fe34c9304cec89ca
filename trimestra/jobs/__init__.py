"""Batch jobs that take DataFrames, write to an output directory and are safe to rerun."""
