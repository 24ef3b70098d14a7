"""Batch jobs. Each takes its paths as arguments and can be rerun after an interruption."""
