"""Batch jobs that read and write stored data. All are safe to rerun after an interruption."""
