"""Readers and writers for sales files, input tables and stored results."""
