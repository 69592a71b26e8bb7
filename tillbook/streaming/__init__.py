"""Streaming jobs that incrementally update tables as files arrive.

State is kept in the output tables rather than in executor memory, so late data can always be counted.
Each table records its last committed batch ID, so a batch that Spark replays after a restart is skipped.
"""
